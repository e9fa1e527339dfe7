"""Approximate aggregations using sketches whose size is bounded regardless of the input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from groundswell.functions.clock import hour_bucket
from groundswell.functions.text import distinct_names
from groundswell.operators.mentions import normalize_rsvps
from groundswell.operators.partitioning import repartition_by_keys

# A HyperLogLog sketch of 2**12 registers has about 1.6% relative error, and is exact for a few hundred members.
_HLL_LG_CONFIG_K = 12

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def estimate_topic_reach(rsvps: DataFrame) -> DataFrame:
    """Return the exact count of ``deliveries`` and the approximate distinct ``members`` per topic."""
    return (
        _extract_member_mentions(rsvps)
        .groupBy("topic")
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_estimate(_member_sketch_agg()).alias("members"),
        )
    )


def build_hourly_member_sketches(rsvps: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of members per topic and hour, each at most a few kilobytes."""
    return (
        _extract_member_mentions(rsvps)
        .groupBy("topic", "bucket")
        .agg(_member_sketch_agg().alias("sketch"))
    )


def estimate_rolling_reach(sketches: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """Estimate distinct ``members`` over each sketch's hour and the preceding ``lookback_hours``."""
    trailing_window = (
        Window.partitionBy("topic").orderBy("bucket").rangeBetween(-lookback_hours, 0)
    )
    members = hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window))
    return repartition_by_keys(sketches, "topic").select(
        "topic", "bucket", members.alias("members")
    )


def estimate_lateness_quantiles(rsvps: DataFrame) -> DataFrame:
    """Summarize the lag from RSVP time to arrival per arrival hour: approximate p50, p90, p99 and exact max."""
    quantiles = percentile_approx("lag_ms", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        rsvps.where("mtime > 0")
        .select(
            hour_bucket("arrival_ms").alias("arrival_bucket"),
            expr("arrival_ms - mtime AS lag_ms"),
        )
        .groupBy("arrival_bucket")
        .agg(
            count("*").alias("deliveries"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])
            ),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def update_heavy_hitters(
    counters: DataFrame, mentions: DataFrame, capacity: int
) -> DataFrame:
    """Add mentions to a Misra-Gries summary: at most ``capacity`` rows of ``topic`` and ``estimate``.

    On overflow, all counters are decremented until at most ``capacity`` remain. Estimates never
    overcount, and undercount by at most ``1 / (capacity + 1)`` of all mentions, regardless of batching
    (Agarwal et al., "Mergeable Summaries", 2012).
    """
    top_counters = (
        mentions.selectExpr("topic", "1L AS estimate")
        .unionByName(counters)
        .groupBy("topic")
        .agg(F.sum("estimate").alias("estimate"))
        .orderBy(desc("estimate"), "topic")
        .limit(capacity + 1)
    )
    return (
        top_counters.selectExpr(
            "sort_array(collect_list(struct(estimate, topic)), false) AS counters"
        )
        .selectExpr(
            f"coalesce(get(counters, {capacity}).estimate, 0) AS cut",
            "inline(counters)",
        )
        .where("estimate > cut")
        .selectExpr("topic", "estimate - cut AS estimate")
    )


def _extract_member_mentions(rsvps: DataFrame) -> DataFrame:
    positive_rsvps = normalize_rsvps(rsvps).where(
        "interested AND member_id IS NOT NULL"
    )
    return positive_rsvps.select(
        "member_id", "bucket", explode(distinct_names("names")).alias("topic")
    )


def _member_sketch_agg() -> Column:
    return hll_sketch_agg("member_id", _HLL_LG_CONFIG_K)
