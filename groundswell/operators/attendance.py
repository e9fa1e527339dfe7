"""Per-topic attendance aggregations for analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)

from groundswell.functions.clock import MINUTE_MS, epoch_minute
from groundswell.functions.text import distinct_names
from groundswell.operators.mentions import (
    normalize_rsvps,
    first_mention_per_rsvp,
    counted_mentions,
    first_mention_per_window,
)
from groundswell.operators.partitioning import repartition_by_keys
from groundswell.operators.repeats import arrival_order, earliest, first_per_key
from groundswell.settings import Settings


def hourly_attendance(mentions: DataFrame) -> DataFrame:
    """Compute total ``attendance`` and the number of ``mentions`` per topic and hour."""
    return mentions.groupBy("topic", "bucket").agg(
        F.sum("weight").alias("attendance"), count("*").alias("mentions")
    )


def aggregate_per_topic(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions into one row per topic, keeping the RSVP ID and hour bucket of the earliest."""
    aggregated = mentions.groupBy("topic").agg(
        F.sum("weight").alias("attendance"),
        count("*").alias("mentions"),
        earliest(mentions, "rsvp_id", "bucket").alias("first"),
    )
    return aggregated.selectExpr(
        "* EXCEPT (first)",
        "first.rsvp_id AS first_rsvp_id",
        "first.bucket AS first_bucket",
    )


def updates_per_minute(mentions: DataFrame) -> DataFrame:
    """Collect the ``(weight, bucket)`` pairs per topic and arrival minute, in arrival order."""
    entries = sort_array(
        collect_list(struct(*arrival_order(mentions), "weight", "bucket"))
    )
    updates = transform(
        entries, lambda entry: entry.dropFields(*arrival_order(mentions))
    )
    return mentions.groupBy(
        "topic", epoch_minute("arrival_ms").alias("epoch_minute")
    ).agg(updates.alias("updates"))


def group_concentration(mentions: DataFrame) -> DataFrame:
    """Count the groups contributing to each topic's attendance and compute the top group's share."""
    per_group = mentions.where("group_id IS NOT NULL").groupBy("topic", "group_id")
    return (
        per_group.agg(F.sum("weight").alias("share"))
        .groupBy("topic")
        .agg(
            F.sum("share").alias("attendance"),
            count("*").alias("group_count"),
            expr("min_by(group_id, struct(~share, group_id)) AS top_group_id"),
            F.max("share").alias("top_attendance"),
        )
        .withColumn(
            "top_share", expr("if(attendance > 0, top_attendance / attendance, NULL)")
        )
    )


def gross_and_net_attendance(rsvps: DataFrame) -> DataFrame:
    """Compute attendance from counted mentions (``gross``) and from each RSVP's latest response (``net``).

    Every topic in the latest response is also a counted mention, so the number of RSVPs ``withdrawn``
    from a topic is the difference of two counts and needs no join.
    """
    newest_first = [desc(name) for name in ("mtime", *arrival_order(rsvps))]
    latest = first_per_key(normalize_rsvps(rsvps), ["rsvp_id"], newest_first).where(
        "interested"
    )
    active_mentions = latest.select(
        explode(distinct_names("names")).alias("topic"), "weight"
    )
    return _union_and_sum_by_topic(
        counted_mentions(rsvps).selectExpr(
            "topic", "weight AS gross", "0 AS net", "1 AS withdrawn"
        ),
        active_mentions.selectExpr("topic", "weight AS net", "-1 AS withdrawn"),
    )


def compare_counting_rules(
    rsvps: DataFrame, as_of: int, settings: Settings
) -> DataFrame:
    """Compute each topic's attendance under three counting rules.

    ``documented`` counts every topic of an RSVP once, ``first_only`` counts only its first topic, and
    ``as_coded`` counts that first topic once per sliding window up to ``as_of`` that contains the RSVP.
    """
    window_count_expr = (
        f"greatest(least(to_minute, {as_of // MINUTE_MS}) - from_minute + 1, 0)"
    )
    return _union_and_sum_by_topic(
        counted_mentions(rsvps).selectExpr("topic", "weight AS documented"),
        first_mention_per_rsvp(rsvps).selectExpr("topic", "weight AS first_only"),
        first_mention_per_window(rsvps, settings.repeat_window_ms).selectExpr(
            "topic", f"weight * {window_count_expr} AS as_coded"
        ),
    )


def detect_bursts(
    hourly: DataFrame,
    first_bucket: int,
    last_bucket: int,
    min_attendance: int = 5,
    z_threshold: int = 3,
) -> DataFrame:
    """Find hours in the bucket range where a topic's z-score against its previous 24 hours exceeds ``z_threshold``.

    The comparison with the mean and standard deviation is rearranged into integer arithmetic, so
    rounding cannot affect the result.
    """
    baseline_window = (
        Window.partitionBy("topic").orderBy("bucket").rangeBetween(-24, -1)
    )
    attendance = col("attendance").cast("decimal(19, 0)")
    return (
        hourly.where(col("bucket").between(first_bucket - 24, last_bucket))
        .withColumns(
            {
                "total": coalesce(
                    F.sum("attendance").over(baseline_window), lit(0)
                ).cast("decimal(19, 0)"),
                "squares": coalesce(
                    F.sum(attendance * attendance).over(baseline_window), lit(0)
                ),
            }
        )
        .withColumns(
            {
                "excess": 24 * attendance - col("total"),
                "scatter": expr("24 * squares - total * total"),
            }
        )
        .where(f"bucket >= {first_bucket} AND attendance >= {min_attendance}")
        .where(f"excess > 0 AND excess * excess > {z_threshold**2} * scatter")
        .selectExpr(
            "topic",
            "bucket",
            "attendance",
            "double(total) / 24 AS mean",
            "sqrt(scatter) / 24 AS deviation",
        )
    )


def explode_trailing_hours(
    hourly: DataFrame, lookback_hours: int, first_bucket: int | None, last_bucket: int
) -> DataFrame:
    """Explode each hourly row into one row per ``now`` from ``first_bucket`` (if given) to ``last_bucket``.

    Only rows with an ``age`` from -1 (the upcoming hour) to ``lookback_hours`` are emitted.
    The result is partitioned by topic, so grouping it by topic and ``now`` needs no shuffle. A task
    holds all its groups in memory, so the output rows are counted first to size the partitions. This
    scans ``hourly`` a second time, which is cheap if it is materialized.
    """
    start_expr = (
        "bucket - 1"
        if first_bucket is None
        else f"greatest(bucket - 1, {first_bucket})"
    )
    end_expr = f"least(bucket + {lookback_hours}, {last_bucket})"
    in_range = hourly.where(f"{start_expr} <= {end_expr}")
    row_count = in_range.selectExpr(
        f"coalesce(sum({end_expr} - ({start_expr}) + 1), 0)"
    ).first()[0]
    return (
        repartition_by_keys(in_range, "topic", expected_rows=row_count)
        .withColumn("now", expr(f"explode(sequence({start_expr}, {end_expr}))"))
        .withColumn("age", expr("now - bucket"))
    )


def _union_and_sum_by_topic(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by name, allowing missing columns, and sum every column per topic."""
    combined = first
    for other in others:
        combined = combined.unionByName(other, allowMissingColumns=True)
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in combined.columns
        if name != "topic"
    )
    return combined.groupBy("topic").agg(*sums)
