"""Select the decay factor by backtesting its top-N rankings against the next hour's attendance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from groundswell.functions.counts import collect_counts, trend
from groundswell.operators.attendance import explode_trailing_hours
from groundswell.operators.ranking import top_n_cutoff, top_n_rows, top_per_group
from groundswell.operators.span import TimeRange
from groundswell.settings import Settings
from groundswell.storage.workspace import materialize


def backtest_decays(
    hourly: DataFrame,
    time_range: TimeRange,
    decays_in_tenths: Sequence[int],
    settings: Settings,
) -> DataFrame:
    """Return, for each decay, the total next-hour attendance ``captured`` by its hourly top-N topics.

    ``best`` flags the decay with the highest total. Ties go to the smallest decay.
    """
    if min(decays_in_tenths) < 0:
        raise ValueError("only decays of 0 and more can be tried")
    decays = explode(lit(sorted(set(decays_in_tenths)))).alias("decay_tenths")
    scored = (
        _filter_top_n_candidates(materialize(hourly), time_range, settings)
        .groupBy("now", "topic")
        .agg(
            collect_counts("if(age < 0, 0, attendance)").alias("counts"),
            expr("sum(if(age < 0, attendance, 0)) AS following"),
        )
        .select("*", decays)
        .withColumn("trend", trend("counts", col("now"), col("decay_tenths") / 10))
    )
    captured = (
        top_per_group(scored, ["now", "decay_tenths"], settings.top_n)
        .select("decay_tenths", "following")
        .union(hourly.sparkSession.range(1, numPartitions=1).select(decays, lit(0)))
        .groupBy("decay_tenths")
        .agg(F.sum("following").alias("captured"))
    )
    ranked = top_n_rows(
        captured, len(decays_in_tenths), score="captured", name="decay_tenths"
    )
    return ranked.selectExpr("decay_tenths", "captured", "rank = 1 AS best")


def _filter_top_n_candidates(
    hourly: DataFrame, time_range: TimeRange, settings: Settings
) -> DataFrame:
    """Return the trailing hours of only the topics that could reach an hour's top N under some decay.

    For any decay, the current hour has weight 1 and earlier hours have weight at most 1. This gives
    lower and upper bounds on the score, which prune nearly all topics before scoring.
    """
    trailing = explode_trailing_hours(
        hourly, settings.kept_hours, time_range.first_bucket, time_range.last_bucket - 1
    )
    bounds = materialize(
        trailing.where("age >= 0")
        .groupBy("now", "topic")
        .agg(
            expr("sum(if(age = 0, attendance, least(attendance, 0))) AS worst"),
            expr("sum(if(age = 0, attendance, greatest(attendance, 0))) AS best"),
        )
    )
    cutoffs = top_n_cutoff(bounds.where("worst > 0"), ["now"], settings.top_n, "worst")
    candidates = materialize(
        bounds.join(cutoffs, "now", "left").where("bar IS NULL OR best >= bar")
    )
    return trailing.join(candidates, ["now", "topic"], "semi")
