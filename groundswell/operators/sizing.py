"""Analysis of how the idle timeout affects the size of the topic state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, lead, lit

from groundswell.functions.clock import MINUTE_MS, floor_div
from groundswell.operators.spells import aggregate_activity

_TIME_CHUNK_MS = 10 * MINUTE_MS


def sweep_idle_timeouts(
    mentions: DataFrame, as_of: int, timeouts_minutes: Sequence[int]
) -> DataFrame:
    """For each timeout, count topic resets, peak live topics and live topics at ``as_of``.

    The live topic count increases when a session starts and decreases when it expires. Its peak is
    computed within each time chunk, and then across the per-chunk aggregates.
    """
    timeout_col = explode(lit(sorted(set(timeouts_minutes)))).alias("timeout_minutes")
    topic_window = Window.partitionBy("topic").orderBy("first_ms")
    activity = aggregate_activity(
        mentions, min(timeouts_minutes) * MINUTE_MS
    ).withColumns(
        {
            "pause_before": col("first_ms") - lag("last_ms").over(topic_window),
            "pause_after": lead("first_ms").over(topic_window) - col("last_ms"),
        }
    )
    timeout_ms_sql = f"timeout_minutes * {MINUTE_MS}L"
    boundaries_sql = f"""inline(array(
        (first_ms AS at_ms, 1 AS step, pause_before AS pause),
        (last_ms + {timeout_ms_sql} + 1 AS at_ms, -1 AS step, pause_after AS pause)
    ))"""
    deltas = (
        activity.select("*", timeout_col)
        .selectExpr("timeout_minutes", boundaries_sql)
        .where(f"pause IS NULL OR pause > {timeout_ms_sql}")
        .groupBy("timeout_minutes", "at_ms")
        .agg(
            F.sum("step").alias("step"),
            expr("count_if(step = 1 AND pause IS NOT NULL) AS resets"),
        )
        .withColumn("stretch", floor_div("at_ms", _TIME_CHUNK_MS))
    )
    chunk_window = Window.partitionBy("timeout_minutes", "stretch").orderBy("at_ms")
    chunk_stats = (
        deltas.withColumn("rise", F.sum("step").over(chunk_window))
        .groupBy("timeout_minutes", "stretch")
        .agg(
            F.sum("resets").alias("resets"),
            F.max("rise").alias("rise"),
            F.sum("step").alias("step"),
            expr(f"sum(if(at_ms <= {as_of}, step, 0)) AS past_step"),
        )
    )
    live_at_chunk_end = F.sum("step").over(
        Window.partitionBy("timeout_minutes").orderBy("stretch")
    )
    all_timeouts = mentions.sparkSession.range(1).select(timeout_col)
    return (
        chunk_stats.withColumn("peak", live_at_chunk_end - col("step") + col("rise"))
        .unionByName(all_timeouts, allowMissingColumns=True)
        .groupBy("timeout_minutes")
        .agg(
            F.sum("resets").alias("resets"),
            F.max("peak").alias("peak_live"),
            F.sum("past_step").alias("final_live"),
        )
        .fillna(0)
    )
