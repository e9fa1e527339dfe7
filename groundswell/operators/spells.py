"""Sessionization by idle timeout, and the topic state derived from it.

A gap longer than the timeout ends a topic's *session* and clears its history. Detecting gaps requires
sorting a topic's arrivals, but one topic may account for a third of the feed. So mentions are
pre-aggregated into *activity* rows, each covering an interval too short to contain such a gap::

    topic, bucket, first_ms, last_ms, attendance

The window functions then process a few rows per topic and hour, regardless of the number of mentions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lead,
    lit,
    try_sum,
    when,
)

from groundswell.functions.clock import MINUTE_MS, hour_bucket, floor_div
from groundswell.functions.counts import COUNTS_TYPE, collect_counts
from groundswell.settings import Settings

TOPIC_KEYS = ("topic",)

STATE_SCHEMA = f"topic string, last_seen_ms bigint, counts {COUNTS_TYPE}"
"""The state of a live topic: its last counted arrival and its retained hourly counts."""


def aggregate_activity(
    mentions: DataFrame, timeout_ms: int, *group_cols: Column | str
) -> DataFrame:
    """Aggregate mentions by topic, time slot of ``timeout_ms``, and any additional ``group_cols``."""
    grouped = mentions.groupBy(
        "topic", floor_div("arrival_ms", timeout_ms).alias("slot"), *group_cols
    )
    return grouped.agg(
        F.min("arrival_ms").alias("first_ms"),
        F.max("arrival_ms").alias("last_ms"),
        count("*").alias("mentions"),
        try_sum("weight").alias("attendance"),
    ).drop("slot")


def retained_bucket(as_of: Column | int, settings: Settings) -> Column:
    """Return ``bucket``, or null if it is past retention at ``as_of``. Old mentions still extend a session."""
    min_bucket = hour_bucket(lit(as_of)) - settings.kept_hours
    return when(col("bucket") >= min_bucket, col("bucket")).alias("bucket")


def aggregate_window_activity(
    windowed_mentions: DataFrame, as_of: int, settings: Settings
) -> DataFrame:
    """Aggregate ``window_turns`` output into activity rows, counting mentions once per window up to ``as_of``."""
    as_of_minute = as_of // MINUTE_MS
    clipped = windowed_mentions.where(f"from_minute <= {as_of_minute}").withColumn(
        "to_minute", expr(f"least(to_minute, {as_of_minute})")
    )
    slot = floor_div(col("from_minute") * MINUTE_MS, settings.idle_timeout_ms).alias(
        "slot"
    )
    return (
        clipped.groupBy("topic", slot, retained_bucket(as_of, settings))
        .agg(
            (F.min("from_minute") * MINUTE_MS).alias("first_ms"),
            (F.max("to_minute") * MINUTE_MS).alias("last_ms"),
            expr(
                "try_sum(try_multiply(weight, to_minute - from_minute + 1)) AS attendance"
            ),
        )
        .drop("slot")
    )


def state_to_activity(state: DataFrame) -> DataFrame:
    """Convert topic state to activity rows so that it can be merged with new activity."""
    return state.selectExpr(
        "topic",
        "last_seen_ms AS first_ms",
        "last_seen_ms AS last_ms",
        "inline_outer(counts)",
    )


def with_session_number(activity: DataFrame, timeout_ms: int) -> DataFrame:
    """Add ``spell_no``, the 1-based session number within each topic, in time order."""
    topic_window = Window.partitionBy("topic").orderBy("first_ms")
    gap_ms = col("first_ms") - F.max("last_ms").over(
        topic_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = activity.withColumn("_reset", gap_ms > timeout_ms)
    return flagged.withColumn(
        "spell_no", count_if("_reset").over(topic_window) + 1
    ).drop("_reset")


def aggregate_sessions(activity: DataFrame, timeout_ms: int) -> DataFrame:
    """Aggregate activity into one row per session."""
    return (
        with_session_number(activity, timeout_ms)
        .groupBy("topic", "spell_no")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("mentions").alias("mentions"),
            F.sum("attendance").alias("attendance"),
        )
    )


def with_session_end(
    activity: DataFrame, timeout_ms: int, keys: Sequence[str] = TOPIC_KEYS
) -> DataFrame:
    """Add ``idle_ms``, the exclusive end time of each activity row's session.

    Also adds ``opens``, which flags the earliest row of each session.
    """
    descending_window = Window.partitionBy(*keys).orderBy(desc("last_ms"))
    next_activity_ms = F.min("first_ms").over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_end = coalesce(next_activity_ms - col("last_ms") > timeout_ms, lit(True))
    session_cols = {
        "idle_ms": expr(f"min(if(_ends, last_ms + {timeout_ms + 1}, NULL))").over(
            descending_window
        ),
        "opens": lead("_ends", 1, True).over(descending_window),
    }
    return (
        activity.withColumn("_ends", is_session_end)
        .withColumns(session_cols)
        .drop("_ends")
    )


def build_live_state(
    activity: DataFrame,
    as_of: Column | int,
    settings: Settings,
    keys: Sequence[str] = TOPIC_KEYS,
) -> DataFrame:
    """Build ``STATE_SCHEMA`` rows for the topics that are live at ``as_of``, from their activity up to then.

    If ``as_of`` is a column, it must be one of the keys.
    """
    return (
        with_session_end(activity, settings.idle_timeout_ms, keys)
        .where(col("idle_ms") > as_of)
        .groupBy(*keys, retained_bucket(as_of, settings))
        .agg(
            F.max("last_ms").alias("last_ms"), try_sum("attendance").alias("attendance")
        )
        .groupBy(*keys)
        .agg(F.max("last_ms").alias("last_seen_ms"), collect_counts().alias("counts"))
    )


def compute_live_totals(
    mentions: DataFrame, as_of: int, settings: Settings
) -> DataFrame:
    """Compute each live topic's retained attendance and bucket count, and the attendance lost to resets."""
    activity = aggregate_activity(
        mentions, settings.idle_timeout_ms, retained_bucket(as_of, settings)
    )
    return (
        with_session_end(activity, settings.idle_timeout_ms)
        .withColumns(
            {
                "survives": col("idle_ms") > as_of,
                "kept": expr("if(bucket IS NULL, 0, attendance)"),
            }
        )
        .groupBy("topic")
        .agg(
            expr("sum(if(survives, kept, 0)) AS attendance"),
            expr("count(DISTINCT if(survives, bucket, NULL)) AS bucket_count"),
            expr("sum(if(survives, 0, kept)) AS forgotten"),
            expr("bool_or(survives) AS live"),
        )
        .where("live")
        .drop("live")
    )


def build_state_as_of(mentions: DataFrame, as_of: int, settings: Settings) -> DataFrame:
    """Build the live state directly from counted mentions, ignoring those that arrive after ``as_of``."""
    mentions_as_of = mentions.where(col("arrival_ms") <= as_of)
    return build_live_state(
        aggregate_activity(
            mentions_as_of, settings.idle_timeout_ms, retained_bucket(as_of, settings)
        ),
        as_of,
        settings,
    )
