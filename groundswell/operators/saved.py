"""Transformations on topic states saved by earlier runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, map_from_entries, struct, when

from groundswell.functions.clock import hour_bucket_from_ms, hour_bucket
from groundswell.functions.counts import filter_retained_counts, total_attendance, trend
from groundswell.functions.json import encode
from groundswell.operators.partitioning import with_group_aggregates
from groundswell.operators.ranking import top_per_group
from groundswell.settings import Settings

_SORTED_ENTRIES = """coalesce(
    sort_array(filter(counts, hour -> hour.bucket IS NOT NULL AND hour.attendance IS NOT NULL)), array())"""

# The 1-based index at which each bucket begins in the sorted entries.
_BUCKET_START_INDICES = """array_compact(transform(
    _entries, (hour, i) -> if(hour.bucket <=> get(_entries, i - 1).bucket, NULL, i + 1)))"""

_MERGED_ENTRIES = """if(size(_starts) = size(_entries), _entries, transform(_starts, (start, i) -> struct(
    _entries[start - 1].bucket AS bucket,
    aggregate(
        slice(_entries, start, coalesce(get(_starts, i + 1), size(_entries) + 1) - start),
        0L, (total, hour) -> total + hour.attendance
    ) AS attendance)))"""


def to_saved_state(state: DataFrame, run_id: int) -> DataFrame:
    """Convert live topic state to the saved-state schema."""
    return state.selectExpr("topic", f"{run_id}L AS run_id", "last_seen_ms", "counts")


def normalize_counts(states: DataFrame) -> DataFrame:
    """Normalize saved ``counts`` without a shuffle: drop nulls, sum entries per hour, sort oldest first."""
    return (
        states.withColumn("_entries", expr(_SORTED_ENTRIES))
        .withColumn("_starts", expr(_BUCKET_START_INDICES))
        .withColumn("counts", expr(_MERGED_ENTRIES))
        .drop("_entries", "_starts")
    )


def prune_states(states: DataFrame, as_of: int, settings: Settings) -> DataFrame:
    """Apply idle timeout and retention to normalized states, adding metrics on what is kept and dropped.

    ``counts`` is replaced by the retained entries. Topics that are ``expired`` keep their row with empty
    ``counts``; a topic with a null ``last_seen_ms`` does not expire.
    """
    is_expired = expr(
        f"coalesce(last_seen_ms < {as_of - settings.idle_timeout_ms}, false)"
    )
    retained_counts = filter_retained_counts(
        "counts", hour_bucket_from_ms(as_of) - settings.kept_hours
    )
    return (
        states.withColumns(
            {
                "expired": is_expired,
                "kept": when(is_expired, array()).otherwise(retained_counts),
            }
        )
        .withColumns(
            {
                "kept_buckets": expr("bigint(size(kept))"),
                "dropped_buckets": expr("bigint(size(counts) - size(kept))"),
                "kept_attendance": total_attendance("kept"),
                "dropped_attendance": total_attendance("counts")
                - total_attendance("kept"),
                "counts": col("kept"),
            }
        )
        .drop("kept")
    )


def with_state_json(states: DataFrame) -> DataFrame:
    """Add ``json_text`` to normalized states, such as ``{"topic":"A","counts":{"7":2,"11":5}}``."""
    return states.withColumn(
        "json_text", encode(struct("topic", map_from_entries("counts").alias("counts")))
    )


def format_rankings(states: DataFrame, settings: Settings) -> DataFrame:
    """Format each run's ranking as one topic per line, scoring all its hours as of its last update."""
    timestamped = with_group_aggregates(
        states, "run_id", expr("coalesce(max(last_seen_ms), 0) AS time_ms")
    )
    scored = timestamped.withColumn(
        "trend", trend("counts", hour_bucket("time_ms"), settings.decay)
    )
    return (
        top_per_group(scored, ["run_id"], settings.top_n)
        .groupBy("run_id", "time_ms")
        .agg(
            F.max("rank").alias("listed"),
            expr(
                r"array_join(sort_array(collect_list(struct(rank, topic))).topic, '\n') AS ranking"
            ),
        )
    )
