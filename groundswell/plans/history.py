"""Batch jobs that analyze topic and ranking history from a stored feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from groundswell.functions.clock import HOUR_MS, MINUTE_MS, epoch_day
from groundswell.operators.attendance import detect_bursts, hourly_attendance
from groundswell.operators.history import (
    TickRange,
    compare_ranks,
    rankings,
    ranking_tenure,
    tick_activity,
)
from groundswell.operators.mentions import counted_mentions
from groundswell.operators.sizing import sweep_idle_timeouts
from groundswell.operators.span import get_arrival_range
from groundswell.operators.spells import aggregate_activity, aggregate_sessions
from groundswell.settings import TOP_20_SETTINGS, Settings
from groundswell.sinks.tables import replace_table
from groundswell.sources.tables import RSVPS
from groundswell.storage.workspace import materialize, resolve_output_folder, releasing


@releasing
def ranking_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = TOP_20_SETTINGS,
) -> DataFrame:
    """Backfill the per-minute rankings and write them partitioned by day.

    Rerunning with the same ``output`` overwrites the previous results.
    """
    ranked = _compute_periodic_rankings(
        MINUTE_MS, RSVPS.read(spark, data_dir), settings
    )
    folder = resolve_output_folder(spark, output, "ranking-history")
    return replace_table(
        ranked.withColumn("epoch_day", epoch_day("as_of")), folder, "epoch_day"
    ).drop("epoch_day")


@releasing
def top_list_tenure(
    spark: SparkSession, data_dir: str, settings: Settings = TOP_20_SETTINGS
) -> DataFrame:
    """Return each topic's best rank and how long it stayed in the hourly top N."""
    return ranking_tenure(
        _compute_periodic_rankings(HOUR_MS, RSVPS.read(spark, data_dir), settings)
    )


@releasing
def rank_movers(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each live topic's overall rank and its rank change over the last hour."""
    rsvps = RSVPS.read(spark, data_dir)
    as_of = get_arrival_range(rsvps).last_ms
    return compare_ranks(counted_mentions(rsvps), as_of, as_of - HOUR_MS, settings)


def topic_lifetimes(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Sessionize each topic's activity, using the idle timeout as the session gap."""
    rsvps = RSVPS.read(spark, data_dir)
    timeout_ms = settings.idle_timeout_ms
    is_live = col("last_ms") >= get_arrival_range(rsvps).last_ms - timeout_ms
    sessions = aggregate_sessions(
        aggregate_activity(counted_mentions(rsvps), timeout_ms), timeout_ms
    )
    return sessions.withColumns(
        {"spell_no": col("spell_no").cast("int"), "live": is_live}
    )


@releasing
def idle_timeout_sweep(
    spark: SparkSession,
    data_dir: str,
    timeouts_minutes: Sequence[int] = (10, 30, 70, 180, 1440),
) -> DataFrame:
    """Count live topics and state resets for each candidate idle timeout, for state sizing."""
    rsvps = RSVPS.read(spark, data_dir)
    return sweep_idle_timeouts(
        counted_mentions(rsvps), get_arrival_range(rsvps).last_ms, timeouts_minutes
    )


def topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a topic's attendance spikes above its trailing 24-hour baseline.

    Consistently popular topics mask these bursts in the ranking. The feed's first day is excluded
    because it has no baseline.
    """
    rsvps = RSVPS.read(spark, data_dir)
    span = get_arrival_range(rsvps)
    return detect_bursts(
        hourly_attendance(counted_mentions(rsvps)),
        span.first_bucket + 24,
        span.last_bucket,
    )


def _compute_periodic_rankings(
    tick_ms: int, rsvps: DataFrame, settings: Settings
) -> DataFrame:
    activity = materialize(tick_activity(counted_mentions(rsvps), tick_ms, settings))
    return rankings(
        activity, TickRange.covering(get_arrival_range(rsvps), tick_ms), settings
    )
