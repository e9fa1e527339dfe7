"""Jobs for each stage of the pipeline from deliveries to attendance, and diagnostics for the counting rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from groundswell.operators import attendance
from groundswell.operators.mentions import (
    MENTION_KEY,
    normalize_rsvps,
    counted_mentions,
    explode_mentions,
    posexplode_mentions,
)
from groundswell.operators.recent import get_retained_mentions
from groundswell.operators.repeats import earliest
from groundswell.operators.span import get_arrival_range
from groundswell.operators.spells import compute_live_totals
from groundswell.settings import Settings
from groundswell.sources.tables import RSVPS


def filter_interested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive deliveries with their attendee count, hour bucket and age in hours."""
    rsvps = RSVPS.read(spark, data_dir)
    age_sql = f"{get_arrival_range(rsvps).last_bucket} - bucket AS age_hours"
    return (
        normalize_rsvps(rsvps)
        .where("interested")
        .selectExpr("delivery_id", "rsvp_id", "weight", "bucket", age_sql)
    )


def explode_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each positive delivery into mentions: its group's topics in order, then its event."""
    mentions = posexplode_mentions(normalize_rsvps(RSVPS.read(spark, data_dir)))
    return mentions.select("delivery_id", "pos", "topic", "rsvp_id", "weight", "bucket")


def dedup_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate mentions by RSVP and topic, keeping the earliest and counting the copies."""
    mentions = explode_mentions(normalize_rsvps(RSVPS.read(spark, data_dir)))
    deduplicated = mentions.groupBy(*MENTION_KEY).agg(
        earliest(mentions, "weight", "bucket").alias("first"),
        count("*").alias("copies"),
    )
    return deduplicated.select(
        *MENTION_KEY, "first.delivery_id", "first.weight", "first.bucket", "copies"
    )


def merge_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counted mentions into one record per topic that also identifies its first mention."""
    return attendance.aggregate_per_topic(counted_mentions(RSVPS.read(spark, data_dir)))


def rekey_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect updates into a list per topic and minute, dropping the RSVP IDs."""
    return attendance.updates_per_minute(counted_mentions(RSVPS.read(spark, data_dir)))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum attendance per topic and hour over the whole feed, assigning late rows to their event-time hour."""
    return attendance.hourly_attendance(counted_mentions(RSVPS.read(spark, data_dir)))


def topic_totals(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Sum each live topic's retained attendance without decay, and the attendance lost to the idle timeout."""
    rsvps = RSVPS.read(spark, data_dir)
    as_of = get_arrival_range(rsvps).last_ms
    return compute_live_totals(counted_mentions(rsvps), as_of, settings)


def trend_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Measure how concentrated each topic's attendance over the last day is in a single group."""
    rsvps = RSVPS.read(spark, data_dir)
    return attendance.group_concentration(
        get_retained_mentions(rsvps, get_arrival_range(rsvps).last_bucket, settings)
    )


def net_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gross attendance, which a later "no" never retracts, with net attendance from the latest responses."""
    return attendance.gross_and_net_attendance(RSVPS.read(spark, data_dir))


def coded_count_bias(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Measure per topic how far first-topic and windowed counting deviate from the standard count."""
    rsvps = RSVPS.read(spark, data_dir)
    return attendance.compare_counting_rules(
        rsvps, get_arrival_range(rsvps).last_ms, settings
    )
