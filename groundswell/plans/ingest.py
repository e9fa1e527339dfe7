"""Streaming jobs that relay, deduplicate, archive and monitor the feed, run against the stored tables.

Order-independent jobs stream the table files directly; order-sensitive jobs use a replay.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from groundswell.plans.replays import create_job_folders, replay_rsvps
from groundswell.settings import PRODUCTION_CHANNELS
from groundswell.sources.broker import FolderBroker, create_broker
from groundswell.sources.tables import BROKER_LOG, FEED_LINES, RSVPS
from groundswell.storage.workspace import resolve_output_folder
from groundswell.streaming.job import AVAILABLE_NOW
from groundswell.streaming.tallies import FeedHealthJob, LatestAnswersJob
from groundswell.streaming.transport import Archive, TextSubscriber, start_relay
from groundswell.streaming.updates import CleanFeedJob, SlidingWindowJob


def feed_relay(spark: SparkSession, data_dir: str, channel: str = "live") -> DataFrame:
    """Publish each raw feed line unchanged and without a key, and return the broker's records."""
    checkpoint, log = create_job_folders(spark, "relay")
    lines = FEED_LINES.stream(spark, data_dir).select(
        "line_id", "arrival_ms", "line_text"
    )
    start_relay(
        lines, FolderBroker(log.path), channel, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    return log.read(
        "line_id bigint, channel string, msg_key binary, msg_value binary"
    ).selectExpr(
        "line_id",
        "channel",
        "msg_key IS NOT NULL AS has_key",
        "string(msg_value) AS value_text",
        "bigint(octet_length(msg_value)) AS value_bytes",
    )


def broker_subscribe(
    spark: SparkSession,
    data_dir: str,
    brokers: str | None = None,
    group: str = "groundswell",
    channels: str = PRODUCTION_CHANNELS,
    output: str | None = None,
) -> DataFrame:
    """Subscribe to the given channels and return the message keys and values as strings.

    Falls back to the stored broker log if ``brokers`` is not set. Rerunning with the same ``output``
    resumes from the consumer group's last position.
    """
    broker = create_broker(brokers or BROKER_LOG.pattern(data_dir))
    subscriber = TextSubscriber(
        broker, group, channels, resolve_output_folder(spark, output, "subscriber")
    )
    subscriber.start(AVAILABLE_NOW).awaitTermination()
    return subscriber.read()


def rsvp_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the broker log into a typed archive, quarantine malformed records, and summarize both by day."""
    archive = Archive(*create_job_folders(spark, "archive"))
    archive.start(BROKER_LOG.stream(spark, data_dir), AVAILABLE_NOW).awaitTermination()
    row_count = count("*").alias("record_count")
    valid = archive.rsvps().groupBy(lit("archive").alias("destination"), "epoch_day")
    quarantined = archive.quarantine().groupBy(
        lit("quarantine").alias("destination"), "epoch_day"
    )
    summary = valid.agg(
        row_count,
        count_distinct("rsvp_id").alias("rsvp_count"),
        F.sum("guests").alias("guests"),
    )
    return summary.unionByName(quarantined.agg(row_count), allowMissingColumns=True)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute broker metrics: record count, malformed messages, positive responses and lag."""
    job = FeedHealthJob(*create_job_folders(spark, "feed-health"))
    job.start(BROKER_LOG.stream(spark, data_dir), AVAILABLE_NOW).awaitTermination()
    return job.read()


def latest_rsvp_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest response for each RSVP, handling duplicate, updated and late deliveries."""
    job = LatestAnswersJob(*create_job_folders(spark, "latest-answers"))
    job.start(RSVPS.stream(spark, data_dir), AVAILABLE_NOW).awaitTermination()
    return job.read().select(
        "rsvp_id",
        "delivery_id",
        "mtime",
        "response",
        "guests",
        "event_id",
        "deliveries",
    )


def stream_dedup_rsvps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream positive RSVPs, dropping duplicates that arrive within ten minutes of the previous occurrence."""
    return replay_rsvps(
        CleanFeedJob(*create_job_folders(spark, "clean-feed")), data_dir
    ).read()


def sliding_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one mention per RSVP per sliding window (ten-minute duration, one-minute slide)."""
    return replay_rsvps(
        SlidingWindowJob(*create_job_folders(spark, "sliding-windows")), data_dir
    ).read()
