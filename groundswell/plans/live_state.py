"""Streaming jobs for per-topic state and its derived feeds, run against the stored deliveries."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.plans.replays import create_job_folders, replay_rsvps
from groundswell.settings import TOP_20_SETTINGS
from groundswell.storage.workspace import create_workspace
from groundswell.streaming.hourly import RankingChangesJob, SnapshotJob
from groundswell.streaming.tallies import LateAttendanceJob
from groundswell.streaming.trending import TrendingJob
from groundswell.streaming.updates import IdleExpiryJob, RunningTotalsJob


def stream_topic_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly attendance per topic in streaming state, and return the final state."""
    job = replay_rsvps(TrendingJob(create_workspace(spark, "topic-state")), data_dir)
    return job.topics().selectExpr("topic", "inline(counts)", "last_seen_ms")


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a topic's running total over the retention window after each update."""
    return replay_rsvps(
        RunningTotalsJob(*create_job_folders(spark, "running-totals")), data_dir
    ).read()


def stream_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot every live topic's attendance and score at the end of each hour, even if it had no updates."""
    job = replay_rsvps(SnapshotJob(*create_job_folders(spark, "snapshots")), data_dir)
    job.flush()
    return job.read()


def stream_ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the topics that entered or left the top 20 each hour."""
    job = replay_rsvps(
        RankingChangesJob(
            *create_job_folders(spark, "ranking-changes"), TOP_20_SETTINGS
        ),
        data_dir,
    )
    job.flush()
    return job.read()


def stream_late_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute late RSVPs to their event-time hour, and report the late-arriving attendance per hour."""
    return replay_rsvps(
        LateAttendanceJob(*create_job_folders(spark, "late-credits")), data_dir
    ).read()


def stream_idle_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an expiry event when a topic is evicted from state after 70 minutes without a positive RSVP."""
    return replay_rsvps(
        IdleExpiryJob(*create_job_folders(spark, "idle-expiry")), data_dir
    ).read()
