"""Helpers for replaying stored tables through streaming jobs in arrival order."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from groundswell.sources.messages import decode_messages
from groundswell.sources.replay import TableReplay
from groundswell.sources.tables import RSVPS
from groundswell.storage.folders import Folder
from groundswell.storage.workspace import create_workspace
from groundswell.streaming.job import CONTINUOUS_MICRO_BATCHES, StatefulJob

Job = TypeVar("Job", bound=StatefulJob)

# A replay copies its input table, so select only the columns needed for counting.
_REPLAY_COLUMNS = (
    *(
        "delivery_id",
        "arrival_ms",
        "rsvp_id",
        "mtime",
        "response",
        "guests",
        "event_name",
    ),
    "arrays_zip(group_topics.topic_name) AS group_topics",
)


def create_job_folders(
    spark: SparkSession, workspace_name: str
) -> tuple[Folder, Folder]:
    """Create a workspace for a job and return its checkpoint and output folders."""
    workspace = create_workspace(spark, workspace_name)
    return workspace / "checkpoint", workspace / "output"


def replay_rsvps(job: Job, data_dir: str) -> Job:
    """Replay decoded RSVP deliveries through a job and return the job so its results can be read."""
    rsvps = RSVPS.read(job.checkpoint.spark, data_dir).selectExpr(*_REPLAY_COLUMNS)
    with TableReplay(rsvps) as replay:
        replay.play(job.start(replay.stream(), CONTINUOUS_MICRO_BATCHES))
    return job


def replay_records(job: Job, records: DataFrame, num_chunks: int | None = None) -> Job:
    """Replay broker records through a job, decoding them in the stream, and return the job."""
    with TableReplay(records, num_chunks) as replay:
        replay.play(
            job.start(decode_messages(replay.stream()), CONTINUOUS_MICRO_BATCHES)
        )
    return job
