"""Test helpers for running streaming jobs one micro-batch at a time and injecting failures."""

from pathlib import Path

import pyarrow.parquet as pq

from groundswell.sources.tables import RSVPS
from groundswell.streaming.job import AVAILABLE_NOW
from tests.feeds import to_arrow_table


class StreamInputFolder:
    """A streaming source directory where tests write one Parquet file per micro-batch."""

    def __init__(self, folder, table=RSVPS):
        self.path = Path((folder / "inbox").create().path)
        self.stream = folder.spark.readStream.schema(table.schema).parquet(
            str(self.path)
        )
        self._table = table

    def drop(self, rows):
        pq.write_table(
            to_arrow_table(self._table.name, rows),
            self.path / f"{len(list(self.path.iterdir()))}.parquet",
        )

    def feed(self, job, rows):
        self.drop(rows)
        job.start(self.stream, AVAILABLE_NOW).awaitTermination()


def fail_after_output(job):
    """Patch a job to fail after writing a batch's output but before committing its state."""
    original_step = job.step

    def run_step_and_fail(batch):
        original_step(batch)
        raise RuntimeError("staged crash")

    job.step = run_step_and_fail
    return job


def delete_last_commit(checkpoint_dir):
    """Delete the latest commit log entry to simulate a crash between batch completion and Spark's commit."""
    commits_dir = Path(checkpoint_dir.path) / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
