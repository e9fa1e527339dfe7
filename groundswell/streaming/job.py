"""Base classes for streaming jobs that maintain state across micro-batches.

State is stored in a few Parquet tables next to the stream's checkpoint, not in Spark's keyed state
store. A ranking has to rescore every live topic at every refresh, which is impossible with a store
that only processes updated keys, and a per-key function would send all mentions of a hot topic to
one task. With tables, a micro-batch runs the same pre-aggregating operators as the batch jobs.

A job's clock is the latest arrival time it has seen. If input is in arrival order, results do not
depend on batch boundaries. A row that is behind the clock is never dropped: its arrival time is
clamped to the clock.

A heartbeat advances the clock to wall-clock time, but only once the job has caught up, meaning that the
batch's latest record is fresh or it has no records. A backlog is therefore processed by its own timestamps.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from groundswell.functions.clock import MINUTE_MS
from groundswell.operators.mentions import (
    MENTION_KEY,
    normalize_rsvps,
    first_mention_per_response,
    explode_mentions,
    with_weight_and_bucket,
)
from groundswell.operators.repeats import (
    arrival_order,
    first_after_pause,
    update_recent_arrivals,
    window_turns,
    with_last_seen,
)
from groundswell.settings import Settings
from groundswell.storage.folders import Folder
from groundswell.storage.versions import VersionedFolder
from groundswell.storage.workspace import temporary_tables

Trigger = Mapping[str, str | bool]
"""Keyword arguments for ``DataStreamWriter.trigger``."""

EVERY_MINUTE: Trigger = {"processingTime": "1 minute"}
CONTINUOUS_MICRO_BATCHES: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

_NOTES = "notes.json"
_FRESHNESS_THRESHOLD_MS = MINUTE_MS
_POLL_SECONDS = 0.05

# Micro-batch statistics, computed in one pass. The hot keys (busy_ids) come from a sketch and only choose
# between two exact plans; any other id has few rows, or at most about 0.1% of them.
_BATCH_SUMMARY_EXPRS = (
    "min(arrival_ms) AS first_ms",
    "max(arrival_ms) AS last_ms",
    "max(wall_ms) AS wall_ms",
    "filter(approx_top_k(rsvp_id, 1000) FILTER (WHERE interested), id -> id.count > 1000).item AS busy_ids",
)


class JobState:
    """A job's state snapshot after a micro-batch: named tables, plus numeric metadata in ``notes``."""

    def __init__(self, spark: SparkSession, folder: Folder | None):
        self._spark = spark
        self._folder = folder
        self.notes: dict[str, int] = (
            json.loads(folder.read_text(_NOTES)) if folder else {}
        )

    @property
    def is_initial(self) -> bool:
        """Whether the job has seen no input yet."""
        return not self.notes

    @property
    def as_of(self) -> int:
        """The job's clock; 0 before any input."""
        return self.notes.get("as_of", 0)

    def table(self, name: str, schema: str) -> DataFrame:
        """Read a state table, or return an empty DataFrame before any input."""
        if not self.is_initial:
            return (self._folder / name).read(schema)
        return self._spark.sql(
            f"SELECT inline(cast(array() AS array<struct<{schema}>>)) LIMIT 0"
        )

    def copy_to(self, folder: Folder, as_of: int, **overrides: DataFrame) -> None:
        """Copy the state to a new folder, overriding the clock and the given tables. Metadata is written last."""
        other_names = (
            []
            if self.is_initial
            else [
                name
                for name in self._folder.names()
                if name not in (_NOTES, *overrides)
            ]
        )
        tables = {
            name: self._spark.read.parquet((self._folder / name).path)
            for name in other_names
        }
        for name, df in (tables | overrides).items():
            (folder / name).write(df)
        folder.write_text(
            _NOTES, json.dumps({} if self.is_initial else self.notes | {"as_of": as_of})
        )


class MicroBatch:
    """One micro-batch of a job: its input, the previous state (``before``), and the new state it writes.

    Tables materialized during a batch are removed when it ends.

    Attributes:
        number: the batch ID, which is stable across retries.
        answers: the new rows, as prepared by ``normalize_rsvps``.
        since_ms: the clock before the batch, or the earliest arrival if this is the first batch.
        as_of: the clock after the batch.
        notes: numeric metadata to persist for the next batch.
    """

    def __init__(
        self,
        batch_id: int,
        rows: DataFrame,
        summary: Row,
        before: JobState,
        staging_folder: Folder,
    ):
        self.number = batch_id
        self.before = before
        timestamps = (
            [] if summary.last_ms is None else [summary.first_ms, summary.last_ms]
        )
        if summary.wall_ms is not None and (
            not timestamps
            or summary.wall_ms - summary.last_ms <= _FRESHNESS_THRESHOLD_MS
        ):
            timestamps.append(summary.wall_ms)
        self.since_ms = min(timestamps) if before.is_initial else before.as_of
        self.as_of = max(self.since_ms, *timestamps)
        self.notes = {**before.notes, "as_of": self.as_of}
        if summary.wall_ms is not None or min(timestamps) < self.since_ms:
            arrival = coalesce("arrival_ms", lit(self.as_of))
            rows = rows.withColumn("arrival_ms", greatest(arrival, lit(self.since_ms)))
        self.answers = with_weight_and_bucket(rows)
        self._busy = (
            col("rsvp_id").isin(summary.busy_ids) if summary.busy_ids else lit(False)
        )
        self._draft = staging_folder

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a state table for the next batch and return the stored copy."""
        return (self._draft / name).write(rows)

    def counted_mentions(self, window_ms: int) -> DataFrame:
        """Return the batch's mentions, dropping duplicates within ``window_ms`` of the previous occurrence."""
        return self.first_after_pause(
            explode_mentions(self.answers), MENTION_KEY, ["weight", "bucket"], window_ms
        )

    def first_after_pause(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value_cols: Sequence[str],
        window_ms: int,
    ) -> DataFrame:
        """Deduplicate within and across batches, keeping rows whose key was not seen in the preceding ``window_ms``."""
        recent_df = self._recall_arrivals(rows, keys, window_ms)
        return first_after_pause(
            with_last_seen(rows, keys, value_cols, window_ms, recent_df, self._busy),
            window_ms,
        )

    def window_turns(self, window_ms: int) -> DataFrame:
        """Return each response's first mention, with the sliding windows in which it represents its RSVP."""
        first_mentions_df = first_mention_per_response(self.answers)
        value_cols = ["topic", "weight", "bucket"]
        recent_df = self._recall_arrivals(first_mentions_df, ["rsvp_id"], window_ms)
        return window_turns(
            with_last_seen(
                first_mentions_df,
                ["rsvp_id"],
                value_cols,
                MINUTE_MS,
                recent_df,
                self._busy,
            ),
            window_ms,
        )

    def _recall_arrivals(
        self, rows: DataFrame, keys: Sequence[str], window_ms: int
    ) -> DataFrame:
        """Return each key's last arrival time before this batch, and save the updated times for the next one."""
        key_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in rows.select(*keys).dtypes
        )
        recent_df = self.before.table("recent", f"{key_schema}, last_ms bigint")
        self.keep(
            "recent",
            update_recent_arrivals(rows, keys, self.as_of - window_ms, recent_df),
        )
        return recent_df


class StatefulJob(ABC):
    """Base class for jobs over an RSVP stream that store their offsets and state under one folder.

    A new job starts with empty state, or from a copy of a ``predecessor``'s state. In the latter case it
    skips records up to that state's clock, so the input stream may start earlier.
    """

    def __init__(
        self,
        checkpoint: Folder,
        settings: Settings = Settings(),
        predecessor: Folder | None = None,
    ):
        self.checkpoint = checkpoint
        self.settings = settings
        self._states = VersionedFolder(checkpoint / "state", "batch")
        self._predecessor = predecessor

    @abstractmethod
    def step(self, batch: MicroBatch) -> None:
        """Save the updated state and write the output for one micro-batch.

        The state is committed afterwards, so a failure can replay the same batch. Output writes must
        be idempotent.
        """

    def start(
        self, rsvps: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        """Start or resume the query on a stream that has ``arrival_ms`` and the six RSVP fields."""
        if not (
            predecessor_state := JobState(self.checkpoint.spark, self._predecessor)
        ).is_initial:
            rsvps = rsvps.where(
                f"arrival_ms IS NULL OR arrival_ms > {predecessor_state.as_of}"
            )
        if "wall_ms" not in rsvps.columns:
            rsvps = rsvps.withColumn("wall_ms", lit(None).cast("bigint"))
        required_cols = [
            *arrival_order(rsvps),
            "wall_ms",
            "rsvp_id",
            "mtime",
            "guests",
            "interested",
            "names",
        ]
        writer = (
            normalize_rsvps(rsvps)
            .select(*dict.fromkeys(required_cols))
            .writeStream.foreachBatch(self._run)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=(self.checkpoint / "progress").path
        )

    def run_until(
        self, time_ms: int, rsvps: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> None:
        """Run the job on its trigger and stop it once its clock reaches ``time_ms``."""
        query = self.start(rsvps, trigger)
        try:
            while (state := self.state()).is_initial or state.as_of < time_ms:
                last_progress = query.lastProgress
                while query.lastProgress == last_progress:
                    if query.awaitTermination(_POLL_SECONDS):
                        return
        finally:
            query.stop()

    def state(self) -> JobState:
        """Return the latest committed state, which batch jobs may read while the stream runs."""
        return JobState(
            self.checkpoint.spark, self._states.latest() or self._predecessor
        )

    def _run(self, rows: DataFrame, batch_id: int) -> None:
        last_committed_id = max(self._states.numbers(), default=-1)
        if batch_id <= last_committed_id:
            return
        rows.persist()
        try:
            (summary,) = rows.selectExpr(*_BATCH_SUMMARY_EXPRS).collect()
            if summary.last_ms is None and summary.wall_ms is None:
                return
            with temporary_tables(), self._states.publishing(
                batch_id
            ) as staging_folder:
                batch = MicroBatch(
                    batch_id, rows, summary, self.state(), staging_folder
                )
                self.step(batch)
                staging_folder.write_text(_NOTES, json.dumps(batch.notes))
        finally:
            rows.unpersist()
        self._states.retire(below=last_committed_id)
