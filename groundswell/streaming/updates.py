"""Jobs that append RSVP and topic updates to a folder with exactly-once semantics."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

from groundswell.functions.clock import MINUTE_MS
from groundswell.operators.running_totals import BUFFER_SCHEMA, running_totals
from groundswell.operators.spells import aggregate_activity, aggregate_sessions
from groundswell.settings import Settings
from groundswell.storage.folders import Folder
from groundswell.storage.versions import AppendLog
from groundswell.storage.workspace import materialize
from groundswell.streaming.job import MicroBatch, StatefulJob


class AppendOnlyJob(StatefulJob):
    """Base class for jobs that write an append-only table with the columns in ``SCHEMA``."""

    SCHEMA: str

    def __init__(
        self, checkpoint: Folder, output: Folder, settings: Settings = Settings()
    ):
        super().__init__(checkpoint, settings)
        self._log = AppendLog(output, self.SCHEMA)

    def read(self) -> DataFrame:
        """Read all output written so far."""
        return self._log.read()

    def step(self, batch: MicroBatch) -> None:
        self._log.append(batch.number, self._advance(batch))

    @abstractmethod
    def _advance(self, batch: MicroBatch) -> DataFrame:
        """Save the updated state and return the rows to append."""


class CleanFeedJob(AppendOnlyJob):
    """Emit positive RSVPs, dropping duplicates of an ``rsvp_id`` within the deduplication window."""

    SCHEMA = "delivery_id bigint, rsvp_id bigint, arrival_ms bigint, mtime bigint, guests bigint"

    def _advance(self, batch: MicroBatch) -> DataFrame:
        positive_df = batch.answers.where("interested")
        return batch.first_after_pause(
            positive_df,
            ["rsvp_id"],
            ["mtime", "guests"],
            self.settings.repeat_window_ms,
        )


class SlidingWindowJob(AppendOnlyJob):
    """Emit one mention per RSVP for each deduplication window that contains it, with a one-minute slide.

    The first mention in a window is kept and later ones cannot replace it, so each window is written
    when that mention arrives and never has to stay open.
    """

    SCHEMA = "window_end_ms bigint, rsvp_id bigint, topic string, weight bigint, bucket bigint"

    def _advance(self, batch: MicroBatch) -> DataFrame:
        window_ranges_df = batch.window_turns(self.settings.repeat_window_ms)
        return window_ranges_df.withColumn(
            "minute", explode(sequence("from_minute", "to_minute"))
        ).selectExpr(
            f"(minute + 1) * {MINUTE_MS} AS window_end_ms",
            "rsvp_id",
            "topic",
            "weight",
            "bucket",
        )


class IdleExpiryJob(AppendOnlyJob):
    """Emit an expiry record with session totals for each topic that times out, and evict it from state."""

    SCHEMA = "topic string, expired_ms bigint, mentions bigint, attendance bigint"

    _OPEN = "topic string, first_ms bigint, last_ms bigint, mentions bigint, attendance bigint"

    def _advance(self, batch: MicroBatch) -> DataFrame:
        timeout_ms = self.settings.idle_timeout_ms
        new_activity_df = aggregate_activity(
            batch.counted_mentions(self.settings.repeat_window_ms), timeout_ms
        )
        activity_df = new_activity_df.unionByName(
            batch.before.table("open", self._OPEN)
        )
        sessions_df = materialize(aggregate_sessions(activity_df, timeout_ms))
        is_expired = col("last_ms") < batch.as_of - timeout_ms
        batch.keep("open", sessions_df.where(~is_expired).drop("spell_no"))
        return sessions_df.where(is_expired).selectExpr(
            "topic", f"last_ms + {timeout_ms} AS expired_ms", "mentions", "attendance"
        )


class RunningTotalsJob(AppendOnlyJob):
    """Emit a topic's running total over the retention period after each deduplicated mention."""

    SCHEMA = "delivery_id bigint, topic string, total bigint"

    def _advance(self, batch: MicroBatch) -> DataFrame:
        mentions_df = batch.counted_mentions(self.settings.repeat_window_ms)
        buffer_df = batch.before.table("held", BUFFER_SCHEMA)
        updates_df, buffer_df = running_totals(mentions_df, buffer_df, self.settings)
        batch.keep(
            "held",
            buffer_df.where(
                col("arrival_ms") >= batch.as_of - self.settings.idle_timeout_ms
            ),
        )
        return updates_df
