"""Jobs that report on the topic state at the end of every hour, including hours with no activity."""

from abc import abstractmethod

from pyspark.sql import DataFrame

from groundswell.functions.clock import HOUR_MS
from groundswell.operators.history import (
    TickRange,
    detect_ranking_changes,
    rankings,
    snapshots,
    tick_activity,
)
from groundswell.operators.spells import (
    STATE_SCHEMA,
    build_live_state,
    state_to_activity,
)
from groundswell.settings import Settings
from groundswell.storage.folders import Folder
from groundswell.storage.versions import VersionedFolder
from groundswell.storage.workspace import materialize
from groundswell.streaming.job import MicroBatch, StatefulJob


class HourlyJob(StatefulJob):
    """Report each hour exactly once, as soon as the job's clock passes the end of that hour.

    Hours that close in the same batch are written to one output subdirectory, ``through=<last hour>``.
    """

    def __init__(
        self, checkpoint: Folder, output: Folder, settings: Settings = Settings()
    ):
        super().__init__(checkpoint, settings)
        self._reports = VersionedFolder(output.create(), "through")

    def flush(self) -> None:
        """Report the hour that is still open. Call this when the input has ended."""
        state = self.state()
        if not state.is_initial:
            hour = state.as_of // HOUR_MS
            self._close(
                state_to_activity(state.table("topics", STATE_SCHEMA)), hour, hour
            )

    def step(self, batch: MicroBatch) -> None:
        new_activity = tick_activity(
            batch.counted_mentions(self.settings.repeat_window_ms),
            HOUR_MS,
            self.settings,
        )
        prev_activity = state_to_activity(batch.before.table("topics", STATE_SCHEMA))
        activity = prev_activity.unionByName(new_activity)
        prev_hour = batch.since_ms // HOUR_MS
        hour = batch.as_of // HOUR_MS
        if hour > prev_hour:
            activity = materialize(activity)
            self._close(activity, prev_hour, hour - 1)
        batch.keep("topics", build_live_state(activity, batch.as_of, self.settings))

    def _close(self, activity: DataFrame, first_hour: int, last_hour: int) -> None:
        """Report ``first_hour`` through ``last_hour`` inclusive, skipping hours already reported."""
        first_hour = max([first_hour, *(hour + 1 for hour in self._reports.numbers())])
        if first_hour <= last_hour:
            with self._reports.publishing(last_hour) as staging_dir:
                self._report(
                    activity, TickRange(HOUR_MS, first_hour, last_hour), staging_dir
                )

    @abstractmethod
    def _report(
        self, activity: DataFrame, hours: TickRange, staging_dir: Folder
    ) -> None:
        """Write the report for ``hours``, given the activity up to the end of that range."""


class SnapshotJob(HourlyJob):
    """Snapshot every live topic's attendance and score, partitioned by ``as_of=<end of the hour>``."""

    def read(self) -> DataFrame:
        """Read all published snapshots."""
        df = self._reports.folder.read(
            "topic string, attendance bigint, trend bigint, as_of bigint"
        )
        return df.select("as_of", "topic", "attendance", "trend")

    def _report(
        self, activity: DataFrame, hours: TickRange, staging_dir: Folder
    ) -> None:
        snapshots_df = snapshots(activity, hours, self.settings)
        snapshots_df.hint("rebalance", "as_of").write.partitionBy("as_of").parquet(
            staging_dir.path
        )


class RankingChangesJob(HourlyJob):
    """Report the topics that entered or left the published ranking."""

    def read(self) -> DataFrame:
        """Read all published ranking changes."""
        return self._reports.folder.read(
            "as_of bigint, topic string, movement string"
        ).drop("through")

    def _report(
        self, activity: DataFrame, hours: TickRange, staging_dir: Folder
    ) -> None:
        # Save the rankings in a directory hidden from readers so the next report can compare against them.
        ranked_df = (staging_dir / "_kept/lists").write(
            rankings(activity, hours, self.settings).select("as_of", "topic")
        )
        if previous_dir := self._reports.latest():
            ranked_df = ranked_df.unionByName(
                (previous_dir / "_kept/lists").read(ranked_df.schema)
            )
        detect_ranking_changes(ranked_df, hours).write.mode("append").parquet(
            staging_dir.path
        )
