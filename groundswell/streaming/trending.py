"""The main job: maintain hourly attendance for every live topic and publish the ranking at each refresh."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, sequence, struct, try_sum
from pyspark.sql.streaming import StreamingQuery

from groundswell.functions.clock import MINUTE_MS, hour_bucket_from_ms, start_of_minute
from groundswell.functions.counts import COUNTS_TYPE
from groundswell.operators.history import TickRange, rankings, tick_activity
from groundswell.operators.ranking import rank_state, with_scores
from groundswell.operators.saved import to_saved_state, normalize_counts
from groundswell.operators.shard_order import POSITION_COLUMNS, with_shard_time
from groundswell.operators.spells import (
    STATE_SCHEMA,
    aggregate_activity,
    retained_bucket,
    build_live_state,
    state_to_activity,
    aggregate_window_activity,
)
from groundswell.settings import Settings
from groundswell.sinks.rankings import Ranking, RankingSink
from groundswell.storage.folders import Folder
from groundswell.storage.workspace import materialize, temporary_tables
from groundswell.streaming.job import (
    EVERY_MINUTE,
    MicroBatch,
    JobState,
    StatefulJob,
    Trigger,
)

# Seed topics for the windowed count, so that a new job shows output immediately.
PLACEHOLDER_TOPICS = ("hello", "world")

# Sinks run on the driver. They receive at most this many entries between two Spark jobs.
_MAX_ENTRIES_PER_CHUNK = 500_000


def create_seed_topics(
    spark: SparkSession, names: Sequence[str] = PLACEHOLDER_TOPICS
) -> DataFrame:
    """Create seed topics with no attendance. They score 0 until they are mentioned or expire."""
    topic_col = explode(lit(list(names))).alias("topic")
    return spark.range(1, numPartitions=1).select(
        topic_col, lit(None).cast(COUNTS_TYPE).alias("counts")
    )


class TrendingJob(StatefulJob):
    """Count each topic of each positive RSVP, and rank all live topics at the end of every minute.

    A ranking is published as soon as the job's clock passes the end of its minute. A batch that spans many
    minutes scores them all in one pass, so the sequence of rankings does not depend on batch boundaries. State
    size is bounded by the deduplication window, the retention period and the idle timeout.

    Args:
        sinks: each receives every refreshed ranking, oldest first.
        seed: initial rows of ``topic`` and ``counts``, such as saved states. They are loaded once,
            are treated as arriving at the time of the first input, and then age like any other row.
        refresh_ms: the interval between rankings. It must divide an hour evenly.
        predecessor: a snapshot that another job wrote with ``hand_over``. This job resumes where that one stopped.
    """

    def __init__(
        self,
        checkpoint: Folder,
        settings: Settings = Settings(),
        sinks: Sequence[RankingSink] = (),
        seed: DataFrame | None = None,
        refresh_ms: int = MINUTE_MS,
        predecessor: Folder | None = None,
    ):
        super().__init__(checkpoint, settings, predecessor)
        self._sinks = sinks
        self._seed = seed
        self._refresh_ms = TickRange.checked_length(refresh_ms)

    def topics(self) -> DataFrame:
        """Return the live topics with ``last_seen_ms``, ``counts``, ``attendance`` and ``trend``."""
        state = self.state()
        return with_scores(
            state.table("topics", STATE_SCHEMA),
            hour_bucket_from_ms(state.as_of),
            self.settings.decay,
        )

    def ranking(self) -> DataFrame:
        """Return the ranking as of the job's clock."""
        state = self.state()
        return rank_state(
            state.table("topics", STATE_SCHEMA), state.as_of, self.settings
        )

    def flush(self) -> None:
        """Publish the ranking for the minute that is still open. Call this when the input has ended."""
        state = self.state()
        if not state.is_initial:
            tick = state.as_of // self._refresh_ms
            self._refresh(
                state_to_activity(state.table("topics", STATE_SCHEMA)),
                TickRange(self._refresh_ms, tick, tick),
            )

    def publish_now(self) -> None:
        """Publish the ranking as of the job's clock, without waiting for the minute to end."""
        state = self.state()
        if not state.is_initial:
            self._publish(
                Ranking(
                    state.as_of, [entry.asDict() for entry in self.ranking().collect()]
                )
            )

    def hand_over(
        self, folder: Folder, run_id: int, as_of: int | None = None
    ) -> DataFrame:
        """Write a state snapshot for a successor job to a new folder, and return the saved live topics.

        They are stored in the ``topics`` table with the saved-state schema. ``as_of`` may advance the clock
        to a time up to which the job has processed all input.
        """
        state = self.state()
        as_of = state.as_of if as_of is None else max(as_of, state.as_of)
        activity_df = state_to_activity(state.table("topics", STATE_SCHEMA))
        snapshot_df = to_saved_state(
            build_live_state(activity_df, self._idle_clock(as_of), self.settings),
            run_id,
        )
        state.copy_to(folder, as_of, topics=snapshot_df)
        return JobState(folder.spark, folder).table(
            "topics", snapshot_df.schema.toDDL()
        )

    def step(self, batch: MicroBatch) -> None:
        state_df = batch.before.table("topics", STATE_SCHEMA)
        if batch.before.is_initial and self._seed is not None:
            state_df = normalize_counts(self._seed).withColumn(
                "last_seen_ms", lit(self._idle_clock(batch.since_ms))
            )
        due_ticks = TickRange(
            self._refresh_ms,
            batch.since_ms // self._refresh_ms,
            batch.as_of // self._refresh_ms - 1,
        )
        should_refresh = bool(self._sinks) and due_ticks.first <= due_ticks.last
        activity_df = state_to_activity(state_df).unionByName(
            self._gains(batch, should_refresh)
        )
        if should_refresh:
            activity_df = materialize(activity_df)
            self._refresh(activity_df, due_ticks)
        batch.keep(
            "topics",
            build_live_state(activity_df, self._idle_clock(batch.as_of), self.settings),
        )

    def _gains(self, batch: MicroBatch, by_tick: bool) -> DataFrame:
        """Return the activity rows added by a micro-batch, split by refresh interval if ``by_tick`` is set."""
        mentions_df = batch.counted_mentions(self.settings.repeat_window_ms)
        if by_tick:
            return tick_activity(mentions_df, self._refresh_ms, self.settings)
        activity_df = aggregate_activity(
            mentions_df,
            self.settings.idle_timeout_ms,
            retained_bucket(batch.as_of, self.settings),
        )
        return activity_df.drop("mentions")

    def _idle_clock(self, time_ms: int) -> int:
        """Return the timestamp at the granularity used for idle timeout checks."""
        return time_ms

    def _refresh(self, activity_df: DataFrame, ticks: TickRange) -> None:
        """Publish a ranking for each tick, given the activity up to the end of the range."""
        ticks_per_chunk = max(1, _MAX_ENTRIES_PER_CHUNK // max(1, self.settings.top_n))
        for start in range(ticks.first, ticks.last + 1, ticks_per_chunk):
            chunk = replace(
                ticks, first=start, last=min(start + ticks_per_chunk - 1, ticks.last)
            )
            entries_by_time = defaultdict(list)
            with temporary_tables():
                rankings_table = rankings(activity_df, chunk, self.settings).toArrow()
            for entry in rankings_table.sort_by("rank").to_pylist():
                entries_by_time[entry.pop("as_of")].append(entry)
            for as_of in map(chunk.end_of, range(chunk.first, chunk.last + 1)):
                self._publish(Ranking(as_of, entries_by_time[as_of]))

    def _publish(self, ranking: Ranking) -> None:
        for sink in self._sinks:
            sink(ranking)


class ShardOrderTrendingJob(TrendingJob):
    """Rank topics from a log in which ``arrival_ms`` does not increase monotonically with the offset.

    Each shard is read in offset order, and a record's effective time is the running maximum for its shard. No
    record is dropped, each is attributed to its response's own hour, and published rankings are never revised.
    """

    def start(
        self, rsvps: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        """Start or resume the query on a stream of decoded records, which must include their log position."""
        return super().start(
            rsvps.withColumn("delivery_id", struct(*POSITION_COLUMNS)), trigger
        )

    def step(self, batch: MicroBatch) -> None:
        shard_time_df = with_shard_time(batch.answers.select("*", "delivery_id.*"))
        batch.answers = shard_time_df.drop(
            "arrival_ms", *POSITION_COLUMNS
        ).withColumnRenamed("time_ms", "arrival_ms")
        super().step(batch)


class WindowedTrendingJob(TrendingJob):
    """Count only an RSVP's first topic, once for every minute that it stays in the sliding window.

    An RSVP's contribution therefore accumulates over the length of the deduplication window, and a duplicated
    RSVP accumulates for longer. Use this job to stay comparable with metrics that were computed this way.
    """

    _OWED = "topic string, bucket bigint, from_minute bigint, to_minute bigint, weight bigint"

    def _gains(self, batch: MicroBatch, by_tick: bool) -> DataFrame:
        """Return the increments up to the current minute. Future increments are saved in the ``owed`` table."""
        current_minute = batch.as_of // MINUTE_MS
        pending_df = materialize(
            batch.window_turns(self.settings.repeat_window_ms)
            .unionByName(
                batch.before.table("owed", self._OWED), allowMissingColumns=True
            )
            .groupBy("topic", "bucket", "from_minute", "to_minute")
            .agg(try_sum("weight").alias("weight"))
        )
        future_df = pending_df.where(f"to_minute > {current_minute}")
        batch.keep(
            "owed",
            future_df.withColumn(
                "from_minute", expr(f"greatest(from_minute, {current_minute + 1})")
            ),
        )
        if not by_tick:
            return aggregate_window_activity(pending_df, batch.as_of, self.settings)
        per_minute_df = pending_df.withColumn(
            "minute", explode(sequence("from_minute", "to_minute"))
        ).where(f"minute <= {current_minute}")
        grouped = per_minute_df.groupBy(
            "topic", "bucket", (col("minute") * MINUTE_MS).alias("first_ms")
        )
        return grouped.agg(try_sum("weight").alias("attendance")).withColumn(
            "last_ms", col("first_ms")
        )

    def _idle_clock(self, time_ms: int) -> int:
        return start_of_minute(time_ms)

    def _refresh(self, activity_df: DataFrame, ticks: TickRange) -> None:
        """Shift activity to the end of its minute, when rankings are computed, so idle time is in whole minutes."""
        shifted_cols = {
            name: col(name) + (MINUTE_MS - 1) for name in ("first_ms", "last_ms")
        }
        super()._refresh(activity_df.withColumns(shifted_cols), ticks)
