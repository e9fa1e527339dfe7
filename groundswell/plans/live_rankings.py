"""Operational scenarios for the streaming ranking job, run against the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from groundswell.functions.clock import HOUR_MS, MINUTE_MS, hour_bucket_from_ms
from groundswell.functions.counts import trend
from groundswell.operators.shard_order import with_shard_time
from groundswell.operators.span import get_arrival_range
from groundswell.plans.replays import replay_records, replay_rsvps
from groundswell.settings import PRODUCTION_CHANNELS, TOP_20_SETTINGS, Settings
from groundswell.sinks.rankings import RankingFolderSink, print_ranking
from groundswell.sinks.service import HttpCache, RankingServiceSink
from groundswell.sources.broker import FolderBroker, read_stored_records, is_subscribed
from groundswell.sources.heartbeat import simulated_clock, with_heartbeat
from groundswell.sources.messages import decode_messages
from groundswell.sources.replay import TableReplay, backlog
from groundswell.sources.tables import BROKER_LOG, FEED_LINES, SAVED_STATES
from groundswell.storage.workspace import (
    resolve_output_folder,
    releasing,
    create_workspace,
)
from groundswell.streaming.job import CONTINUOUS_MICRO_BATCHES, EVERY_MINUTE
from groundswell.streaming.transport import start_relay
from groundswell.streaming.trending import (
    ShardOrderTrendingJob,
    TrendingJob,
    WindowedTrendingJob,
    create_seed_topics,
)


def stream_trending(
    spark: SparkSession,
    data_dir: str,
    channels: str = PRODUCTION_CHANNELS,
    top_n: int = 20,
    last_days: int = 1,
    decay: float = 1.0,
    refresh_ms: int = MINUTE_MS,
) -> DataFrame:
    """Stream the broker log, print the trending topics at each refresh, and return the final ranking.

    Refreshes follow the records' arrival timestamps, so a replay does not wait on the wall clock.
    """
    settings = Settings(top_n, last_days, decay)
    job = TrendingJob(
        create_workspace(spark, "trending"),
        settings,
        [print_ranking],
        refresh_ms=refresh_ms,
    )
    replay_records(job, read_stored_records(spark, data_dir, channels)).publish_now()
    return job.ranking()


def stream_trending_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ranking with windowed counting: each RSVP counts toward one topic, once per window."""
    job = WindowedTrendingJob(
        create_workspace(spark, "windowed"),
        TOP_20_SETTINGS,
        [print_ranking],
        create_seed_topics(spark),
    )
    replay_records(job, read_stored_records(spark, data_dir)).flush()
    return job.ranking()


def stream_minute_rankings(
    spark: SparkSession,
    data_dir: str,
    top_n: str = "",
    last_days: str = "",
    decay: str = "",
    output: str | None = None,
) -> DataFrame:
    """Run the ranking job with a one-minute trigger and return the published per-minute rankings.

    ``top_n``, ``last_days`` and ``decay`` are raw strings; a value that fails to parse falls back to its default.
    The job consumes the stored log as a backlog and stops after the last record.
    """
    records = read_stored_records(spark, data_dir)
    sink = RankingFolderSink(resolve_output_folder(spark, output, "rankings"))
    job = TrendingJob(
        create_workspace(spark, "minute-rankings"),
        Settings.from_text(top_n, last_days, decay),
        [sink],
    )
    if (span := get_arrival_range(records)).rows:
        with backlog(records) as stream:
            job.run_until(span.last_ms, decode_messages(stream), EVERY_MINUTE)
        job.flush()
    return sink.history()


@releasing
def stream_trending_out_of_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly rankings, reading each shard in offset order and counting late records when they are read."""
    sink = RankingFolderSink(resolve_output_folder(spark, output, "rankings"))
    job = ShardOrderTrendingJob(
        create_workspace(spark, "out-of-order"),
        TOP_20_SETTINGS,
        [sink],
        refresh_ms=HOUR_MS,
    )
    records = (
        BROKER_LOG.read(spark, data_dir)
        .where(is_subscribed(PRODUCTION_CHANNELS))
        .drop("msg_key")
    )
    # time_ms only paces the replay to keep the shards in sync. Drop it so the job receives the records as stored.
    with TableReplay(with_shard_time(records), time="time_ms") as replay:
        replay.play(
            job.start(
                decode_messages(replay.stream().drop("time_ms")),
                CONTINUOUS_MICRO_BATCHES,
            )
        )
    job.flush()
    return sink.history()


def stream_trending_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the ranking job mid-stream, resume it from its checkpoint, and return all live topics."""
    checkpoint = create_workspace(spark, "restart")
    with TableReplay(read_stored_records(spark, data_dir)) as replay:
        for max_chunks in (1, None):
            job = TrendingJob(checkpoint, TOP_20_SETTINGS)
            replay.play(
                job.start(decode_messages(replay.stream()), CONTINUOUS_MICRO_BATCHES),
                stretches=max_chunks,
            )
    return job.topics().select("topic", "attendance", "trend")


def stream_state_handover(
    spark: SparkSession, data_dir: str, handover_ms: int | None = None
) -> DataFrame:
    """Start a second ranking job from the first job's state snapshot, and return both jobs' snapshots with scores.

    The handover happens at ``handover_ms``, which defaults to one hour before the last record. Regardless of
    the handover time, the second job's final state matches that of an uninterrupted run.
    """
    workspace = create_workspace(spark, "handover")
    records = read_stored_records(spark, data_dir)
    end_ms = get_arrival_range(records).last_ms
    handover_ms = end_ms - HOUR_MS if handover_ms is None else min(handover_ms, end_ms)
    in_first_run = col("arrival_ms") <= handover_ms

    def save_snapshot(job: TrendingJob, run_id: int, as_of: int) -> DataFrame:
        snapshot = job.hand_over(workspace / f"saved-{run_id}", run_id, as_of)
        score = trend("counts", hour_bucket_from_ms(as_of), job.settings.decay).alias(
            "trend"
        )
        return snapshot.select("run_id", "topic", "last_seen_ms", "counts", score)

    first_snapshot = save_snapshot(
        replay_records(
            TrendingJob(workspace / "run-1", TOP_20_SETTINGS),
            records.where(in_first_run),
        ),
        1,
        handover_ms,
    )
    second_job = TrendingJob(
        workspace / "run-2",
        TOP_20_SETTINGS,
        [print_ranking],
        predecessor=workspace / "saved-1",
    )
    replay_records(second_job, records.where(~in_first_run)).publish_now()
    return first_snapshot.union(save_snapshot(second_job, 2, end_ms))


def stream_trending_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start the ranking job from the saved states, with seven days of retention."""
    initial_state = SAVED_STATES.read(spark, data_dir)
    job = TrendingJob(
        create_workspace(spark, "warm-start"),
        Settings(top_n=20, last_days=7),
        seed=initial_state,
    )
    return replay_rsvps(job, data_dir).ranking()


def stream_trending_wall_clock(
    spark: SparkSession, data_dir: str, minutes_of_silence: int = 72, speed: int = 400
) -> DataFrame:
    """Return per-minute rankings on wall-clock time, showing score decay and topic expiry on an idle feed.

    A single query triggers every minute on a simulated clock that starts at the end of the log. It consumes
    the log as a backlog, then receives only heartbeats, and stops after ``minutes_of_silence``. The clock is
    accelerated by a factor of ``speed`` to shorten the run; ``speed=1`` matches the deployed job.
    """
    workspace = create_workspace(spark, "wall-clock")
    records = read_stored_records(spark, data_dir)
    sink = RankingFolderSink(workspace / "rankings")
    job = TrendingJob(workspace / "checkpoint", TOP_20_SETTINGS, [print_ranking, sink])
    last_ms = get_arrival_range(records).last_ms
    end_ms = last_ms + minutes_of_silence * MINUTE_MS
    with backlog(records) as stream:
        rsvps = decode_messages(with_heartbeat(stream, simulated_clock(last_ms, speed)))
        job.run_until(
            end_ms, rsvps, {"processingTime": f"{MINUTE_MS // speed} milliseconds"}
        )
    return sink.history().where(col("as_of") < end_ms)


def ranking_service_push(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Push per-minute rankings to a cache with idempotent retries, and return the delivered rankings.

    Rankings are sent to the service at ``url``, if set, and then written to a mirror folder.
    """
    workspace = create_workspace(spark, "service-push")
    mirror = RankingFolderSink(workspace / "cache")
    caches = [HttpCache(url), mirror] if url else [mirror]
    job = TrendingJob(
        workspace / "checkpoint",
        TOP_20_SETTINGS,
        [RankingServiceSink(cache) for cache in caches],
    )
    replay_records(job, read_stored_records(spark, data_dir)).flush()
    return mirror.history()


def feed_to_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: relay feed lines to a broker, consume them, and publish per-minute rankings."""
    workspace = create_workspace(spark, "chain")
    # Disable rate limiting: the replay already bounds each step, and splitting a step could break arrival order.
    broker = FolderBroker((workspace / "broker").path, limits_intake=False)
    sink = RankingFolderSink(resolve_output_folder(spark, output, "rankings"))
    job = TrendingJob(workspace / "ranking", sinks=[sink])
    with TableReplay(
        FEED_LINES.read(spark, data_dir).select("arrival_ms", "line_text")
    ) as replay:
        relay = start_relay(
            replay.stream(),
            broker,
            "live",
            workspace / "relay",
            CONTINUOUS_MICRO_BATCHES,
        )
        replay.play(
            relay,
            job.start(
                decode_messages(broker.subscribe(spark, "ranking", "live")),
                CONTINUOUS_MICRO_BATCHES,
            ),
        )
    job.publish_now()
    return sink.latest()
