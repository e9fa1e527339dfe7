"""Tests for streaming jobs with varying micro-batch boundaries, restarts, failures and out-of-order data."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from groundswell import Settings
from groundswell.plans import ingest_sql, live_state_sql
from groundswell.plans.ingest import broker_subscribe
from groundswell.plans.live_state import stream_running_totals
from groundswell.settings import TOP_20_SETTINGS
from groundswell.sinks.rankings import print_ranking
from groundswell.sources.broker import KafkaBroker, create_broker
from groundswell.sources.messages import decode_messages
from groundswell.sources.tables import BROKER_LOG
from groundswell.streaming.hourly import HourlyJob, RankingChangesJob, SnapshotJob
from groundswell.streaming.job import AVAILABLE_NOW
from groundswell.streaming.tallies import (
    FeedHealthJob,
    LateAttendanceJob,
    LatestAnswersJob,
)
from groundswell.streaming.transport import Archive
from groundswell.streaming.trending import (
    TrendingJob,
    WindowedTrendingJob,
    create_seed_topics,
)
from groundswell.streaming.updates import (
    CleanFeedJob,
    IdleExpiryJob,
    RunningTotalsJob,
    SlidingWindowJob,
)
from tests import model
from tests.compare import assert_tables_equal, run_sql
from tests.feeds import (
    SAMPLE_DELIVERIES,
    MINUTE_MS,
    START_BUCKET,
    to_arrow_table,
    at,
    make_delivery,
    read_rows,
    make_record,
    deliveries_to_records,
)
from tests.streams import StreamInputFolder, fail_after_output, delete_last_commit


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (CleanFeedJob, ingest_sql.CLEAN_FEED),
        (SlidingWindowJob, ingest_sql.SLIDING_WINDOWS),
        (IdleExpiryJob, live_state_sql.EXPIRY_NOTICES),
        (LateAttendanceJob, live_state_sql.LATE_CREDITS),
        (SnapshotJob, live_state_sql.HOURLY_SNAPSHOTS),
        (RankingChangesJob, live_state_sql.RANKING_CHANGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_output_is_exactly_once_across_restarts_and_crash(
    folder, awkward_dir, job_type, statement
):
    def create_job():
        return job_type(folder / "checkpoint", folder / "output", TOP_20_SETTINGS)

    rows = model.sort_by_arrival(read_rows(awkward_dir))
    # Each batch boundary separates a "yes" RSVP from a duplicate that arrives in the same millisecond.
    split_points = [
        index
        for index, (a, b) in enumerate(zip(rows, rows[1:]), 1)
        if model.says_yes(a)
        and model.says_yes(b)
        and all(a[column] == b[column] for column in ("rsvp_id", "arrival_ms"))
    ]
    first_split = split_points[len(split_points) // 3]
    second_split = split_points[-2]
    source = StreamInputFolder(folder)
    source.feed(create_job(), rows[:first_split])
    with pytest.raises(StreamingQueryException, match="staged crash"):
        source.feed(fail_after_output(create_job()), rows[first_split:second_split])
    source.feed(job := create_job(), rows[second_split:])
    if isinstance(job, HourlyJob):
        job.flush()
        job.flush()
    assert_tables_equal(job.read().toArrow(), run_sql(statement, awkward_dir))


def test_windowed_trending_carries_pending_increments_across_batches(spark, folder):
    source = StreamInputFolder(folder)
    job = WindowedTrendingJob(folder / "checkpoint", seed=create_seed_topics(spark))
    source.feed(job, SAMPLE_DELIVERIES[:1])
    assert job.ranking().collect() == [(1, "A", 3), (2, "hello", 0), (3, "world", 0)]
    source.feed(job, SAMPLE_DELIVERIES[1:5])
    source.feed(job, [SAMPLE_DELIVERIES[5], make_delivery(6, 130, response="no")])
    assert job.ranking().collect() == [(1, "A", 23), (2, "E3", 12), (3, "B", 6)]


def test_windowed_trending_breaks_timestamp_ties_by_smallest_topic(folder):
    source = StreamInputFolder(folder, BROKER_LOG)
    job = WindowedTrendingJob(folder / "checkpoint")
    source.drop(
        deliveries_to_records([make_delivery(1, 0, [topic]) for topic in "BAC"])
    )
    job.start(decode_messages(source.stream), AVAILABLE_NOW).awaitTermination()
    assert job.ranking().collect() == [(1, "A", 1)]


def test_restarted_job_skips_processed_batches_and_restores_dedup_state(folder, capsys):
    source = StreamInputFolder(folder)
    checkpoint = folder / "checkpoint"
    source.feed(TrendingJob(checkpoint), [make_delivery(1, 0, ["A"], "E", guests=2)])
    delete_last_commit(checkpoint / "progress")
    job = TrendingJob(checkpoint, sinks=[print_ranking])
    source.feed(
        job,
        [make_delivery(1, 10, ["A"], "E", guests=2), make_delivery(2, 10, event="E")],
    )
    assert job.ranking().collect() == [(1, "E", 4), (2, "A", 3)]
    expected_blocks = (
        f"{'-' * 43}\nTime: {at(minute) - 1} ms\n{'-' * 43}\nA\nE\n\n"
        for minute in range(1, 11)
    )
    assert capsys.readouterr().out == "".join(expected_blocks)


def test_state_evicts_expired_ids_old_buckets_and_idle_topics(folder):
    source = StreamInputFolder(folder)
    job = TrendingJob(folder / "checkpoint", Settings(last_days=0))
    source.feed(
        job, [make_delivery(1, 0, ["idle"], "busy"), make_delivery(2, 59, event="busy")]
    )
    source.feed(job, [make_delivery(3, 71, event="busy")])
    assert job.topics().collect() == [("busy", at(71), [(START_BUCKET + 1, 1)], 1, 1)]
    assert job.state().table("recent", "rsvp_id bigint").collect() == [(3,)]


def test_seed_state_is_loaded_once_and_expires_when_idle(spark, folder):
    hourly_count = {"bucket": START_BUCKET, "attendance": 10}
    saved_states = [
        {"topic": topic, "run_id": run_id, "counts": [hourly_count, None]}
        for topic in "AB"
        for run_id in (1, 2)
    ]
    seed_df = spark.createDataFrame(to_arrow_table("saved_states", saved_states))
    source = StreamInputFolder(folder)
    job = TrendingJob(folder / "checkpoint", Settings(decay=0), seed=seed_df)
    source.feed(
        job, [make_delivery(1, 0, response="no"), make_delivery(2, 70, event="A")]
    )
    assert job.ranking().collect() == [(1, "A", 21), (2, "B", 20)]
    source.feed(job, [make_delivery(3, 71, event="A")])
    assert job.ranking().collect() == [(1, "A", 22)]


def test_late_rows_are_counted_and_late_duplicates_are_dropped(folder):
    source = StreamInputFolder(folder)
    job = TrendingJob(folder / "checkpoint", Settings(decay=0))
    source.feed(job, [make_delivery(1, 200, event="A")])
    source.feed(job, [make_delivery(1, 195, event="A"), make_delivery(2, 0, event="A")])
    assert job.ranking().collect() == [(1, "A", 2)]


def test_guest_count_overflow_does_not_fail_job(folder):
    source = StreamInputFolder(folder)
    job = TrendingJob(folder / "checkpoint")
    overflow_rows = [
        make_delivery(rsvp_id, 0, event="absurd", guests=2**63 - rsvp_id)
        for rsvp_id in (1, 2, 3)
    ]
    source.feed(job, [*overflow_rows, make_delivery(4, 0, event="plain")])
    assert job.ranking().collect() == [(1, "plain", 1), (2, "absurd", 0)]


def test_running_totals_handle_skewed_rsvp_ids(folder):
    rng = random.Random(0)
    minutes = [start + rng.random() * 25 for start in (0, 36, 70) for _ in range(500)]
    ids = [None] * 9 + [5]
    events = "ABCDEFGH" * 9 + "xyz"
    rows = [
        make_delivery(rng.choice(ids), minute, event=rng.choice(events))
        for minute in minutes
    ]
    rows = model.sort_by_arrival(rows * 2)
    source = StreamInputFolder(folder)
    job = RunningTotalsJob(folder / "checkpoint", folder / "output")
    source.feed(job, rows[:1500])
    source.feed(job, rows[1500:])
    assert sorted(job.read().collect()) == sorted(model.running_totals(rows))


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_running_totals_match_reference_model(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = model.running_totals(read_rows(data_dir))
    assert sorted(stream_running_totals(spark, data_dir).collect()) == sorted(expected)


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("timeout_ms", [70 * MINUTE_MS, 25 * MINUTE_MS])
def test_running_totals_handle_stale_buckets_across_chunks_and_batches(
    folder, timeout_ms
):
    rng = random.Random(timeout_ms)
    rows = []
    minute = 0
    event_minute = 0
    for rsvp_id in range(900):
        minute += rng.choice([0, 0, 0, 1, 5, 20] * 4 + [26, 71]) if rsvp_id < 600 else 0
        event_minute = rng.choice(
            [event_minute] * 7 + [minute, minute - 60, minute + 60, -600]
        )
        rows.append(
            make_delivery(
                rsvp_id,
                minute,
                event=rng.choice("AAAB"),
                mtime=at(event_minute),
                guests=rng.randint(-2, 9),
            )
        )
    source = StreamInputFolder(folder)
    job = RunningTotalsJob(
        folder / "checkpoint",
        folder / "output",
        Settings(last_days=0, idle_timeout_ms=timeout_ms),
    )
    for batch in (rows[:200], rows[200:201], rows[201:]):
        source.feed(job, batch)
    assert sorted(job.read().collect()) == sorted(
        model.running_totals(rows, 0, timeout_ms)
    )


def test_latest_answers_handle_out_of_order_rows_and_batch_replay(folder, awkward_dir):
    rows = read_rows(awkward_dir)
    source = StreamInputFolder(folder)
    for batch in (rows[:300], rows[300:580], rows[580:]):
        source.feed(
            job := LatestAnswersJob(folder / "checkpoint", folder / "output"), batch
        )
        delete_last_commit(folder / "checkpoint")
    expected = run_sql(ingest_sql.LATEST_ANSWERS, awkward_dir)
    assert_tables_equal(job.read().select(expected.column_names).toArrow(), expected)


def test_feed_health_counts_records_in_any_order(folder, awkward_dir):
    rows = read_rows(awkward_dir, "rsvp_messages")
    source = StreamInputFolder(folder, BROKER_LOG)
    for batch in (rows[:300], rows[300:]):
        source.feed(
            job := FeedHealthJob(folder / "checkpoint", folder / "output"), batch
        )
        delete_last_commit(folder / "checkpoint")
    assert_tables_equal(
        job.read().toArrow(), run_sql(ingest_sql.FEED_HEALTH, awkward_dir)
    )


def test_feed_health_drops_records_older_than_watermark(folder):
    source = StreamInputFolder(folder, BROKER_LOG)
    job = FeedHealthJob(folder / "checkpoint", folder / "output", "1 hour")
    source.feed(
        job,
        [
            make_record(at(0), "{}"),
            make_record(at(90), "{}"),
            make_record(at(120), "{}"),
        ],
    )
    source.feed(job, [make_record(at(0), "{}"), make_record(at(90), "{}")])
    assert [row.record_count for row in sorted(job.read().collect())] == [1, 2, 1]


def test_archive_writes_exactly_once_and_quarantines_malformed_records_with_raw_bytes(
    folder,
):
    source = StreamInputFolder(folder, BROKER_LOG)
    archive = Archive(folder / "checkpoint", folder / "output")
    # Synthetic record truncated in the middle of a multi-byte UTF-8 character.
    truncated_record = make_record(at(0), b'{"response":"\xc3')
    source.feed(
        archive, [truncated_record, *deliveries_to_records(SAMPLE_DELIVERIES[:2])]
    )
    delete_last_commit(folder / "checkpoint")
    source.feed(archive, deliveries_to_records(SAMPLE_DELIVERIES[2:]))
    assert sorted(row.rsvp_id for row in archive.rsvps().collect()) == [
        1,
        1,
        2,
        3,
        4,
        5,
    ]
    assert archive.quarantine().drop("epoch_day").toArrow().to_pylist() == [
        truncated_record
    ]


def test_consumer_group_resumes_from_last_offset(spark, folder):
    def subscribe(group_id):
        received_df = broker_subscribe(
            spark,
            "",
            str(source.path),
            group_id,
            "live,mirror",
            (folder / "output").path,
        )
        return [row[-2:] for row in received_df.orderBy("msg_offset").collect()]

    source = StreamInputFolder(folder, BROKER_LOG)
    source.drop(
        [
            make_record(0, "a", msg_key=b"k"),
            make_record(0, "b", " mirror"),
            make_record(0, "c", "Live"),
        ]
    )
    assert subscribe("one") == [("k", "a")]
    source.drop(
        [
            make_record(0, None),
            make_record(0, "", "mirror"),
            make_record(0, "🎲".encode()[:3]),
        ]
    )
    assert (
        subscribe("one")
        == subscribe("two")
        == [("k", "a"), (None, None), (None, ""), (None, "�")]
    )


def test_broker_subscribe_returns_all_subscribed_records_from_stored_log(
    spark, awkward_dir
):
    expected = {
        (row["channel"], row["msg_offset"]): (
            None if value is None else value.decode(errors="replace")
        )
        for row in read_rows(awkward_dir, "rsvp_messages")
        for value in [row["msg_value"]]
        if row["channel"] in ("live", "mirror")
    }
    received = broker_subscribe(spark, awkward_dir).collect()
    assert len(received) == len(expected)
    assert {
        (row.channel, row.msg_offset): row.value_text for row in received
    } == expected


def test_kafka_broker_builds_options_and_converts_records(spark):
    broker = create_broker("one:9092,two:9092", startingOffsets="earliest")
    assert broker.options("ranking", "live,mirror,live") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.group.id": "ranking",
        "subscribe": "live,mirror",
        "startingOffsets": "earliest",
    }
    kafka_df = spark.sql(
        """SELECT binary(NULL) AS key, binary('{}') AS value, 'live' AS topic, 3 AS partition, 9L AS offset,
                  timestamp_millis(1234) AS timestamp, 0 AS timestampType"""
    )
    records_df = KafkaBroker.from_kafka(kafka_df)
    assert records_df.dtypes == spark.createDataFrame([], BROKER_LOG.schema).dtypes
    assert records_df.collect() == [("live", 3, 9, 1234, None, b"{}")]
    assert KafkaBroker.to_kafka(records_df).collect() == [
        Row(topic="live", key=None, value=b"{}")
    ]
