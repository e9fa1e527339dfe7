"""Tests that ranking refreshes are driven only by time and match the reference model at every minute."""

import json
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from groundswell import Settings
from groundswell.plans import live_rankings
from groundswell.plans.replays import replay_records
from groundswell.settings import TOP_20_SETTINGS
from groundswell.sinks.rankings import RankingFolderSink
from groundswell.sinks.service import HttpCache
from groundswell.sources import intake
from groundswell.sources.broker import FolderBroker, read_stored_records
from groundswell.sources.heartbeat import with_heartbeat
from groundswell.sources.messages import decode_messages
from groundswell.sources.tables import BROKER_LOG
from groundswell.streaming.job import AVAILABLE_NOW
from groundswell.streaming.trending import TrendingJob, WindowedTrendingJob
from tests import model
from tests.feeds import (
    HOUR_MS,
    MINUTE_MS,
    at,
    make_delivery,
    make_line,
    message,
    read_rows,
    make_record,
    deliveries_to_records,
    write_tables,
)
from tests.streams import StreamInputFolder, fail_after_output


@pytest.fixture(scope="module")
def rows(awkward_dir):
    """Return the edge-case deliveries renumbered in message sort order, since messages have no ``delivery_id``."""

    def sort_key(row):
        first_topic = next(model.mentions([row]), [""])[0]
        return row["arrival_ms"], row["mtime"] or 0, row["guests"] or 0, first_topic

    return [
        row | {"delivery_id": index}
        for index, row in enumerate(sorted(read_rows(awkward_dir), key=sort_key))
    ]


@pytest.fixture(scope="module")
def data_dir(rows, tmp_path_factory):
    lines = [make_line(row["arrival_ms"], message(row)) for row in rows]
    return write_tables(
        tmp_path_factory.mktemp("messages"),
        rsvp_messages=deliveries_to_records(rows),
        feed_lines=lines,
    )


@pytest.fixture
def small_batches(monkeypatch, many_slices):
    monkeypatch.setattr(intake, "record_limit", lambda spark: 300)
    monkeypatch.setattr(intake, "byte_limit", lambda spark: 20_000)


@pytest.fixture
def printed(monkeypatch):
    monkeypatch.setattr(live_rankings, "print_ranking", (published := []).append)
    return published


def rankings_by_time(published) -> dict[int, list[tuple]]:
    assert [ranking.as_of for ranking in published] == sorted(
        {ranking.as_of for ranking in published}
    )
    return {
        ranking.as_of: [tuple(entry.values()) for entry in ranking.entries]
        for ranking in published
    }


def flatten_rankings(rankings: dict[int, list[tuple]]) -> list[tuple]:
    return sorted(
        (as_of, *entry) for as_of, entries in rankings.items() for entry in entries
    )


@pytest.mark.parametrize("cut", [None, "small_batches"])
def test_ranking_is_printed_every_minute_regardless_of_batch_size(
    spark, request, rows, data_dir, printed, cut
):
    if cut:
        request.getfixturevalue(cut)
    final_ranking = live_rankings.stream_trending(spark, data_dir).collect()
    refresh_times = [*model.period_ends(rows)[:-1], rows[-1]["arrival_ms"]]
    assert rankings_by_time(printed) == model.rankings_at(
        model.deduplicate_by_gap(rows), refresh_times
    )
    assert final_ranking == rankings_by_time(printed)[refresh_times[-1]]


@pytest.mark.parametrize("stretches", [1, 4])
def test_windowed_counting_publishes_every_minute_regardless_of_batch_size(
    spark, folder, rows, data_dir, stretches
):
    job = WindowedTrendingJob(folder, TOP_20_SETTINGS, [(published := []).append])
    replay_records(job, read_stored_records(spark, data_dir), stretches).flush()
    assert rankings_by_time(published) == model.rankings_at(
        model.count_in_sliding_windows(rows), model.period_ends(rows)
    )
    assert len((folder / "state").names()) == min(stretches, 2)


@pytest.mark.usefixtures("small_batches")
def test_ranking_is_pushed_and_mirrored_every_minute(
    spark, rows, data_dir, monkeypatch
):
    pushed_times = []
    monkeypatch.setattr(
        HttpCache,
        "put",
        lambda _, key, document: pushed_times.append(json.loads(document)["as_of"]),
    )
    mirrored_rows = live_rankings.ranking_service_push(
        spark, data_dir, "https://cache.example"
    ).collect()
    assert pushed_times == model.period_ends(rows)
    assert sorted(mirrored_rows) == flatten_rankings(
        model.rankings_at(model.deduplicate_by_gap(rows), pushed_times)
    )


@pytest.mark.usefixtures("small_batches")
def test_end_to_end_pipeline_publishes_to_folder_every_minute(
    spark, folder, rows, data_dir
):
    live_rankings.feed_to_ranking(spark, data_dir, folder.path)
    refresh_times = [*model.period_ends(rows)[:-1], rows[-1]["arrival_ms"]]
    assert len(folder.names()) == len(refresh_times)
    expected = model.rankings_at(
        model.deduplicate_by_gap(rows), refresh_times, top_n=10
    )
    assert sorted(RankingFolderSink(folder).history().collect()) == flatten_rankings(
        expected
    )


@pytest.mark.usefixtures("small_batches", "printed")
def test_wall_clock_mode_preserves_backlog_timestamps_and_refreshes_while_idle(
    spark, rows, data_dir, monkeypatch
):
    batch_times, original_step = [], TrendingJob.step
    monkeypatch.setattr(
        TrendingJob,
        "step",
        lambda job, batch: (batch_times.append(batch.as_of), original_step(job, batch)),
    )
    actual = live_rankings.stream_trending_wall_clock(spark, data_dir).collect()
    refresh_times = model.period_ends(
        [*rows, {"arrival_ms": rows[-1]["arrival_ms"] + 71 * MINUTE_MS}]
    )
    assert sorted(actual) == flatten_rankings(
        model.rankings_at(model.deduplicate_by_gap(rows), refresh_times)
    )
    assert batch_times[1] < rows[-1]["arrival_ms"] < batch_times[-1]


def test_wall_clock_mode_expires_topic_while_feed_is_idle(spark, folder):
    source = StreamInputFolder(folder, BROKER_LOG)
    settings = Settings(decay=0, idle_timeout_ms=6000)
    published = []
    job = TrendingJob(
        folder / "checkpoint", settings, [published.append], refresh_ms=1000
    )
    rsvps_df = decode_messages(
        with_heartbeat(FolderBroker(str(source.path)).subscribe(spark, "test", "live"))
    )
    now_ms = time.time_ns() // 10**6
    source.drop(
        [make_record(now_ms, message(make_delivery(1, 0, event="A", mtime=now_ms)))]
    )
    job.run_until(now_ms + 8000, rsvps_df, {"processingTime": "1 second"})
    refresh_times = model.period_ends(
        [{"arrival_ms": now_ms}, {"arrival_ms": published[-1].as_of}], 1000
    )
    assert refresh_times[-1] > now_ms + 6000
    assert rankings_by_time(published) == {
        as_of: [(1, "A", 1)] * (as_of <= now_ms + 6000) for as_of in refresh_times
    }


def test_future_dated_record_counts_immediately_without_advancing_clock(folder):
    source = StreamInputFolder(folder, BROKER_LOG)

    def ingest_and_rank(minute, row):
        source.drop(deliveries_to_records([row]))
        job = TrendingJob(folder / "checkpoint")
        job.start(
            decode_messages(with_heartbeat(source.stream, lit(at(minute)))),
            AVAILABLE_NOW,
        ).awaitTermination()
        return job.ranking().collect()

    future_ms = at(3 * 24 * 60)
    assert ingest_and_rank(0, make_delivery(1, 0, event="A", guests=9)) == [
        (1, "A", 10)
    ]
    assert ingest_and_rank(1, make_delivery(2, 1, event="B", arrival_ms=future_ms)) == [
        (1, "A", 10),
        (2, "B", 1),
    ]
    assert ingest_and_rank(2, make_delivery(3, 2, event="B", guests=9)) == [
        (1, "B", 11),
        (2, "A", 10),
    ]
    assert sorted((folder / "checkpoint/state").names()) == ["batch=1", "batch=2"]


def test_crash_recovery_does_not_lose_or_change_published_rankings(folder):
    source = StreamInputFolder(folder)
    sink = RankingFolderSink(folder / "lists")
    make_job = partial(TrendingJob, folder / "checkpoint", sinks=[sink])
    rows = [
        make_delivery(rsvp_id, minute, event=name)
        for rsvp_id, (minute, name) in enumerate(zip([0, 1.5, 1.6, 4], "ABBA"))
    ]
    with pytest.raises(StreamingQueryException, match="staged crash"):
        source.feed(fail_after_output(make_job()), rows[:2])
    source.feed(job := make_job(), rows[2:])
    job.flush()
    expected = model.rankings_at(
        model.deduplicate_by_gap(rows), model.period_ends(rows)
    )
    assert sorted(sink.history().collect()) == flatten_rankings(expected)


def test_extreme_timestamps_and_guest_counts_do_not_stop_refreshes(folder):
    job = TrendingJob(folder / "checkpoint", sinks=[(published := []).append])
    extreme_rows = [
        make_delivery(
            n, 0, event="absurd", guests=2**63 - 2, mtime=[2**63 - 1, -(2**63)][n % 2]
        )
        for n in range(4)
    ]
    StreamInputFolder(folder).feed(
        job,
        [
            *extreme_rows,
            make_delivery(5, 0, event="plain"),
            make_delivery(6, 3, response="no"),
        ],
    )
    assert list(rankings_by_time(published).values()) == 3 * [
        [(1, "plain", 1), (2, "absurd", 0)]
    ]


def test_handover_preserves_deduplication_and_idle_timeout_state(
    spark, tmp_path, printed
):
    rows = [
        make_delivery(1, 0, event="old"),
        *(
            make_delivery(*id_and_minute, event="A")
            for id_and_minute in ((2, 58), (2, 62), (3, 71))
        ),
    ]
    data_dir = write_tables(tmp_path, rsvp_messages=deliveries_to_records(rows))
    for handover_ms, expected_snapshot in (
        (at(60), [(1, "A", at(58)), (1, "old", at(0))]),
        (at(-1), []),
    ):
        states = sorted(
            live_rankings.stream_state_handover(spark, data_dir, handover_ms).collect()
        )
        assert [row[:3] for row in states[:-1]] == expected_snapshot
        assert states[-1] == (
            2,
            "A",
            at(71),
            [(at(0) // HOUR_MS, 1), (at(60) // HOUR_MS, 1)],
            1,
        )
        assert rankings_by_time(printed[-1:]) == {at(71): [(1, "A", 1)]}


def test_out_of_order_record_is_applied_in_shard_offset_order(spark, tmp_path):
    rows = [
        make_delivery(1, 0, event="A"),
        make_delivery(2, 61, event="A"),
        make_delivery(3, 30, event="B", guests=7),
    ]
    other_shard_record = make_record(
        at(59), message(make_delivery(4, 59, event="C", guests=1)), shard=1
    )
    data_dir = write_tables(
        tmp_path, rsvp_messages=[*deliveries_to_records(rows), other_shard_record]
    )
    expected = {
        at(60) - 1: [(1, "C", 2), (2, "A", 1)],
        at(120) - 1: [(1, "B", 4), (2, "A", 1), (3, "C", 1)],
    }
    assert sorted(
        live_rankings.stream_trending_out_of_order(spark, data_dir).collect()
    ) == flatten_rankings(expected)


@pytest.mark.parametrize(
    ("typed", "expected"),
    [
        (("+3", "07", ".5"), (3, 7, 0.5)),
        ((" 5", "1.5", "fast"), (10, 1, 1.0)),
        (("2147483648", None, "1e999"), (10, 1, 1.0)),
        (("4\n", "", "NaN"), (10, 1, 1.0)),
    ],
)
def test_unparseable_numeric_settings_fall_back_to_defaults(typed, expected):
    assert Settings.from_text(*typed) == Settings(*expected)
