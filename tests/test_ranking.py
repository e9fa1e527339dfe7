"""Tests for the counting and scoring rules against hand-computed results."""

import logging
import random
import re

import pytest
from pyspark.sql.functions import expr

from groundswell import NEVER, Counting, Settings
from groundswell.functions.counts import COUNTS_TYPE, trend
from groundswell.operators import partitioning
from groundswell.operators.history import TickRange, rankings, tick_activity
from groundswell.operators.log_ranking import rank_log
from groundswell.operators.mentions import counted_mentions
from groundswell.operators.ordering import with_row_number, with_preceding_max
from groundswell.operators.ranking import rank_state
from groundswell.operators.span import get_arrival_range
from groundswell.operators.spells import build_state_as_of
from groundswell.plans.history import ranking_history
from groundswell.plans.rankings import rankings_by_arguments, trending_topics
from groundswell.sources.tables import RSVPS
from tests.feeds import (
    SAMPLE_DELIVERIES,
    HOUR_MS,
    MINUTE_MS,
    to_arrow_table,
    at,
    make_delivery,
    deliveries_to_records,
    write_tables,
)


def ranking(
    spark, deliveries, as_of=None, counting=Counting.EVERY_TOPIC, **settings
) -> list[tuple[str, int]]:
    records_df = spark.createDataFrame(
        to_arrow_table("rsvp_messages", deliveries_to_records(deliveries))
    )
    entries = rank_log(
        records_df, "live", Settings(**settings), as_of, counting
    ).collect()
    assert [entry.rank for entry in entries] == list(range(1, len(entries) + 1))
    return [(entry.topic, entry.trend) for entry in entries]


@pytest.mark.parametrize(
    ("by_age", "decay", "expected"),
    [
        ({2: 15, 1: 6, 0: 3}, 1, 11),
        ({2: 15, 1: 6, 0: 3}, 2, 6),
        ({2: 15, 1: 6, 0: 3}, 0, 24),
        ({2: 15, 1: 6, 0: 3}, 0.5, 15),
        ({2: 15, 1: 6, 0: 3}, -1, 60),
        ({}, 1, 0),
        ({-1: 4}, 1, 2),
        ({1: -3}, 1, -1),
        ({48: 49}, 1, 0),
        ({9: 5}, -1000, 5),
        ({9: 5}, -100, 2**63 - 1),
        ({9: 0}, -320, 0),
    ],
)
def test_trend_score(spark, by_age, decay, expected):
    counts = [(1000 - age, attendance) for age, attendance in by_age.items()]
    state_df = spark.createDataFrame([(counts,)], f"counts {COUNTS_TYPE}")
    assert state_df.select(trend("counts", 1000, decay)).collect()[0][0] == expected


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, [("E3", 4), ("A", 3), ("E2", 2), ("B", 1), ("C", 1)]),
        ({"top_n": 4}, [("E3", 4), ("A", 3), ("E2", 2), ("B", 1)]),
        ({"top_n": 0}, []),
        ({"top_n": 2**31 - 1}, [("E3", 4), ("A", 3), ("E2", 2), ("B", 1), ("C", 1)]),
        (
            {"idle_timeout_ms": NEVER},
            [("E3", 4), ("A", 3), ("B", 2), ("E2", 2), ("C", 1), ("E1", 1)],
        ),
        (
            {"idle_timeout_ms": NEVER, "decay": 0},
            [("A", 6), ("B", 4), ("E3", 4), ("E1", 3), ("E2", 3), ("C", 2)],
        ),
        ({"counting": Counting.FIRST_TOPIC}, [("E3", 4), ("A", 2), ("B", 1)]),
        ({"counting": Counting.WINDOWED}, [("A", 23), ("E3", 12), ("B", 6)]),
    ],
)
def test_ranks_sample_deliveries(spark, settings, expected):
    assert ranking(spark, SAMPLE_DELIVERIES, at(130), **settings) == expected


def test_ranking_is_unaffected_by_duplicates_and_record_order(spark):
    assert ranking(spark, SAMPLE_DELIVERIES[::-1] * 3, at(130)) == ranking(
        spark, SAMPLE_DELIVERIES, at(130)
    )


def test_records_arriving_after_as_of_are_excluded(spark):
    assert ranking(spark, SAMPLE_DELIVERIES, at(5)) == [("A", 3), ("B", 3), ("E1", 3)]


def test_one_day_retains_25_hourly_buckets_and_late_rows_use_event_time(spark):
    late_rows = [
        make_delivery(age, 0, event=f"{age} h", guests=99, mtime=at(0) - age * HOUR_MS)
        for age in (3, 24, 25)
    ]
    assert ranking(spark, late_rows) == [("3 h", 25), ("24 h", 4), ("25 h", 0)]


def test_topic_resets_only_when_idle_for_over_70_minutes(spark):
    rows = [make_delivery(1, 0, ["kept"], "reset"), make_delivery(2, 70, event="kept")]
    rows.append(make_delivery(3, 70, event="reset", arrival_ms=at(70) + 1))
    assert ranking(spark, rows, decay=0) == [("kept", 2), ("reset", 1)]


def test_later_no_response_does_not_retract_and_empty_topic_name_is_valid(spark):
    rows = [
        make_delivery(1, 0, [None, "A", "A"], None),
        make_delivery(1, 1, ["A"], response="no"),
    ]
    assert ranking(spark, rows) == [("", 1), ("A", 1)]


@pytest.mark.parametrize(
    "bad",
    [
        {"top_n": -1},
        {"last_days": -1},
        {"decay": float("nan")},
        {"decay": float("inf")},
    ],
)
def test_invalid_settings_are_rejected(spark, small_dir, bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        trending_topics(spark, small_dir, **bad)


def test_rejected_requests_are_logged(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING, "groundswell"):
        rankings_by_arguments(spark, awkward_dir)
    assert sorted(caplog.messages) == [
        "request 10 is rejected: no channels are given",
        "request 7 is rejected: top_n is negative",
        "request 8 is rejected: last_days is negative",
    ]


@pytest.mark.parametrize(
    "settings", [Settings(2, 0, 2.0, 7 * MINUTE_MS + 1), Settings(3, 1, -0.5, NEVER)]
)
def test_history_matches_point_in_time_rankings(spark, awkward_dir, settings):
    rsvps_df = RSVPS.read(spark, awkward_dir)
    mentions_df = counted_mentions(rsvps_df)
    ticks = TickRange.covering(get_arrival_range(rsvps_df), MINUTE_MS)
    history = rankings(
        tick_activity(mentions_df, MINUTE_MS, settings), ticks, settings
    ).collect()
    for tick in [
        ticks.first,
        ticks.last,
        *random.Random(0).sample(range(ticks.first, ticks.last), 4),
    ]:
        as_of = ticks.end_of(tick)
        expected = rank_state(
            build_state_as_of(mentions_df, as_of, settings), as_of, settings
        ).collect()
        assert sorted(row[1:] for row in history if row.as_of == as_of) == expected


def test_history_partition_count_scales_with_input_size(
    spark, tmp_path, stored, monkeypatch
):
    def get_partition_count(num_topics: int) -> int:
        names = [f"t{i:03}" for i in range(num_topics)]
        deliveries = [
            make_delivery(hour, 60 * hour, names, names[0]) for hour in range(2)
        ]
        stored.clear()
        history_df = ranking_history(
            spark,
            write_tables(tmp_path / str(num_topics), rsvps=deliveries),
            settings=Settings(2, decay=0),
        )
        assert sorted(history_df.collect()) == [
            (at(minute + 1) - 1, rank, names[rank - 1], 1 + minute // 60)
            for minute in range(61)
            for rank in (1, 2)
        ]
        return int(
            re.search(
                r"hashpartitioning\(topic#\d+, (\d+)\)", "".join(stored.values())
            )[1]
        )

    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", 100)
    assert get_partition_count(600) >= 2.5 * get_partition_count(200)


@pytest.mark.usefixtures("many_slices")
def test_preceding_max_and_row_number_match_window_functions_across_slices(spark):
    df = spark.range(500).selectExpr(
        "if(id % 3 = 0, id % 50, 7) AS key", "id", "id * 37 % 101 AS value"
    )
    window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = df.withColumn("most", expr(f"max(value) {window}"))
    assert sorted(
        with_preceding_max(df, ["key"], ["id"], most="value").collect()
    ) == sorted(expected_df.collect())
    expected_df = df.withColumn("nth", expr(f"1 + count(*) {window}"))
    assert sorted(with_row_number(df, ["key"], ["id"], "nth").collect()) == sorted(
        expected_df.collect()
    )
