"""Tests that approximate aggregations match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from groundswell.operators.sketches import (
    estimate_lateness_quantiles,
    estimate_topic_reach,
)
from groundswell.plans import estimates
from groundswell.streaming.tallies import HeavyHittersJob
from tests import model
from tests.feeds import make_delivery, read_rows
from tests.streams import StreamInputFolder


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_member_mentions(data_dir):
    return [
        mention
        for mention in model.mentions(read_rows(data_dir))
        if mention.row["member_id"] is not None
    ]


def assert_close_counts(estimated: dict, exact: dict):
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.2 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.99 * len(
        errors
    )


def assert_heavy_hitters(rows, exact: Counter, min_share: float):
    total = exact.total()
    assert (
        {row.topic for row in rows}
        >= {topic for topic, count in exact.items() if count >= min_share * total}
        != set()
    )
    assert all(
        exact[row.topic] >= min_share / 2 * total and row.total_mentions == total
        for row in rows
    )
    assert all(
        0 <= exact[row.topic] - row.estimate <= min_share / 4 * total for row in rows
    )


def test_topic_reach(spark, data_dir):
    members = defaultdict(set)
    deliveries = defaultdict(set)
    for mention in read_member_mentions(data_dir):
        members[mention.topic].add(mention.row["member_id"])
        deliveries[mention.topic].add(mention.row["delivery_id"])
    rows = estimates.approx_topic_reach(spark, data_dir).collect()
    assert_close_counts(
        {row.topic: row.members for row in rows},
        {topic: len(ids) for topic, ids in members.items()},
    )
    assert all(row.deliveries == len(deliveries[row.topic]) for row in rows)


def test_topic_reach_when_cardinality_exceeds_sketch_size(spark):
    rsvps_df = spark.range(400_000).selectExpr(
        *(
            "id AS rsvp_id",
            "id AS mtime",
            "0L AS guests",
            "'yes' AS response",
            "id div 2 AS member_id",
        ),
        *(
            "array(struct('all' AS topic_name)) AS group_topics",
            "string(id % 20) AS event_name",
        ),
    )
    exact = {"all": 200_000, **{str(i): 20_000 for i in range(20)}}
    assert_close_counts(
        {row.topic: row.members for row in estimate_topic_reach(rsvps_df).collect()},
        exact,
    )


def test_rolling_reach(spark, data_dir):
    members_by_topic_hour = defaultdict(set)
    for mention in read_member_mentions(data_dir):
        members_by_topic_hour[mention.topic, mention.bucket].add(
            mention.row["member_id"]
        )
    exact = {
        (topic, bucket): len(
            set().union(
                *(
                    members_by_topic_hour.get((topic, bucket - age), ())
                    for age in range(25)
                )
            )
        )
        for topic, bucket in members_by_topic_hour
    }
    rows = estimates.approx_rolling_reach(spark, data_dir).collect()
    assert_close_counts({row[:2]: row.members for row in rows}, exact)


def assert_quantiles(rows, lags_by_hour: dict[int, list[int]]):
    assert sorted(row.arrival_bucket for row in rows) == sorted(lags_by_hour)
    for row in rows:
        sorted_lags = sorted(lags_by_hour[row.arrival_bucket])
        assert (row.deliveries, row.max_lag_ms) == (len(sorted_lags), sorted_lags[-1])
        for quantile, lag in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            ranks = range(
                bisect_left(sorted_lags, lag) + 1, bisect_right(sorted_lags, lag) + 1
            )
            assert any(
                abs(rank - quantile * len(sorted_lags)) <= 0.002 * len(sorted_lags) + 1
                for rank in ranks
            )


def test_lateness_quantiles(spark, data_dir):
    lags_by_hour = defaultdict(list)
    for row in read_rows(data_dir):
        if (row["mtime"] or 0) > 0:
            lags_by_hour[model.to_hour_bucket(row["arrival_ms"])].append(
                row["arrival_ms"] - row["mtime"]
            )
    assert_quantiles(
        estimates.approx_lateness_quantiles(spark, data_dir).collect(), lags_by_hour
    )


def test_lateness_quantiles_for_high_volume_hour(spark):
    rsvps_df = spark.range(1, 200_000).selectExpr(
        "0L AS arrival_ms", "id * id % 1000003 AS mtime"
    )
    assert_quantiles(
        estimate_lateness_quantiles(rsvps_df).collect(),
        {0: [-(n * n % 1000003) for n in range(1, 200_000)]},
    )


def test_heavy_hitters(spark, data_dir):
    exact = Counter(mention.topic for mention in model.mentions(read_rows(data_dir)))
    assert_heavy_hitters(
        estimates.approx_heavy_topics(spark, data_dir).collect(), exact, 0.002
    )


def test_heavy_hitters_state_stays_bounded_across_restarts(folder):
    rows = [
        make_delivery(
            n, n, [f"one of {n}", f"run {n // 150}", f"few {n % 40}"], "steady"
        )
        for n in range(450)
    ]
    input_folder = StreamInputFolder(folder)
    for batch in (rows[300:], rows[:100], rows[100:300]):
        input_folder.feed(
            job := HeavyHittersJob(folder / "checkpoint", share=0.08), batch
        )
        assert job.state().table("counters", "topic string").count() <= 50
    assert_heavy_hitters(
        job.read().collect(),
        Counter(mention.topic for mention in model.mentions(rows)),
        0.08,
    )
