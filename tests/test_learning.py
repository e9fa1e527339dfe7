"""Tests that the models score the expected rows, beat baselines on held-out data, and avoid data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from groundswell.operators.attendance import explode_trailing_hours
from groundswell.plans import models
from tests import model
from tests.feeds import HOUR_MS, make_delivery, read_rows, write_tables


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def feed(request):
    """Return a data directory, its deliveries, and whether they contain a learnable signal."""
    data_dir = request.getfixturevalue(request.param)
    return data_dir, read_rows(data_dir), request.param == "medium_dir"


def max_arrival_ms(rows) -> int:
    return max(row["arrival_ms"] for row in rows)


def first_row_per_key(rows, key: str) -> dict:
    return {
        row[key]: row
        for row in reversed(model.sort_by_arrival(rows))
        if row[key] is not None
    }


def test_forecast_beats_previous_hour_baseline(spark, feed):
    data_dir, rows, has_signal = feed
    totals, current_hour = Counter(), model.to_hour_bucket(max_arrival_ms(rows))
    for mention in model.deduplicate_globally(rows):
        totals[mention.topic, mention.bucket] += mention.weight
    totals = +totals
    expected_keys = {
        (topic, hour)
        for topic, bucket in totals
        for hour in range(current_hour - 12, current_hour)
        if 1 <= hour - bucket <= 24
    }

    forecasts = models.forecast_topic_attendance(spark, data_dir).collect()
    assert sorted(row[:3] for row in forecasts) == sorted(
        (*key, totals[key]) for key in expected_keys
    )
    log_attendance = np.log1p(
        [
            (row.actual, row.predicted, totals[row.topic, row.bucket - 1])
            for row in forecasts
        ]
    )
    actual, predicted, previous = log_attendance.T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    if has_signal:
        assert np.mean((predicted - actual) ** 2) <= 0.7 * np.mean(
            (previous - actual) ** 2
        )


def test_forecast_does_not_leak_target_or_future_hours(spark, awkward_dir, tmp_path):
    def forecast_first_hour(data_dir):
        forecasts_df = models.forecast_topic_attendance(spark, data_dir).where(
            f"bucket = {first_hour}"
        )
        return {row.topic: row.predicted for row in forecasts_df.collect()}

    rows = read_rows(awkward_dir)
    first_hour = model.to_hour_bucket(max_arrival_ms(rows)) - 12
    modified_rows = [
        (
            {**row, "guests": 500}
            if model.to_hour_bucket(row["mtime"]) >= first_hour
            else row
        )
        for row in rows
    ]
    assert forecast_first_hour(
        write_tables(tmp_path, rsvps=modified_rows)
    ) == pytest.approx(forecast_first_hour(awkward_dir))


@pytest.mark.parametrize("topics", [20_000, 40_000])
def test_trailing_hours_partition_size_stays_bounded_as_input_grows(spark, topics):
    hourly_df = spark.range(24 * topics).selectExpr(
        "string(id div 24) AS topic", "id % 24 AS bucket"
    )
    partition_counts_df = (
        explode_trailing_hours(hourly_df, 23, None, 100)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 24 * 25 * topics
    assert max(partition_sizes) < 1_200_000


def test_response_predictions_beat_base_rate(spark, feed):
    data_dir, rows, has_signal = feed
    cutoff_ms = max_arrival_ms(rows) - 24 * HOUR_MS
    examples = first_row_per_key(rows, "rsvp_id")
    predictions = models.predict_response(spark, data_dir).collect()
    held_out = [
        (rsvp_id, model.says_yes(row))
        for rsvp_id, row in examples.items()
        if row["arrival_ms"] > cutoff_ms
    ]
    assert sorted(row[:2] for row in predictions) == sorted(held_out)
    labels, probabilities = np.array([row[1:] for row in predictions]).T
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    if has_signal:
        base_rate = np.mean(
            [
                model.says_yes(row)
                for row in examples.values()
                if row["arrival_ms"] <= cutoff_ms
            ]
        )
        assert np.mean((probabilities - labels) ** 2) <= 0.92 * np.mean(
            (base_rate - labels) ** 2
        )


def test_held_out_responses_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    def predict_probabilities(data_dir):
        return {
            row.rsvp_id: row.probability
            for row in models.predict_response(spark, data_dir).collect()
        }

    rows = read_rows(awkward_dir)
    cutoff_ms = max_arrival_ms(rows) - 24 * HOUR_MS
    modified_rows = [
        {**row, "response": "no", "guests": 7} if row["arrival_ms"] > cutoff_ms else row
        for row in rows
    ]
    assert predict_probabilities(
        write_tables(tmp_path, rsvps=modified_rows)
    ) == pytest.approx(predict_probabilities(awkward_dir))


def test_recommendations_exclude_seen_topics_and_beat_popularity_baseline(spark, feed):
    data_dir, rows, has_signal = feed
    cutoff_ms = max_arrival_ms(rows) - 24 * HOUR_MS
    train_topics = defaultdict(set)
    held_out_topics = defaultdict(set)
    for row in rows:
        if (
            model.says_yes(row)
            and row["member_id"] is not None
            and model.topic_names(row)
        ):
            (train_topics if row["arrival_ms"] <= cutoff_ms else held_out_topics)[
                row["member_id"]
            ].update(model.topic_names(row))
    member_counts = Counter(
        topic for topics in train_topics.values() for topic in topics
    )
    popular_topics = sorted(
        member_counts, key=lambda topic: (-member_counts[topic], topic)
    )

    recommendations = defaultdict(list)
    for member, rank, topic in sorted(
        models.recommend_topics(spark, data_dir).collect()
    ):
        recommendations[member].append(topic)
        assert rank == len(recommendations[member])
    assert recommendations.keys() <= train_topics.keys()
    hits = baseline_hits = 0
    for member, topics in train_topics.items():
        candidates = [topic for topic in popular_topics if topic not in topics]
        assert (
            len(set(recommendations[member]) & set(candidates))
            == len(recommendations[member])
            == len(candidates[:10])
        )
        hits += len(held_out_topics[member] & set(recommendations[member]))
        baseline_hits += len(held_out_topics[member] & set(candidates[:10]))
    if has_signal:
        assert hits >= 1.5 * baseline_hits


def test_hourly_profile_clusters_converge_and_beat_time_of_day_baseline(spark, feed):
    data_dir, rows, _ = feed
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for mention in model.deduplicate_globally(rows):
        hourly_counts[mention.topic][(mention.row["mtime"] or 0) // HOUR_MS % 24] += 1
    expected = sorted(
        (topic, counts.sum(), counts.argmax())
        for topic, counts in hourly_counts.items()
        if counts.sum() >= 24
    )
    actual = sorted(models.cluster_topic_rhythms(spark, data_dir).collect())
    assert [row[:3] for row in actual] == expected
    assert {row.cluster_no for row in actual} <= set(range(6))

    def compute_centroid_distances(cluster_labels):
        profiles = np.array([hourly_counts[row.topic] / row.mentions for row in actual])
        cluster_ids, assignments = np.unique(cluster_labels, return_inverse=True)
        centroids = np.array(
            [
                profiles[assignments == index].mean(axis=0)
                for index in range(len(cluster_ids))
            ]
        )
        squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[
            np.arange(len(assignments)), assignments
        ], squared_distances.min(axis=1)

    assigned_distances, nearest_distances = compute_centroid_distances(
        [row.cluster_no for row in actual]
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.98
    assert (
        assigned_distances.sum()
        <= compute_centroid_distances([row.peak_hour // 4 for row in actual])[0].sum()
        + 1e-12
    )


def test_suggested_topics_beat_most_frequent_label_baseline(spark, feed):
    data_dir, rows, has_signal = feed
    events = first_row_per_key(
        [row for row in rows if row["group_id"] is not None], "event_id"
    )
    labels = {event_id: set(model.topic_names(row)) for event_id, row in events.items()}
    label_counts = Counter(label for names in labels.values() for label in names)
    predictions = models.tag_event_names(spark, data_dir).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        (event_id, bool(names)) for event_id, names in labels.items()
    )
    assert all(row.suggested in label_counts for row in predictions)
    if has_signal:
        assert sum(
            row.suggested in labels[row.event_id] for row in predictions
        ) >= 1.5 * max(label_counts.values())


def test_event_tagging_does_not_leak_labels_from_same_group(spark, tmp_path):
    rows = [
        make_delivery(
            n, n, ["Chess"] if n == 0 else [], "Chess", event_id=str(n), group_id=n
        )
        for n in range(20)
    ]
    predictions = models.tag_event_names(
        spark, write_tables(tmp_path, rsvps=rows)
    ).collect()
    assert {row.event_id: row.suggested for row in predictions} == {
        str(n): "Chess" if n else None for n in range(20)
    }
