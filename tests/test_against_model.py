"""Tests for batch jobs against a Python reference model, using data with ties, boundary values and nulls."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby, pairwise, product
from types import SimpleNamespace

import pytest

from groundswell.plans.catalog import discover_jobs
from tests import model
from tests.feeds import HOUR_MS, MINUTE_MS, read_rows

MODEL_CHECKS = {}


def rule(function):
    """Register a function that computes the expected rows for the job of the same name."""
    MODEL_CHECKS[function.__name__] = function
    return function


@pytest.fixture(scope="module")
def feed(awkward_dir):
    rows = model.sort_by_arrival(read_rows(awkward_dir))
    unique_mentions = model.deduplicate_globally(rows)
    as_of = rows[-1]["arrival_ms"]
    return SimpleNamespace(
        rows=rows,
        as_of=as_of,
        counted=unique_mentions,
        recent=[
            mention
            for mention in unique_mentions
            if mention.bucket >= as_of // HOUR_MS - 24
        ],
        live={
            topic: model.kept(counts, as_of)
            for topic, counts in next(model.topics_at(unique_mentions, [as_of])).items()
        },
        **{
            name: read_rows(awkward_dir, name)
            for name in ("feed_lines", "rsvp_messages", "saved_states")
        },
    )


def group_by(items, key=lambda mention: mention.topic) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def weight(mentions) -> int:
    return sum(mention.weight for mention in mentions)


def hourly_attendance(mentions) -> dict[int, int]:
    return {
        bucket: weight(bucket_mentions)
        for bucket, bucket_mentions in group_by(
            mentions, lambda mention: mention.bucket
        ).items()
    }


def rank_top_topics(mentions, as_of: int, top_n: int) -> list[tuple]:
    return model.rank_scores(
        {
            topic: model.trend(hourly_attendance(topic_mentions), as_of)
            for topic, topic_mentions in group_by(mentions).items()
        },
        top_n,
    )


def saved_hours(state: dict) -> Counter:
    counts = Counter()
    for entry in state["counts"] or []:
        if entry and None not in entry.values():
            counts[entry["bucket"]] += entry["attendance"]
    return counts


@rule
def filter_interested(feed):
    for row in filter(model.says_yes, feed.rows):
        _, rsvp_id, attendance, bucket, _ = next(model.mentions([row]))
        yield row[
            "delivery_id"
        ], rsvp_id, attendance, bucket, feed.as_of // HOUR_MS - bucket


@rule
def explode_topics(feed):
    return [
        (row["delivery_id"], pos, *mention[:4])
        for row in feed.rows
        for pos, mention in enumerate(model.mentions([row]))
    ]


@rule
def dedup_mentions(feed):
    for (topic, rsvp_id), mentions in group_by(
        model.mentions(feed.rows), lambda mention: mention[:2]
    ).items():
        yield rsvp_id, topic, mentions[0].row["delivery_id"], mentions[
            0
        ].weight, mentions[0].bucket, len(mentions)


@rule
def merge_mentions(feed):
    return [
        (
            topic,
            weight(mentions),
            len(mentions),
            mentions[0].rsvp_id,
            mentions[0].bucket,
        )
        for topic, mentions in group_by(feed.counted).items()
    ]


@rule
def rekey_mentions(feed):
    by_topic_minute = group_by(
        feed.counted,
        lambda mention: (mention.topic, mention.row["arrival_ms"] // MINUTE_MS),
    )
    return [
        (*key, [(mention.weight, mention.bucket) for mention in mentions])
        for key, mentions in by_topic_minute.items()
    ]


@rule
def hourly_counts(feed):
    by_topic_hour = group_by(
        feed.counted, lambda mention: (mention.topic, mention.bucket)
    )
    return [
        (*key, weight(mentions), len(mentions))
        for key, mentions in by_topic_hour.items()
    ]


@rule
def topic_totals(feed):
    for topic, counts in feed.live.items():
        yield topic, sum(counts.values()), len(counts), weight(
            group_by(feed.recent)[topic]
        ) - sum(counts.values())


@rule
def popular_topics(feed):
    return model.rank_scores(
        {topic: weight(mentions) for topic, mentions in group_by(feed.recent).items()}
    )


@rule
def trend_breakdown(feed):
    for rank, topic, trend in model.rankings_at(feed.counted, [feed.as_of])[feed.as_of]:
        for bucket, attendance in feed.live[topic].items():
            coefficient = 1 / (abs(feed.as_of // HOUR_MS - bucket) + 1)
            yield rank, topic, trend, bucket, attendance, coefficient, attendance * coefficient


@rule
def trend_drivers(feed):
    for topic, mentions in group_by(
        mention for mention in feed.recent if mention.row["group_id"] is not None
    ).items():
        group_totals = {
            group_id: weight(group_mentions)
            for group_id, group_mentions in group_by(
                mentions, lambda mention: mention.row["group_id"]
            ).items()
        }
        _, top_group_id, top_attendance = model.rank_scores(group_totals)[0]
        yield topic, weight(mentions), len(
            group_totals
        ), top_group_id, top_attendance, (
            top_attendance / weight(mentions) if weight(mentions) > 0 else None
        )


@rule
def trending_by_city(feed):
    def get_city_key(mention):
        return tuple(
            (mention.row[name] or "").strip()
            for name in ("group_country", "group_city")
        )

    mentions_by_city = group_by(feed.recent, get_city_key)
    return [
        (*city, *entry)
        for city, mentions in mentions_by_city.items()
        for entry in rank_top_topics(mentions, feed.as_of, 10)
    ]


@rule
def trending_nearby(feed):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    nearby_mentions = defaultdict(list)
    max_chord = 2 * math.sin(100 / 6371 / 2)
    for coords, mentions in group_by(
        feed.recent,
        lambda mention: (mention.row["group_lat"], mention.row["group_lon"]),
    ).items():
        if None not in coords and abs(coords[0]) <= 90:
            for grid_point in product(range(-89, 90), range(-180, 180)):
                nearby_mentions[grid_point] += mentions * (
                    math.dist(to_unit_vector(*coords), to_unit_vector(*grid_point))
                    <= max_chord
                )
    return [
        (*grid_point, *entry)
        for grid_point, mentions in nearby_mentions.items()
        for entry in rank_top_topics(mentions, feed.as_of, 10)
    ]


@rule
def trending_events(feed):
    event_rows = [row for row in feed.rows if row["event_id"] is not None]
    event_names = {
        row["event_id"]: row["event_name"]
        for row in event_rows
        if row["event_name"] is not None
    }
    unique_mentions = model.deduplicate_globally(
        [
            row | {"group_topics": [], "event_name": row["event_id"]}
            for row in event_rows
        ]
    )
    recent_mentions = [
        mention
        for mention in unique_mentions
        if mention.bucket >= feed.as_of // HOUR_MS - 24
    ]
    for rank, event_id, trend in rank_top_topics(recent_mentions, feed.as_of, 20):
        yield rank, event_id, event_names.get(event_id), weight(
            group_by(recent_mentions)[event_id]
        ), trend


@rule
def net_attendance(feed):
    latest_rsvps = {
        row["rsvp_id"] or 0: row
        for row in sorted(feed.rows, key=lambda row: row["mtime"] or 0)
    }
    current_mentions = group_by(model.deduplicate_globally(list(latest_rsvps.values())))
    for topic, mentions in group_by(feed.counted).items():
        yield topic, weight(mentions), weight(current_mentions[topic]), len(
            mentions
        ) - len(current_mentions[topic])


@rule
def coded_count_bias(feed):
    first_mentions = group_by(
        mentions[0]
        for mentions in group_by(feed.counted, lambda mention: mention.rsvp_id).values()
    )
    windowed_mentions = group_by(model.count_in_sliding_windows(feed.rows))
    for topic, mentions in group_by(feed.counted).items():
        yield topic, weight(mentions), weight(first_mentions[topic]), weight(
            windowed_mentions[topic]
        )


@rule
def rank_movers(feed):
    rankings = model.rankings_at(
        feed.counted, [feed.as_of - HOUR_MS, feed.as_of], top_n=None
    )
    previous, current = (
        {topic: (rank, trend) for rank, topic, trend in entries}
        for entries in rankings.values()
    )
    for topic in previous | current:
        rank_change = (
            previous[topic][0] - current[topic][0]
            if topic in previous and topic in current
            else None
        )
        yield topic, *current.get(topic, (None, None)), *previous.get(
            topic, (None, None)
        ), rank_change


@rule
def ranking_history(feed):
    rankings = model.rankings_at(feed.counted, model.period_ends(feed.rows))
    return [(as_of, *entry) for as_of, entries in rankings.items() for entry in entries]


@rule
def top_list_tenure(feed):
    rankings = model.rankings_at(feed.counted, model.period_ends(feed.rows, HOUR_MS))
    hourly_ranks = [
        {topic: rank for rank, topic, _ in entries} for entries in rankings.values()
    ]
    for topic in set().union(*hourly_ranks):
        streaks = [
            list(streak)
            for is_listed, streak in groupby(
                (ranks.get(topic) for ranks in hourly_ranks), bool
            )
            if is_listed
        ]
        yield topic, sum(map(len, streaks)), min(map(min, streaks)), max(
            map(len, streaks)
        )


@rule
def topic_lifetimes(feed, timeout_ms=70 * MINUTE_MS):
    for topic, mentions in group_by(feed.counted).items():
        arrival_times = [mention.row["arrival_ms"] for mention in mentions]
        session_starts = [
            idx
            for idx, pair in enumerate(pairwise(arrival_times), 1)
            if pair[1] - pair[0] > timeout_ms
        ]
        for session_number, (start, end) in enumerate(
            pairwise([0, *session_starts, len(mentions)]), 1
        ):
            is_active = feed.as_of - arrival_times[end - 1] <= timeout_ms
            yield topic, session_number, arrival_times[start], arrival_times[
                end - 1
            ], end - start, weight(mentions[start:end]), is_active


@rule
def idle_timeout_sweep(feed):
    for minutes in (10, 30, 70, 180, 1440):
        sessions = list(topic_lifetimes(feed, minutes * MINUTE_MS))
        peak_active = max(
            sum(
                other[2] <= session[2] <= other[3] + minutes * MINUTE_MS
                for other in sessions
            )
            for session in sessions
        )
        yield minutes, sum(session[1] > 1 for session in sessions), peak_active, sum(
            session[-1] for session in sessions
        )


@rule
def topic_bursts(feed):
    eligible_buckets = range(
        feed.rows[0]["arrival_ms"] // HOUR_MS + 24, feed.as_of // HOUR_MS + 1
    )
    for topic, mentions in group_by(feed.counted).items():
        for bucket, total in (counts := hourly_attendance(mentions)).items():
            baseline = [counts.get(bucket - age, 0) for age in range(1, 25)]
            mean = Fraction(sum(baseline), 24)
            variance = sum((value - mean) ** 2 for value in baseline) / 24
            if (
                bucket in eligible_buckets
                and total >= 5
                and total > mean
                and (total - mean) ** 2 > 9 * variance
            ):
                yield topic, bucket, total, float(mean), math.sqrt(variance)


@rule
def fit_decay_factor(feed):
    counts_by_topic = {
        topic: hourly_attendance(mentions)
        for topic, mentions in group_by(feed.counted).items()
    }
    captured_attendance = Counter()
    for decay_tenths, hour in product(
        (0, 5, 10, 20, 30),
        range(feed.rows[0]["arrival_ms"] // HOUR_MS, feed.as_of // HOUR_MS),
    ):
        trailing_windows = {
            name: {b: n for b, n in counts.items() if hour - 24 <= b <= hour}
            for name, counts in counts_by_topic.items()
        }
        top_topics = model.rank_scores(
            {
                name: model.trend(window, hour * HOUR_MS, decay_tenths / 10)
                for name, window in trailing_windows.items()
                if window
            }
        )
        captured_attendance[decay_tenths] += sum(
            counts_by_topic[topic].get(hour + 1, 0) for _, topic, _ in top_topics
        )
    return [
        (decay_tenths, total, rank == 1)
        for rank, decay_tenths, total in model.rank_scores(captured_attendance)
    ]


@rule
def redelivery_report(feed):
    gap_bands = {
        "1m": MINUTE_MS,
        "10m": 10 * MINUTE_MS,
        "70m": 70 * MINUTE_MS,
        "25h": 25 * HOUR_MS,
        "longer": math.inf,
    }
    redeliveries = []
    for rsvp_id, rows in group_by(feed.rows, lambda row: row["rsvp_id"]).items():
        for prev_row, row in pairwise(rows if rsvp_id is not None else []):
            kind = (
                "copy"
                if all(
                    row[name] == prev_row[name]
                    for name in ("mtime", "response", "guests")
                )
                else "changed"
            )
            gap_ms = row["arrival_ms"] - prev_row["arrival_ms"]
            redeliveries.append(
                (
                    kind,
                    next(band for band, limit in gap_bands.items() if gap_ms <= limit),
                    rsvp_id,
                    gap_ms,
                )
            )
    for key, group in group_by(redeliveries, lambda redelivery: redelivery[:2]).items():
        yield *key, len(group), len({redelivery[2] for redelivery in group}), max(
            redelivery[3] for redelivery in group
        )


@rule
def feed_outages(feed):
    for relay, lines in group_by(feed.feed_lines, lambda line: line["relay"]).items():
        for start, end in pairwise(sorted({line["arrival_ms"] for line in lines})):
            if end - start > 10 * MINUTE_MS:
                other_relays = [
                    line["relay"]
                    for line in feed.feed_lines
                    if start < line["arrival_ms"] < end
                ]
                yield relay, start, end, len(other_relays), len(set(other_relays))


@rule
def broker_offset_audit(feed):
    for shard, records in group_by(
        feed.rsvp_messages, lambda row: (row["channel"], row["shard"])
    ).items():
        offsets, arrival_times = zip(
            *sorted((row["msg_offset"], row["arrival_ms"]) for row in records)
        )
        gaps = [
            offset - prev_offset - 1
            for prev_offset, offset in pairwise(offsets)
            if offset - prev_offset > 1
        ]
        out_of_order_count = sum(
            arrival_ms < max(arrival_times[: idx + 1])
            for idx, arrival_ms in enumerate(arrival_times)
        )
        yield *shard, len(records), offsets[0], offsets[-1], len(gaps), sum(gaps), max(
            gaps, default=0
        ), out_of_order_count


@rule
def trend_scores(feed):
    as_of = max(state["last_seen_ms"] or 0 for state in feed.saved_states)
    for state in feed.saved_states:
        yield state["run_id"], state["topic"], *(
            model.trend(saved_hours(state), as_of, decay) for decay in (0, 0.5, 1, 2)
        )


@rule
def state_retention(feed):
    as_of = max(state["last_seen_ms"] or 0 for state in feed.saved_states)
    for state in feed.saved_states:
        is_expired = as_of - (state["last_seen_ms"] or as_of) > 70 * MINUTE_MS
        counts = saved_hours(state)
        retained_counts = Counter({} if is_expired else model.kept(counts, as_of))
        stats = (
            len(retained_counts),
            len(counts) - len(retained_counts),
            retained_counts.total(),
            counts.total() - retained_counts.total(),
        )
        yield state["run_id"], state["topic"], is_expired, *stats


def comparable(value):
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return round(value, 9) if isinstance(value, float) else value


@pytest.mark.parametrize("name", MODEL_CHECKS)
def test_job_matches_reference_model(spark, awkward_dir, feed, name):
    expected = Counter(map(comparable, MODEL_CHECKS[name](feed)))
    assert expected
    assert (
        Counter(map(comparable, discover_jobs()[name](spark, awkward_dir).collect()))
        == expected
    )
