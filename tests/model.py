"""Row-by-row Python reference implementation of the counting rules, used to validate the Spark jobs."""

from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from tests.feeds import HOUR_MS, MINUTE_MS

_PADDING = "".join(map(chr, range(33)))


class Mention(NamedTuple):
    topic: str
    rsvp_id: int
    weight: int
    bucket: int
    row: dict


def to_hour_bucket(timestamp_ms: int | None) -> int:
    return int((timestamp_ms or 0) / HOUR_MS)


def says_yes(row: dict) -> bool:
    return (row["response"] or "").strip(_PADDING).lower() == "yes"


def topic_names(row: dict) -> list[str]:
    names = (entry and entry["topic_name"] for entry in row["group_topics"] or [])
    return [name.strip(_PADDING) for name in names if name is not None]


def sort_by_arrival(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["arrival_ms"], row["delivery_id"]))


def mentions(rows: list[dict]) -> Iterator[Mention]:
    for row in filter(says_yes, sort_by_arrival(rows)):
        for topic in [*topic_names(row), (row["event_name"] or "").strip(_PADDING)]:
            yield Mention(
                topic,
                row["rsvp_id"] or 0,
                1 + (row["guests"] or 0),
                to_hour_bucket(row["mtime"]),
                row,
            )


def deduplicate_globally(rows: list[dict]) -> list[Mention]:
    first_mentions = {}
    for mention in mentions(rows):
        first_mentions.setdefault((mention.rsvp_id, mention.topic), mention)
    return list(first_mentions.values())


def deduplicate_by_gap(rows: list[dict]) -> Iterator[Mention]:
    last_seen_ms = {}
    for mention in mentions(rows):
        key = (mention.rsvp_id, mention.topic)
        now = mention.row["arrival_ms"]
        if key not in last_seen_ms or now - last_seen_ms[key] > 10 * MINUTE_MS:
            yield mention
        last_seen_ms[key] = now


def running_totals(
    rows: list[dict], retention_hours: int = 24, timeout_ms: int = 70 * MINUTE_MS
) -> Iterator[tuple]:
    counts_by_topic = defaultdict(Counter)
    last_updated_ms = {}
    for topic, _, weight, bucket, row in deduplicate_by_gap(rows):
        now = row["arrival_ms"]
        if now - last_updated_ms.get(topic, now) > timeout_ms:
            counts_by_topic[topic].clear()
        last_updated_ms[topic] = now
        counts_by_topic[topic][bucket] += weight
        for old_bucket in [
            old_bucket
            for old_bucket in counts_by_topic[topic]
            if old_bucket != bucket
            and old_bucket < to_hour_bucket(now) - retention_hours
        ]:
            del counts_by_topic[topic][old_bucket]
        yield row["delivery_id"], topic, sum(counts_by_topic[topic].values())


def topics_at(
    counted_mentions: Iterable[Mention],
    timestamps: Iterable[int],
    timeout_ms: int = 70 * MINUTE_MS,
) -> Iterator[dict]:
    """Yield hourly attendance per active topic at each timestamp, including buckets past retention.

    `timestamps` must be in ascending order.
    """
    pending, counts_by_topic, last_updated_ms = deque(counted_mentions), {}, {}
    for now in timestamps:
        while pending and pending[0].row["arrival_ms"] <= now:
            topic, _, weight, bucket, row = pending.popleft()
            if (
                topic not in counts_by_topic
                or row["arrival_ms"] - last_updated_ms[topic] > timeout_ms
            ):
                counts_by_topic[topic] = Counter()
            counts_by_topic[topic][bucket] += weight
            last_updated_ms[topic] = row["arrival_ms"]
        counts_by_topic = {
            topic: counts
            for topic, counts in counts_by_topic.items()
            if now - last_updated_ms[topic] <= timeout_ms
        }
        yield counts_by_topic


def kept(counts: dict, as_of: int) -> dict:
    return {
        bucket: counts[bucket]
        for bucket in sorted(counts)
        if bucket >= to_hour_bucket(as_of) - 24
    }


def trend(counts: dict, as_of: int, decay: float = 1) -> int:
    score = 0.0
    for bucket in sorted(counts):
        score += counts[bucket] * (
            1 / (abs(to_hour_bucket(as_of) - bucket) + 1) ** decay
        )
    return int(score)


def rank_scores(scores: dict, top_n: int | None = 20) -> list[tuple]:
    top_names = sorted(scores, key=lambda name: (-scores[name], name))[:top_n]
    return [(rank, name, scores[name]) for rank, name in enumerate(top_names, 1)]


def rankings_at(
    counted_mentions: Iterable[Mention], timestamps: list[int], top_n: int | None = 20
) -> dict[int, list[tuple]]:
    return {
        now: rank_scores(
            {
                topic: trend(kept(counts, now), now)
                for topic, counts in active_topics.items()
            },
            top_n,
        )
        for now, active_topics in zip(
            timestamps, topics_at(counted_mentions, timestamps)
        )
    }


def period_ends(rows: list[dict], period_ms: int = MINUTE_MS) -> list[int]:
    periods = [row["arrival_ms"] // period_ms for row in rows]
    return [
        (period + 1) * period_ms - 1 for period in range(min(periods), max(periods) + 1)
    ]


def count_in_sliding_windows(rows: list[dict]) -> Iterator[Mention]:
    """Yield each RSVP's first mention per 10-minute window (1-minute slide), timestamped at the window end."""
    first_mentions_by_minute = defaultdict(list)
    for row in filter(says_yes, sort_by_arrival(rows)):
        first_mentions_by_minute[row["arrival_ms"] // MINUTE_MS].append(
            next(mentions([row]))
        )
    for window_end in period_ends(rows):
        window_mentions = (
            mention
            for minute in range(
                window_end // MINUTE_MS - 9, window_end // MINUTE_MS + 1
            )
            for mention in first_mentions_by_minute[minute]
        )
        for mention in {
            mention.rsvp_id: mention for mention in reversed(list(window_mentions))
        }.values():
            yield mention._replace(row={"arrival_ms": window_end})


def group_topics(rows: list[dict]) -> list[set[str]]:
    topics_by_group = defaultdict(set)
    for row in rows:
        if row["group_id"] is not None:
            topics_by_group[row["group_id"]].update(topic_names(row))
    return list(topics_by_group.values())


def compute_edge_weights(baskets: list[set[str]]) -> dict[str, Counter]:
    edge_weights = defaultdict(Counter)
    for basket in (basket for basket in baskets if len(basket) > 1):
        for topic in basket:
            edge_weights[topic].update(basket - {topic})
    return dict(edge_weights)


def find_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted([component_by_node[a], component_by_node[b]], key=len)
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in component_by_node.values()
        }.values()
    }
