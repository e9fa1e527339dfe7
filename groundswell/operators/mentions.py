"""Extract topic mentions from RSVPs.

A positive RSVP *mentions* each topic of its group and the name of its event. A mention is weighted
by the RSVP's attendee count and bucketed by the hour in which the response was given.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, explode, expr, posexplode

from groundswell.functions.clock import MINUTE_MS, hour_bucket
from groundswell.functions.text import is_interested, trimmed
from groundswell.operators.repeats import (
    arrival_order,
    first_per_key,
    window_turns,
    with_last_seen,
)

MENTION_KEY = ("rsvp_id", "topic")

_NAMES_EXPR = "concat(coalesce(group_topics.topic_name, array()), array(coalesce(event_name, '')))"


def normalize_rsvps(rsvps: DataFrame) -> DataFrame:
    """Normalize RSVPs for counting, without adding or dropping rows.

    Fills null ``rsvp_id``, ``mtime`` and ``guests`` with 0. Adds ``interested``, ``weight``,
    ``bucket`` and ``names``: the group's raw topic names followed by the raw event name.
    """
    filled = rsvps.fillna(0, ["rsvp_id", "mtime", "guests"])
    return with_weight_and_bucket(
        filled.withColumns(
            {"interested": is_interested("response"), "names": expr(_NAMES_EXPR)}
        )
    )


def with_weight_and_bucket(responses: DataFrame) -> DataFrame:
    """Add each response's attendee count (``weight``) and event-time hour (``bucket``).

    Guest counts are not range-checked. Values that overflow 64 bits, here or in a topic's state, are
    ignored so that a poison message cannot crash the job on every restart.
    """
    return responses.withColumns(
        {"weight": expr("try_add(guests, 1)"), "bucket": hour_bucket("mtime")}
    )


def explode_mentions(responses: DataFrame) -> DataFrame:
    """Return one row per mention, including duplicates, with its ``topic`` and the response's other columns."""
    mentions = (
        responses.where("interested")
        .withColumn("topic", explode("names"))
        .drop("names")
    )
    return mentions.where("topic IS NOT NULL").withColumn("topic", trimmed("topic"))


def posexplode_mentions(responses: DataFrame) -> DataFrame:
    """Like ``explode_mentions``, but add each mention's zero-based position within its response as ``pos``."""
    pos_and_topic = posexplode(array_compact("names")).alias("pos", "topic")
    return (
        responses.where("interested")
        .select("*", pos_and_topic)
        .withColumn("topic", trimmed("topic"))
    )


def first_mention_per_response(responses: DataFrame) -> DataFrame:
    """Return each response's first mention: its group's first topic, falling back to the event name."""
    first_topic = expr("coalesce(names[0], array_compact(names)[0])")
    mentions = (
        responses.where("interested").withColumn("topic", first_topic).drop("names")
    )
    return mentions.withColumn("topic", trimmed("topic"))


def counted_mentions(rsvps: DataFrame) -> DataFrame:
    """Deduplicate mentions by RSVP and topic, keeping the first regardless of the time between duplicates."""
    return first_per_key(explode_mentions(normalize_rsvps(rsvps)), MENTION_KEY)


def first_mention_per_rsvp(rsvps: DataFrame) -> DataFrame:
    """Return the earliest mention for each RSVP, regardless of topic."""
    return first_per_key(
        first_mention_per_response(normalize_rsvps(rsvps)),
        ["rsvp_id"],
        [*arrival_order(rsvps), "topic"],
    )


def first_mention_per_window(rsvps: DataFrame, window_ms: int) -> DataFrame:
    """Return each response's first mention, with the sliding windows in which it is counted for its RSVP."""
    first_mentions = first_mention_per_response(normalize_rsvps(rsvps))
    return window_turns(
        with_last_seen(
            first_mentions, ["rsvp_id"], ["topic", "weight", "bucket"], MINUTE_MS
        ),
        window_ms,
    )
