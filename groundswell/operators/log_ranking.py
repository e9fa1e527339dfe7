"""Compute rankings directly from a stored broker log, for one configuration or many at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    sort_array,
    split,
    when,
)

from groundswell.functions.clock import hour_bucket, start_of_minute
from groundswell.functions.counts import filter_retained_counts, trend
from groundswell.operators.mentions import (
    MENTION_KEY,
    normalize_rsvps,
    first_mention_per_rsvp,
    counted_mentions,
    explode_mentions,
    first_mention_per_window,
)
from groundswell.operators.ranking import rank_state, top_per_group
from groundswell.operators.repeats import first_per_key
from groundswell.operators.span import get_arrival_range
from groundswell.operators.spells import (
    aggregate_activity,
    retained_bucket,
    build_live_state,
    build_state_as_of,
    aggregate_window_activity,
)
from groundswell.settings import DECIMAL_PATTERN, INTEGER_PATTERN, Counting, Settings
from groundswell.sources.broker import is_subscribed
from groundswell.sources.messages import decode_messages
from groundswell.storage.workspace import materialize


def rank_log(
    records: DataFrame,
    channels: str,
    settings: Settings,
    as_of: int | None = None,
    counting: Counting = Counting.EVERY_TOPIC,
) -> DataFrame:
    """Rank the trending topics in the given channels at ``as_of``, which defaults to their latest arrival time."""
    records = records.where(is_subscribed(channels))
    if as_of is None:
        as_of = get_arrival_range(records).last_ms
    rsvps = decode_messages(records.where(col("arrival_ms") <= as_of))
    match Counting(counting):
        case Counting.EVERY_TOPIC:
            state = build_state_as_of(counted_mentions(rsvps), as_of, settings)
        case Counting.FIRST_TOPIC:
            state = build_state_as_of(first_mention_per_rsvp(rsvps), as_of, settings)
        case Counting.WINDOWED:
            activity = aggregate_window_activity(
                first_mention_per_window(rsvps, settings.repeat_window_ms),
                as_of,
                settings,
            )
            state = build_live_state(activity, start_of_minute(as_of), settings)
    return rank_state(state, as_of, settings)


def parse_requests(raw_requests: DataFrame) -> DataFrame:
    """Parse the user-entered ``top_n``, ``last_days`` and ``decay`` as numbers, falling back to their defaults.

    ``rejection`` holds the reason a request is invalid, and is null for valid requests.
    """

    def parse_number(name: str, pattern: str, sql_type: str):
        value = col(name).try_cast(sql_type)
        is_valid = col(name).rlike(rf"\A{pattern}\z") & (
            F.abs(value.cast("double")) < float("inf")
        )
        return when(is_valid, value).otherwise(getattr(Settings, name))

    parsed_cols = {
        "top_n": parse_number("top_n", INTEGER_PATTERN, "int"),
        "last_days": parse_number("last_days", INTEGER_PATTERN, "int"),
        "decay": parse_number("decay", DECIMAL_PATTERN, "double"),
    }
    rejection_expr = """CASE WHEN channels IS NULL THEN 'no channels are given'
                        WHEN top_n < 0 THEN 'top_n is negative'
                        WHEN last_days < 0 THEN 'last_days is negative' END"""
    return raw_requests.withColumns(parsed_cols).withColumn(
        "rejection", expr(rejection_expr)
    )


def rank_requests(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute rankings for all valid requests in one pass over the log.

    Requests that match the same channels form one *subscription* and share its topic state. They
    differ only in the final steps: retention period, decay and top-N limit.
    """
    valid_requests = materialize(
        _with_subscription(requests.where("rejection IS NULL AND top_n > 0"), records)
    )
    top_n, last_days = valid_requests.selectExpr(
        "coalesce(max(top_n), 0)", "coalesce(max(last_days), 0)"
    ).first()
    max_settings = Settings(top_n=top_n, last_days=last_days)

    routes = valid_requests.selectExpr(
        "subscription", "as_of", "explode(reached) AS channel"
    ).distinct()
    mentions = explode_mentions(normalize_rsvps(decode_messages(records))).join(
        routes, "channel"
    )
    deduplicated = first_per_key(mentions, [*MENTION_KEY, "subscription"])
    activity = aggregate_activity(
        deduplicated,
        max_settings.idle_timeout_ms,
        "subscription",
        "as_of",
        retained_bucket(col("as_of"), max_settings),
    )
    state = build_live_state(
        activity, col("as_of"), max_settings, ["topic", "subscription", "as_of"]
    )

    current_bucket = hour_bucket("as_of")
    score = trend(
        filter_retained_counts("counts", current_bucket - expr("24L * last_days")),
        current_bucket,
        col("decay"),
    )
    scored = state.join(valid_requests, ["subscription", "as_of"]).select(
        "request_id", "top_n", "topic", score.alias("trend")
    )
    ranked = top_per_group(scored, ["request_id"], max_settings.top_n).where(
        "rank <= top_n"
    )
    return ranked.select("request_id", "rank", "topic", "trend")


def _with_subscription(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Add each request's matching log channels (``reached``), their latest arrival time and a subscription ID."""
    last_arrivals = records.groupBy("channel").agg(F.max("arrival_ms").alias("last_ms"))
    matched_requests = (
        requests.withColumn("channel", explode(split("channels", ",")))
        .join(last_arrivals, "channel")
        .groupBy("request_id", "top_n", "last_days", "decay")
        .agg(
            sort_array(collect_set("channel")).alias("reached"),
            F.max("last_ms").alias("as_of"),
        )
    )
    return matched_requests.withColumn(
        "subscription", expr("min(request_id) OVER (PARTITION BY reached)")
    )
