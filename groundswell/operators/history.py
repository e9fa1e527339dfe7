"""Topic state and rankings at many points in time, computed in a single pass.

Activity rows are counted first to size the partitions, so materialize them if they are expensive to compute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    try_sum,
)

from groundswell.functions.clock import (
    HOUR_MS,
    hour_bucket_from_ms,
    end_of_bucket,
    hour_bucket,
    floor_div,
)
from groundswell.functions.counts import collect_counts, decay_coefficient, trend
from groundswell.operators.ordering import with_row_number
from groundswell.operators.partitioning import repartition_by_keys
from groundswell.operators.ranking import top_n_cutoff, top_per_group, with_scores
from groundswell.operators.span import TimeRange
from groundswell.operators.spells import (
    aggregate_activity,
    retained_bucket,
    build_live_state,
    with_session_end,
)
from groundswell.settings import Settings
from groundswell.storage.workspace import materialize

# The cutoff table has just two numbers per hour and is broadcast for ranges of up to this many hours.
_MAX_BROADCAST_HOURS = 100_000


@dataclass(frozen=True)
class TickRange:
    """Ticks ``first`` to ``last``: fixed-length intervals that evenly divide an hour, numbered from the epoch.

    State is evaluated at the last millisecond of each tick.
    """

    length_ms: int
    first: int
    last: int

    def __post_init__(self) -> None:
        self.checked_length(self.length_ms)

    @staticmethod
    def checked_length(length_ms: int) -> int:
        """Return ``length_ms``, raising ``ValueError`` unless it is a positive divisor of an hour."""
        if length_ms <= 0 or HOUR_MS % length_ms:
            raise ValueError(f"a tick must divide an hour, got {length_ms} ms")
        return length_ms

    @classmethod
    def covering(cls, time_range: TimeRange, length_ms: int) -> TickRange:
        """Return the smallest tick range that covers ``time_range``."""
        return cls(
            length_ms, time_range.first_ms // length_ms, time_range.last_ms // length_ms
        )

    @property
    def per_hour(self) -> int:
        """The number of ticks per hour."""
        return HOUR_MS // self.length_ms

    def end_of(self, tick: Column | int) -> Column | int:
        """Return the last millisecond of a tick."""
        return (tick + 1) * self.length_ms - 1


def tick_activity(mentions: DataFrame, tick_ms: int, settings: Settings) -> DataFrame:
    """Aggregate mentions into activity rows that each fall within one tick."""
    slot_ms = min(tick_ms, settings.idle_timeout_ms)
    activity = aggregate_activity(
        mentions, slot_ms, "bucket", floor_div("arrival_ms", tick_ms).alias("tick")
    )
    return activity.drop("tick", "mentions")


def snapshots(activity: DataFrame, ticks: TickRange, settings: Settings) -> DataFrame:
    """Return ``as_of``, ``topic``, ``attendance`` and ``trend`` for every live topic at every tick."""
    return _score_intervals(
        _build_attendance_intervals(activity, ticks, settings), ticks, settings
    )


def rankings(activity: DataFrame, ticks: TickRange, settings: Settings) -> DataFrame:
    """Return ``as_of``, ``rank``, ``topic`` and ``trend`` for the top N topics at every tick."""
    intervals = _build_attendance_intervals(activity, ticks, settings)
    if ticks.per_hour == 1 or ticks.first == ticks.last:
        scored = _score_intervals(intervals, ticks, settings)
    else:
        candidates = _filter_top_n_candidates(
            materialize(_group_by_topic_hour(intervals, ticks, settings)),
            ticks,
            settings,
        )
        scored = _score_topic_hours(
            repartition_by_keys(candidates, "topic", "hour"), ticks, settings
        )
    return top_per_group(scored, ["as_of"], settings.top_n).select(
        "as_of", "rank", "topic", "trend"
    )


def ranking_tenure(hourly_rankings: DataFrame) -> DataFrame:
    """Compute each topic's total hours ranked, best rank and longest streak of consecutive hours."""
    row_number = F.row_number().over(Window.partitionBy("topic").orderBy("as_of"))
    streaks = (
        hourly_rankings.withColumn("run", floor_div("as_of", HOUR_MS) - row_number)
        .groupBy("topic", "run")
        .agg(count("*").alias("hours"), F.min("rank").alias("rank"))
    )
    return streaks.groupBy("topic").agg(
        F.sum("hours").alias("hours_listed"),
        F.min("rank").alias("best_rank"),
        F.max("hours").alias("longest_run"),
    )


def detect_ranking_changes(ranked: DataFrame, ticks: TickRange) -> DataFrame:
    """Find the topics that "entered" or "left" the ranking at each tick. ``ranked`` may start one tick earlier."""
    steps_expr = f"inline(array((as_of, 1 AS step), (as_of + {ticks.length_ms} AS as_of, -1 AS step)))"
    return (
        ranked.selectExpr("topic", steps_expr)
        .where(
            col("as_of").between(ticks.end_of(ticks.first), ticks.end_of(ticks.last))
        )
        .groupBy("as_of", "topic")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
        .selectExpr("as_of", "topic", "if(step > 0, 'entered', 'left') AS movement")
    )


def compare_ranks(
    mentions: DataFrame, as_of: int, previous_as_of: int, settings: Settings
) -> DataFrame:
    """Return every topic's overall rank at two points in time, with the number of places gained as ``climb``."""
    arrived = mentions.where(col("arrival_ms") <= as_of)
    activity = aggregate_activity(
        arrived,
        settings.idle_timeout_ms,
        retained_bucket(previous_as_of, settings),
        col("arrival_ms") <= previous_as_of,
    )
    exploded = activity.withColumn(
        "as_of", expr(f"explode(array({as_of}L, {previous_as_of}L))")
    ).where("last_ms <= as_of")
    state = build_live_state(exploded, col("as_of"), settings, ["as_of", "topic"])
    scored = state.select(
        "as_of",
        "topic",
        trend("counts", hour_bucket("as_of"), settings.decay).alias("trend"),
    )
    ranked = with_row_number(
        materialize(scored), ["as_of"], [desc("trend"), "topic"], "rank"
    )
    pivoted = ranked.groupBy("topic").agg(
        expr(f"max(rank) FILTER (WHERE as_of = {as_of}) AS rank"),
        expr(f"max(trend) FILTER (WHERE as_of = {as_of}) AS trend"),
        expr(f"max(rank) FILTER (WHERE as_of = {previous_as_of}) AS previous_rank"),
        expr(f"max(trend) FILTER (WHERE as_of = {previous_as_of}) AS previous_trend"),
    )
    return pivoted.withColumn("climb", expr("previous_rank - rank"))


def _build_attendance_intervals(
    activity: DataFrame, ticks: TickRange, settings: Settings
) -> DataFrame:
    """Build validity intervals (``from_tick`` to ``to_tick``) for the ``attendance`` of each topic and ``bucket``.

    An interval ends when the bucket is updated, passes retention, or expires with its idle topic. An
    extra row per session, with a null bucket, keeps a topic live even when it has no retained buckets.
    """
    bucket_window = Window.partitionBy("topic", "idle_ms", "bucket").orderBy("last_ms")
    last_hour = lit(hour_bucket_from_ms(ticks.end_of(ticks.last)))
    expiry_ms = end_of_bucket(least(col("bucket") + settings.kept_hours, last_hour)) + 1
    by_topic = repartition_by_keys(
        activity,
        "topic",
        expected_rows=_estimate_segment_count(activity, ticks, settings),
    )
    sessionized = with_session_end(by_topic, settings.idle_timeout_ms).withColumns(
        {
            "total": try_sum("attendance").over(bucket_window),
            "until_ms": least(
                lead("last_ms").over(bucket_window), expiry_ms, "idle_ms"
            ),
        }
    )
    intervals_expr = """inline(slice(array(
        (bucket, total AS attendance, until_ms),
        (NULL AS bucket, NULL AS attendance, idle_ms AS until_ms)
    ), 1, if(opens, 2, 1)))"""
    return (
        sessionized.selectExpr("topic", "last_ms", intervals_expr)
        .select(
            "topic",
            "bucket",
            "attendance",
            greatest(floor_div("last_ms", ticks.length_ms), lit(ticks.first)).alias(
                "from_tick"
            ),
            least(floor_div("until_ms", ticks.length_ms) - 1, lit(ticks.last)).alias(
                "to_tick"
            ),
        )
        .where("from_tick <= to_tick")
    )


def _estimate_segment_count(
    activity: DataFrame, ticks: TickRange, settings: Settings
) -> int:
    """Estimate the segment count after splitting intervals by hour. Return 0 for a single tick, which needs no split.

    Each activity row starts a segment, and each topic's bucket adds one per hour it is retained. Grouping them
    takes several consecutive sorts, all of which spill to disk if a task's segments do not fit in memory.
    """
    if ticks.first == ticks.last:
        return 0
    hours = (
        min(
            ticks.last // ticks.per_hour - ticks.first // ticks.per_hour,
            settings.kept_hours,
        )
        + 1
    )
    return activity.selectExpr(
        f"count(*) + {hours} * approx_count_distinct(xxhash64(topic, bucket))"
    ).first()[0]


def _score_intervals(
    intervals: DataFrame, ticks: TickRange, settings: Settings
) -> DataFrame:
    """Score topics at every tick of their attendance intervals, without a shuffle."""
    state = (
        intervals.withColumn("tick", explode(sequence("from_tick", "to_tick")))
        .groupBy("tick", "topic")
        .agg(collect_counts().alias("counts"))
        .withColumn("as_of", ticks.end_of(col("tick")))
    )
    scored = with_scores(state, hour_bucket("as_of"), settings.decay)
    return scored.select("as_of", "topic", "attendance", "trend")


def _group_by_topic_hour(
    intervals: DataFrame, ticks: TickRange, settings: Settings
) -> DataFrame:
    """Split intervals at hour boundaries and group the segments by ``topic`` and ``hour``, without a shuffle.

    Each row has the segments (``pieces``), score bounds (``worst``, ``best``) and whether the topic is live for
    the whole hour (``steady``). Decay coefficients are constant within an hour, so the bounds follow from each
    bucket's minimum and maximum attendance. Both are widened by one to allow for rounding.
    """
    n = ticks.per_hour
    ticks_in_hour = f"least({ticks.last}, hour * {n} + {n - 1}) - greatest({ticks.first}, hour * {n}) + 1"
    current_bucket = hour_bucket((col("hour") + 1) * HOUR_MS - 1)
    return (
        intervals.withColumn(
            "hour",
            explode(sequence(floor_div("from_tick", n), floor_div("to_tick", n))),
        )
        .withColumn("from_tick", expr(f"greatest(from_tick, hour * {n})"))
        .withColumn("to_tick", expr(f"least(to_tick, hour * {n} + {n - 1})"))
        .groupBy("topic", "hour", "bucket")
        .agg(
            expr(f"sum(to_tick - from_tick + 1) = {ticks_in_hour} AS throughout"),
            expr("coalesce(min(attendance), 0) AS low"),
            expr("coalesce(max(attendance), 0) AS high"),
            expr(
                "collect_list(struct(bucket, attendance, from_tick, to_tick)) AS pieces"
            ),
        )
        .withColumn(
            "coefficient", decay_coefficient("bucket", current_bucket, settings.decay)
        )
        .groupBy("topic", "hour")
        .agg(
            expr("bool_or(bucket IS NULL AND throughout) AS steady"),
            expr(
                "rint(sum(if(throughout, low, least(low, 0)) * coefficient)) - 1 AS worst"
            ),
            expr(
                "rint(sum(if(throughout, high, greatest(high, 0)) * coefficient)) + 1 AS best"
            ),
            expr("sort_array(flatten(collect_list(pieces))) AS pieces"),
        )
    )


def _filter_top_n_candidates(
    topic_hours: DataFrame, ticks: TickRange, settings: Settings
) -> DataFrame:
    """Keep only the topic-hours in which the topic could reach the top N.

    If a topic's upper bound is below the lower bounds of N topics that are live for the whole
    hour, it cannot be ranked and does not need to be scored at each tick.
    """
    cutoffs = top_n_cutoff(
        topic_hours.where("steady"), ["hour"], settings.top_n, "worst"
    )
    can_broadcast = (ticks.last - ticks.first) // ticks.per_hour < _MAX_BROADCAST_HOURS
    with_cutoffs = topic_hours.join(
        broadcast(cutoffs) if can_broadcast else materialize(cutoffs), "hour", "left"
    )
    return with_cutoffs.where("bar IS NULL OR best >= bar")


def _score_topic_hours(
    topic_hours: DataFrame, ticks: TickRange, settings: Settings
) -> DataFrame:
    """Score ``_group_by_topic_hour`` rows at each tick where the topic is live, using that tick's active segments."""
    live_ticks = "flatten(transform(filter(pieces, p -> p.bucket IS NULL), p -> sequence(p.from_tick, p.to_tick)))"
    active_segments = expr(
        "filter(pieces, p -> p.from_tick <= tick AND tick <= p.to_tick)"
    )
    return (
        topic_hours.selectExpr(
            "topic",
            f"array_distinct({live_ticks}) AS alive",
            "filter(pieces, p -> p.bucket IS NOT NULL AND p.attendance IS NOT NULL) AS pieces",
        )
        .withColumn("tick", explode_outer("alive"))
        .withColumn("as_of", ticks.end_of(col("tick")))
        .select(
            "as_of",
            "topic",
            trend(active_segments, hour_bucket("as_of"), settings.decay).alias("trend"),
        )
    )
