"""Running totals of each topic's retained attendance, computed after every mention.

The semantics are sequential. Before a mention is added, the topic's hourly buckets are cleared if it
was idle. Afterwards, its *other* buckets are evicted if they are past retention; the bucket just written
stays regardless of age. So the total is the sum of all *fresh* buckets (within retention), plus, for a
mention of a *stale* bucket, what that bucket has accumulated since a mention of another last evicted it.

A hot topic is too large for one task, so its mentions are split into *chunks* in which no bucket
expires and no gap reaches the idle timeout. Running sums are computed within each chunk; a second
pass over the per-chunk aggregates computes each chunk's starting totals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    struct,
    when,
)

from groundswell.functions.clock import HOUR_MS, hour_bucket, floor_div
from groundswell.operators.ordering import with_range_partition_id
from groundswell.operators.spells import with_session_number
from groundswell.settings import Settings
from groundswell.storage.workspace import materialize

BUFFER_SCHEMA = "topic string, arrival_ms bigint, bucket bigint, weight bigint"
"""Buffered topic state, stored as the mentions that would rebuild it at each topic's last arrival."""

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def running_totals(
    mentions: DataFrame, state: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Apply counted mentions to the buffered topic ``state``.

    Returns one row of ``delivery_id``, ``topic`` and ``total`` per mention, and the updated state.
    """
    # State rows have a null delivery_id, so they sort first, with any stale bucket last among them.
    order_by = ["arrival_ms", "delivery_id", desc("bucket")]
    combined = mentions.select("delivery_id", *state.columns).unionByName(
        state, allowMissingColumns=True
    )
    running_sums = _with_chunk_running_sums(
        with_range_partition_id(combined, "topic", *order_by), order_by, settings
    )
    carryover = materialize(_compute_chunk_carryover(running_sums, settings))

    chunk_offsets = (
        _with_prior_fresh_total(carryover, settings)
        .where("opens")
        .select("topic", "chunk", "fresh_before", "carried")
    )
    updates = (
        running_sums.where("delivery_id IS NOT NULL")
        .join(chunk_offsets, ["topic", "chunk"])
        .selectExpr(
            "delivery_id",
            "topic",
            "fresh_before + fresh_sum + if(stale, run_sum + if(first_run, carried, 0), 0) AS total",
        )
    )
    retained = carryover.where(
        f"""latest AND spell_no = ending.spell_no
        AND (bucket = ending.bucket OR bucket >= ending.chunk.hour - {settings.kept_hours})"""
    )
    return updates, retained.selectExpr(
        "topic", "ending.last_ms AS arrival_ms", "bucket", "holds AS weight"
    )


def _with_chunk_running_sums(
    df: DataFrame, order_by: list, settings: Settings
) -> DataFrame:
    """Add per-chunk running sums of fresh weight and of each *run* of consecutive rows in one bucket."""
    slot = floor_div("arrival_ms", min(HOUR_MS, settings.idle_timeout_ms))
    chunk_window = Window.partitionBy("topic", "chunk").orderBy(*order_by)
    cumulative_window = chunk_window.rowsBetween(*_CUMULATIVE_FRAME)
    return (
        df.withColumn(
            "chunk",
            struct(
                hour_bucket("arrival_ms").alias("hour"), slot.alias("slot"), "slice"
            ),
        )
        .withColumn("stale", expr(f"bucket < chunk.hour - {settings.kept_hours}"))
        .withColumns(
            {
                "fresh_sum": expr("sum(if(stale, 0, weight))").over(cumulative_window),
                "full_sum": F.sum("weight").over(cumulative_window),
                "new_run": col("bucket") != lag("bucket").over(chunk_window),
                "closes": lead("bucket").over(chunk_window).isNull(),
            }
        )
        .withColumn(
            "before_run",
            expr("last(if(new_run, full_sum - weight, NULL), true)").over(
                cumulative_window
            ),
        )
        .selectExpr(
            "*",
            "before_run IS NULL AS first_run",
            "full_sum - coalesce(before_run, 0) AS run_sum",
        )
    )


def _compute_chunk_carryover(running_sums: DataFrame, settings: Settings) -> DataFrame:
    """Compute each bucket's weight at the start (``carried``) and end (``holds``) of each chunk.

    Stale runs in the middle of a chunk are evicted before it ends, so they are excluded.
    """
    chunk_buckets = (
        running_sums.where("NOT stale OR first_run OR closes")
        .groupBy("topic", "chunk", "bucket", "stale")
        .agg(
            F.min("arrival_ms").alias("first_ms"),
            F.max("arrival_ms").alias("last_ms"),
            expr("bool_or(first_run) AS opens"),
            expr("bool_or(closes) AS closes"),
            expr("bool_or(first_run AND closes) AS unbroken"),
            expr(
                "sum(CASE WHEN NOT stale THEN weight WHEN closes THEN run_sum ELSE 0 END) AS gain"
            ),
        )
    )
    last_chunk_end = expr(
        "max(if(closes, struct(chunk, bucket, spell_no, last_ms), NULL))"
    )
    preceding_window = (
        Window.partitionBy("topic", "spell_no")
        .orderBy("chunk", "closes")
        .rowsBetween(*_PRECEDING_FRAME)
    )
    bucket_window = Window.partitionBy("topic", "spell_no", "bucket").orderBy("chunk")
    cumulative_window = bucket_window.rowsBetween(*_CUMULATIVE_FRAME)
    is_retained_sql = f"bucket = previous.bucket OR bucket >= previous.chunk.hour - {settings.kept_hours}"
    evicted_weight_sql = (
        "if(stale AND NOT (unbroken AND survived), gained - gain, NULL)"
    )
    return (
        with_session_number(chunk_buckets, settings.idle_timeout_ms)
        .withColumns(
            {
                "ending": last_chunk_end.over(Window.partitionBy("topic")),
                "previous": last_chunk_end.over(preceding_window),
                "gained": F.sum("gain").over(cumulative_window),
                "latest": lead("bucket").over(bucket_window).isNull(),
            }
        )
        .withColumn("survived", expr(f"coalesce({is_retained_sql}, false)"))
        .withColumn(
            "holds",
            col("gained")
            - coalesce(
                expr(f"last({evicted_weight_sql}, true)").over(cumulative_window),
                lit(0),
            ),
        )
        .withColumn(
            "carried",
            when(col("survived"), lag("holds", 1, 0).over(bucket_window)).otherwise(0),
        )
        .drop(
            "first_ms",
            "last_ms",
            "previous",
            "gained",
            "survived",
            "unbroken",
            "closes",
        )
    )


def _with_prior_fresh_total(carryover: DataFrame, settings: Settings) -> DataFrame:
    """Compute the fresh total before each row, adding weight on arrival and subtracting it on expiry."""
    deltas_sql = f"""inline(array(
        (chunk.hour AS due, chunk, opens, if(stale, 0, gain) AS amount),
        (bucket + {settings.kept_hours + 1} AS due, NULL AS chunk, false AS opens, if(stale, 0, -gain) AS amount)
    ))"""
    session_window = Window.partitionBy("topic", "spell_no").orderBy(
        "due", "chunk", desc("opens")
    )
    prior_total = coalesce(
        F.sum("amount").over(session_window.rowsBetween(*_PRECEDING_FRAME)), lit(0)
    )
    return carryover.selectExpr("topic", "spell_no", "carried", deltas_sql).withColumn(
        "fresh_before", prior_total
    )
