"""Three strategies for deduplicating deliveries: global, by inactivity gap, and per sliding window.

Each reduces a key's rows on the map side, so even a key that is delivered a billion times
shuffles only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from groundswell.functions.clock import MINUTE_MS, floor_div


def arrival_order(df: DataFrame) -> list[str]:
    """Return the columns that define arrival order.

    Ties on arrival time are broken by ``delivery_id``, or by content for raw messages, which
    have no ID.
    """
    return [
        "arrival_ms",
        *(["delivery_id"] if "delivery_id" in df.columns else ["mtime", "guests"]),
    ]


def earliest(df: DataFrame, *value_cols: str) -> Column:
    """Aggregate to the earliest row, as a struct of its ordering columns and ``value_cols``."""
    return F.min(struct(*dict.fromkeys([*arrival_order(df), *value_cols])))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (arrival order by default)."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order_by or arrival_order(df)))
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def with_last_seen(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    slot_ms: int,
    recent_arrivals: DataFrame | None = None,
    is_hot: Column | None = None,
) -> DataFrame:
    """Add ``seen_ms``, the previous arrival time of each row's key, or null if there is none.

    A row that follows another with the same key in one ``slot_ms`` time slot is a duplicate under every
    strategy, and may be dropped. This happens before the shuffle, so the window sees one row per key and
    slot. The pre-aggregation costs a sort; pass ``is_hot`` to apply it only to known high-volume rows.

    ``recent_arrivals`` holds each key's ``last_ms`` from earlier input (see ``update_recent_arrivals``).
    The result keeps the keys, the arrival order columns and ``value_cols``, which also break remaining ties.
    """
    order_by = dict.fromkeys([*arrival_order(df), *value_cols])
    is_hot = lit(True) if is_hot is None else is_hot
    arrivals = (
        df.where(is_hot)
        .groupBy(*keys, floor_div("arrival_ms", slot_ms))
        .agg(
            earliest(df, *value_cols).alias("first"),
            F.max("arrival_ms").alias("last_ms"),
        )
        .select(*keys, "first.*", "last_ms")
    )
    arrivals = arrivals.union(
        df.where(~is_hot)
        .withColumn("last_ms", col("arrival_ms"))
        .select(arrivals.columns)
    )
    if recent_arrivals is not None:
        # These rows have a null arrival_ms, so they sort before all new rows.
        arrivals = arrivals.unionByName(recent_arrivals, allowMissingColumns=True)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous = arrivals.withColumn(
        "seen_ms", F.max("last_ms").over(preceding_window)
    )
    return with_previous.where("arrival_ms IS NOT NULL").drop("last_ms")


def update_recent_arrivals(
    df: DataFrame, keys: Sequence[str], since_ms: int, recent_arrivals: DataFrame
) -> DataFrame:
    """Update each key's ``last_ms`` with new rows, and evict keys not seen since ``since_ms``."""
    arrivals = df.select(*keys, col("arrival_ms").alias("last_ms")).unionByName(
        recent_arrivals
    )
    return (
        arrivals.where(f"last_ms >= {since_ms}")
        .groupBy(*keys)
        .agg(F.max("last_ms").alias("last_ms"))
    )


def first_after_pause(arrivals: DataFrame, gap_ms: int) -> DataFrame:
    """Drop rows of ``with_last_seen`` output whose key last arrived at most ``gap_ms`` earlier."""
    return arrivals.where(f"seen_ms IS NULL OR arrival_ms - seen_ms > {gap_ms}").drop(
        "seen_ms"
    )


def window_turns(arrivals: DataFrame, window_ms: int) -> DataFrame:
    """Deduplicate per sliding window, given ``with_last_seen`` output with one-minute slots.

    Windows slide by one minute, and each keeps the first row per key. The windows that keep a given
    row are consecutive, so their range is added as ``from_minute`` and ``to_minute``, which avoids
    shuffling the row once per window.
    """
    window_minutes = window_ms // MINUTE_MS
    arrival_minute = floor_div("arrival_ms", MINUTE_MS)
    bounds = {
        "from_minute": greatest(
            arrival_minute, floor_div("seen_ms", MINUTE_MS) + window_minutes
        ),
        "to_minute": arrival_minute + (window_minutes - 1),
    }
    return arrivals.withColumns(bounds).where("from_minute <= to_minute")
