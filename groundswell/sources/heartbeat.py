"""Heartbeat records that advance a job's clock while the source is idle.

A streaming job's clock is the latest arrival time it has seen, and Spark does not start a micro-batch without
input. One heartbeat per trigger provides both a timestamp and input. It has no payload, so it affects no topic counts.
"""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, unix_millis, when


def wall_clock() -> Column:
    """Return the trigger time in epoch milliseconds. Spark checkpoints it, so a retried batch gets the same value."""
    return unix_millis(current_timestamp())


def simulated_clock(start_ms: int, speed: int) -> Column:
    """Return a clock that starts at ``start_ms`` when called and runs at ``speed`` times real time."""
    return start_ms + (wall_clock() - time.time_ns() // 10**6) * speed


def with_heartbeat(records: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add one heartbeat record per trigger, containing only the clock time as ``wall_ms``.

    An ``arrival_ms`` later than that time is invalid and is set to null. The job then counts the record at
    its own clock time, so a producer with clock skew cannot prematurely age the entire state.
    """
    now = wall_clock() if clock is None else clock
    heartbeats = records.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    sanitized_df = records.withColumn(
        "arrival_ms", when(col("arrival_ms") <= now, col("arrival_ms"))
    )
    return sanitized_df.unionByName(
        heartbeats.select(now.alias("wall_ms")), allowMissingColumns=True
    )
