"""Partitioning helpers for cases where Spark's defaults cause skew or low parallelism."""

import math

from pyspark.sql import Column, DataFrame

from groundswell.storage.workspace import materialize

# A task can group or sort this many narrow rows in a few hundred megabytes.
_ROWS_PER_TASK = 1_000_000


def repartition_by_keys(
    rows: DataFrame, *keys: str, expected_rows: int = 0
) -> DataFrame:
    """Hash-partition into the configured number of shuffle partitions, defaulting to one per core.

    Spark normally coalesces partitions by shuffle size, which leaves too few when the next step
    explodes each row. Pass the row count after that step as ``expected_rows`` to scale up the
    partition count and keep the number of rows per task bounded.
    """
    spark = rows.sparkSession
    num_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return rows.repartition(
        max(int(num_partitions), math.ceil(expected_rows / _ROWS_PER_TASK)), *keys
    )


def with_group_aggregates(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Join per-key aggregates back onto each row. Rows with a null key are dropped.

    A window would send a hot key to one task, as would a join with an unmaterialized aggregate. Once the
    aggregate is materialized, Spark broadcasts it if it is small, and otherwise can split a skewed key.
    """
    return rows.join(materialize(rows.groupBy(key).agg(*aggregates)), key)
