"""Ordered calculations over groups that are too large for one task.

A window function sends a whole group to one task. Here rows are range-partitioned instead, so a
large group spans many partitions. The window runs within each partition, and the contribution of
preceding partitions is computed from per-partition aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from groundswell.storage.workspace import materialize


def with_range_partition_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows about evenly by ``order_by`` and add the partition ID as ``slice``.

    Spark resamples the range boundaries on each execution, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "slice", spark_partition_id()
    )
    return materialize(partitioned)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key. Keys must not be null."""
    df = with_range_partition_id(df, *keys, *order_by)
    preceding_count = coalesce(
        F.sum("count").over(_preceding_window(keys, ["slice"])), lit(0)
    )
    offsets = (
        df.groupBy(*keys, "slice")
        .count()
        .select(*keys, "slice", preceding_count.alias("_ahead"))
    )
    local_row_number = row_number().over(
        Window.partitionBy(*keys, "slice").orderBy(*order_by)
    )
    numbered = df.withColumn(output_col, local_row_number).join(
        offsets, [*keys, "slice"]
    )
    return numbered.withColumn(output_col, col(output_col) + col("_ahead")).drop(
        "slice", "_ahead"
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column | str
) -> DataFrame:
    """Add a column per keyword argument with its maximum over the preceding rows of the same key.

    The result is null for a key's first row. The maximum of a struct that begins with the ``order_by``
    columns comes from the previous row, so this also serves as ``lag``. Keys must not be null.
    """
    df = with_range_partition_id(df, *keys, *order_by)
    partition_window = _preceding_window([*keys, "slice"], order_by)
    local_max = df.withColumns(
        {name: F.max(value).over(partition_window) for name, value in values.items()}
    )

    # Only a partition's first and last key can span partitions, so each broadcasts at most two rows.
    key = struct(*keys)
    boundary_keys = df.groupBy("slice").agg(inline(array(F.min(key), F.max(key))))
    prior_partition_max = (
        df.join(broadcast(boundary_keys), [*keys, "slice"], "semi")
        .groupBy(*keys, "slice")
        .agg(*(F.max(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            "slice",
            *(
                F.max(name).over(_preceding_window(keys, ["slice"])).alias(f"_{name}")
                for name in values
            ),
        )
    )
    return (
        local_max.join(broadcast(prior_partition_max), [*keys, "slice"], "left")
        .withColumns({name: greatest(name, f"_{name}") for name in values})
        .drop("slice", *(f"_{name}" for name in values))
    )


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
