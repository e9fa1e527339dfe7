"""Prefix sums over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from groundswell.llm.documents import unique_column_name
from groundswell.llm.staging import store
from groundswell.storage.folders import Folder


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    scratch: Folder | None = None,
    **values: Column,
) -> DataFrame:
    """Add a column for each entry in ``values`` containing its exclusive prefix sum per key.

    Rows are range-partitioned so that a large key spans many tasks. Each result is the prefix sum within
    the partition plus the key's totals from earlier partitions. Null is treated as a regular key. ``df`` is
    evaluated twice, once to sample the range boundaries, so it should be cheap to compute or materialized.
    """
    result = df.withColumns(values)
    partition_col = unique_column_name(result, "slice")
    offset_col = unique_column_name(result, "base")
    partition_key = struct(
        struct(lit(0), *keys).alias("key"), spark_partition_id().alias("number")
    )
    partitioned = store(
        df.repartitionByRange(*keys, *order_by).withColumn(
            partition_col, partition_key
        ),
        scratch,
    )

    totals = partitioned.groupBy(partition_col).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offset_exprs = [
        _exclusive_prefix_sum(
            col(name), f"{partition_col}.key", [f"{partition_col}.number"]
        ).alias(name)
        for name in values
    ]
    offsets = totals.select(partition_col, struct(*offset_exprs).alias(offset_col))
    sums = {
        name: col(offset_col)[name]
        + _exclusive_prefix_sum(value, partition_col, order_by)
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, partition_col)
        .withColumns(sums)
        .drop(partition_col, offset_col)
    )


def _exclusive_prefix_sum(
    value: Column, partition_col: str, order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))
