"""Materialize intermediate DataFrames to truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from groundswell.storage.folders import Folder
from groundswell.storage.workspace import materialize

BROADCAST_ENTRIES = 500_000
"""Maximum number of fixed-width entries in a broadcast lookup table."""

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    Each batch has several off-heap copies, in buffers that are released slowly. The setting is not
    restored, because a lazy result may be evaluated long after its operator has returned.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")


def store(rows: DataFrame, scratch: Folder | None = None) -> DataFrame:
    """Write ``rows`` to the shared workspace with shuffle file cleanup enabled, then read them back."""
    limit_arrow_batch_size(rows.sparkSession)
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, scratch)


def materialize_and_count(
    rows: DataFrame, scratch: Folder | None = None, each: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute the row count, or the sum of ``each`` if given, in the same pass."""
    observation = Observation()
    materialized_df = store(
        rows.observe(
            observation, F.sum(lit(1) if each is None else each).alias("total")
        ),
        scratch,
    )
    return materialized_df, observation.get["total"] or 0


def materialize_lookup(
    rows: DataFrame, scratch: Folder | None = None, entries: Column | None = None
) -> DataFrame:
    """Materialize a lookup table to join with texts. ``entries`` is the number of entries in each row.

    The table is broadcast if its total entry count is small enough, which avoids shuffling the texts.
    Otherwise it gets a regular join, in which Spark can split skewed keys because both sides are plain scans.
    """
    lookup_df, n_entries = materialize_and_count(rows, scratch, entries)
    return broadcast(lookup_df) if n_entries <= BROADCAST_ENTRIES else lookup_df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
