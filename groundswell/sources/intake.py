"""Micro-batch size limits, so that a backlog is processed in batches that are cheap to retry.

The limits scale with the cluster. They only affect how input is batched, never what a job computes or when
it publishes.
"""

from pyspark.sql import SparkSession

_RECORDS_PER_CORE = 1_000_000
_FILE_BYTES_PER_CORE = 64 * 2**20


def record_limit(spark: SparkSession) -> int:
    """Return the maximum number of records per micro-batch."""
    return _RECORDS_PER_CORE * spark.sparkContext.defaultParallelism


def byte_limit(spark: SparkSession) -> int:
    """Return the maximum input file bytes per micro-batch. A single larger file is still read in full."""
    return _FILE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
