"""Monotonic per-shard timestamps for broker records, as seen by a consumer reading in offset order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest

from groundswell.operators.ordering import with_preceding_max

POSITION_COLUMNS = ("channel", "shard", "msg_offset")


def with_shard_time(records: DataFrame) -> DataFrame:
    """Add ``time_ms``: the running maximum of ``arrival_ms`` within each shard, in offset order."""
    timestamped = with_preceding_max(
        records, ["channel", "shard"], ["msg_offset"], time_ms="arrival_ms"
    )
    return timestamped.withColumn("time_ms", greatest("time_ms", "arrival_ms"))
