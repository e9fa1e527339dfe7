"""Shard assignment using weighted rendezvous hashing.

Each (key, shard) pair is hashed to a score, and the key goes to the shard with the lowest score. A score does
not depend on the other shards, so adding a shard or increasing its weight only moves records into that shard,
and removing a shard only moves the records it held.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zip_with,
)

from groundswell.llm.documents import unique_column_name, hash_uniform
from groundswell.llm.prefix_sums import with_prefix_sums
from groundswell.llm.staging import store
from groundswell.storage.workspace import create_workspace

Shards = int | Mapping[int, float]
"""Either a count of equally weighted shards, numbered from 0, or a mapping from shard ID to weight."""


def shard_of(key: Column | str, shards: Shards) -> Column:
    """Return the shard for a key, with probability proportional to shard weight. Null is a valid key."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        return struct(
            (-log(hash_uniform(xxhash64(key), shard)) / weight).alias("bid"),
            shard.alias("shard"),
        )

    return array_min(
        zip_with(lit(list(weights)), lit(list(weights.values())), score_shard)
    )["shard"]


def assign_shards(records: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its zero-based position within the shard in key order.

    Records with equal keys get consecutive slots in the same shard; null keys sort first in their shard.
    Existing ``shard`` and ``slot`` columns are overwritten, and all other columns are preserved regardless
    of content. Empty input yields no rows. No single task has to number an entire shard or key.
    """
    row_id_col = unique_column_name(records, "row")
    sharded = records.drop("slot").withColumns(
        {"shard": shard_of(key, shards), row_id_col: monotonically_increasing_id()}
    )
    with create_workspace(records.sparkSession, "shards") as scratch:
        return with_prefix_sums(
            store(sharded, scratch), ["shard"], [key, row_id_col], slot=lit(1)
        ).drop(row_id_col)


def find_moved_records(
    records: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the records whose shard differs between two layouts, with ``from_shard`` and ``to_shard``."""
    sharded = records.withColumns(
        {"from_shard": shard_of(key, old_shards), "to_shard": shard_of(key, new_shards)}
    )
    return sharded.where("from_shard != to_shard")


def write_shards(
    records: DataFrame, path: str, shards: Shards, key: str = "doc_id"
) -> None:
    """Write records to a new Parquet table partitioned by ``shard``, without a shuffle."""
    records.withColumn("shard", shard_of(key, shards)).write.partitionBy(
        "shard"
    ).parquet(path)
