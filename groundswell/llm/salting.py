"""Salted joins between rows and per-group data for heavily skewed join keys.

Spark detects skewed partitions by compressed size, and duplicates compress so well that it misses them.
This module therefore salts hot keys explicitly, based on their row counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from groundswell.llm.documents import unique_column_name
from groundswell.llm.staging import materialize_and_count
from groundswell.storage.folders import Folder

_MIN_ROWS_PER_SALT = 256
_MAX_SALTED_KEYS = 100_000


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    count_col: str,
    how: str = "inner",
    scratch: Folder | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to ``groups``, whose ``count_col`` holds the row count of each key.

    ``groups`` is materialized first. Each hot key is split into salt buckets of a few hundred rows, or 1/100,000
    of all rows if larger, and its ``groups`` rows are replicated per bucket. At most 100,000 keys are therefore
    salted, and only their hashes are broadcast. Inaccurate counts affect load balance but not correctness.

    The salt is a hash of the row's values, so task retries are deterministic. As a result, fully identical
    rows land in the same bucket. Null keys never match.
    """
    stored_groups, total_rows = materialize_and_count(groups, scratch, col(count_col))
    rows_per_salt = max(_MIN_ROWS_PER_SALT, total_rows / _MAX_SALTED_KEYS)
    unsalted = df.join(stored_groups, join_key, how)
    hash_col, n_salts_col, salt_col = (
        unique_column_name(unsalted, name) for name in ("hashed", "slices", "salt")
    )
    hot_keys = stored_groups.where(col(count_col) > rows_per_salt).groupBy(
        xxhash64(join_key).alias(hash_col)
    )
    salt_counts = broadcast(
        hot_keys.agg(ceil(F.max(count_col) / rows_per_salt).alias(n_salts_col))
    )

    def with_salt_count(table: DataFrame) -> DataFrame:
        return table.join(
            salt_counts, xxhash64(join_key) == col(hash_col), "left"
        ).fillna(1, [n_salts_col])

    row_salt = when(
        col(n_salts_col) > 1, pmod(xxhash64(*df.columns), col(n_salts_col))
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), col(n_salts_col) - 1))
    salted = with_salt_count(df).withColumn(salt_col, row_salt)
    replicated = with_salt_count(stored_groups).withColumn(salt_col, all_salts)
    return (
        salted.drop(hash_col, n_salts_col)
        .join(replicated.drop(hash_col, n_salts_col), [join_key, salt_col], how)
        .drop(salt_col)
    )
