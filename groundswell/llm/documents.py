"""Column expressions for document tables, and filtering by per-row keep/drop decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from groundswell.llm.staging import materialize_lookup
from groundswell.storage.folders import Folder

WHITESPACE_CHARS = r"\x20\x09-\x0D"
"""Word separator characters, for use inside a regex character class."""


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the text, with null replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(text_or_empty()).alias("text_key")


def identity() -> Column:
    """Return a composite join key of ``doc_id`` and ``text_key``.

    The key is never null, and it distinguishes duplicate texts that have different ids.
    """
    return struct(doc_id(), text_key()).alias("identity")


def hash_uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, prefixed with underscores as needed to avoid colliding with an existing column."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name = f"_{name}"
    return name


def filter_by_decisions(
    docs: DataFrame, decisions: DataFrame, scratch: Folder | None = None
) -> DataFrame:
    """Filter ``docs`` to the rows marked as kept in ``decisions`` (doc_id, text_key, kept), preserving all columns.

    Expects one decision per row. Rows with the same id and text are deduplicated to one if any of them is kept.
    """
    by_identity = decisions.groupBy(struct("doc_id", "text_key").alias("identity"))
    summary = by_identity.agg(F.max("kept").alias("kept"), count("*").alias("rows"))
    affected_keys = materialize_lookup(summary.where("NOT kept OR rows > 1"), scratch)

    key_col = unique_column_name(docs, "identity")
    keyed = docs.withColumn(key_col, identity())
    filtered = keyed.join(
        affected_keys.select(col("identity").alias(key_col)), key_col, "anti"
    )
    duplicate_keys = affected_keys.where("kept").select(col("identity").alias(key_col))
    if not duplicate_keys.isEmpty():
        filtered = filtered.union(
            keyed.join(duplicate_keys, key_col, "semi").dropDuplicates([key_col])
        )
    return filtered.drop(key_col)
