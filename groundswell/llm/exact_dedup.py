"""Exact document deduplication, ignoring whitespace, using a cuckoo filter index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from groundswell.llm.digest_index import DigestIndex
from groundswell.llm.documents import (
    WHITESPACE_CHARS,
    doc_id,
    identity,
    filter_by_decisions,
    text_key,
    text_or_empty,
)
from groundswell.llm.salting import salted_join
from groundswell.llm.staging import materialize_lookup, store, materialize_and_count
from groundswell.storage.workspace import releasing


def build_digest_records(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Build a ``DigestIndex`` record for each document, including its ``text_key`` and ``sha256``.

    ``content`` is the text with whitespace removed if ``with_text`` is set, and its SHA-256 otherwise.
    """
    normalized_text = (
        regexp_replace(text_or_empty(), f"[{WHITESPACE_CHARS}]+", "")
        .cast("binary")
        .alias("bare")
    )
    normalized_df = docs.select(
        doc_id(),
        text_key(),
        length(text_or_empty()).cast("long").alias("n_chars"),
        normalized_text,
    )
    hashed_df = normalized_df.withColumn("sha256", unhex(sha2("bare", 256)))
    content = col("bare" if with_text else "sha256")
    index_columns = {
        "digest": xxhash64("sha256"),
        "content": content,
        "row": monotonically_increasing_id(),
    }
    return hashed_df.withColumns(index_columns).drop("bare")


@releasing
def exact_groups(
    docs: DataFrame, compare_texts: bool = True, bucket_size: int = 1024
) -> DataFrame:
    """Group exact duplicates and return a keep/drop decision for each row of ``docs``.

    Each group keeps the row with the most code points. Ties are broken by smallest id (nulls last), then
    by read order, so exactly one of several identical rows is kept. Null, empty and blank texts form one
    group. The output columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the
    text with whitespace removed) and ``text_key``.

    The first pass indexes all documents by digest. Only those with a match are reindexed with their full
    text and verified within their buckets. If ``compare_texts`` is false, matching SHA-256 digests are
    accepted without verification.
    """
    digest_groups_df = _assign_duplicate_groups(build_digest_records(docs), bucket_size)
    if not compare_texts:
        return digest_groups_df
    digest_groups_df = store(digest_groups_df)
    candidate_keys_df = (
        digest_groups_df.where("group_size > 1")
        .select(struct("doc_id", "text_key").alias("identity"))
        .distinct()
    )
    candidates_df = docs.select(doc_id(), identity(), text_or_empty()).join(
        materialize_lookup(candidate_keys_df), "identity", "semi"
    )
    return digest_groups_df.where("group_size = 1").union(
        _assign_duplicate_groups(
            build_digest_records(candidates_df, with_text=True), bucket_size
        )
    )


@releasing
def drop_exact_copies(docs: DataFrame, compare_texts: bool = True) -> DataFrame:
    """Drop exact duplicates, keeping one document per ``exact_groups`` group with all its columns."""
    return filter_by_decisions(
        docs, exact_groups(docs, compare_texts).where("group_size > 1")
    )


def _assign_duplicate_groups(records_df: DataFrame, bucket_size: int) -> DataFrame:
    records_df, record_count = materialize_and_count(records_df)
    index = DigestIndex.empty(records_df.sparkSession, bucket_size).insert(
        records_df, record_count
    )
    duplicate_groups_df = (
        index.entries()
        .where("copies > 1")
        .select("content", "copies", struct("doc_id", "row").alias("best"))
    )
    canonical = coalesce("best", struct("doc_id", "row"))
    return salted_join(
        records_df, duplicate_groups_df, "content", "copies", "left"
    ).select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (canonical["row"] == col("row")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
        "text_key",
    )
