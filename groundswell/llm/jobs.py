"""Preconfigured jobs that run each operator with production settings on the corpus in a data directory.

The directory contains ``documents.parquet`` (doc_id, text, source) and ``labels.parquet`` (doc_id, quality).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    transform,
)

from groundswell.llm.documents import text_or_empty
from groundswell.llm.exact_dedup import exact_groups
from groundswell.llm.jaccard_join import find_jaccard_groups
from groundswell.llm.mixing import MixPlan, plan_mix
from groundswell.llm.packing import pack_chunks, tokenize_and_chunk
from groundswell.llm.pii import detect_pii
from groundswell.llm.pii_labelers import BASE_PII_TYPES
from groundswell.llm.quality import evaluate_quality, learn_quality_rules
from groundswell.llm.secret_scan import BASE_RULES, find_secrets
from groundswell.llm.sharding import assign_shards, shard_of
from groundswell.llm.spans import listed
from groundswell.llm.substring_dedup import deduplicate_substrings
from groundswell.llm.token_files import read_token_files, write_token_files
from groundswell.llm.tokens import resolve_tokenizer_path
from groundswell.storage.workspace import resolve_output_folder

SEQUENCE_TOKENS = 4096


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def shard_layout(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard if one more shard were added."""
    size = (octet_length(text_or_empty()).cast("long") + 1).alias("size")
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    sharded_df = assign_shards(
        read_documents(spark, data_dir).select("doc_id", size, checksum), shards
    )
    shard_after_resize = shard_of("doc_id", shards + 1).alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and evaluate every document against them."""
    docs = read_documents(spark, data_dir)
    decisions_df = evaluate_quality(
        docs, learn_quality_rules(docs, read_labels(spark, data_dir))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return decisions_df.select("doc_id", *metric_columns, "base_failed", "kept", "rule")


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each chunk's sequence id and offset."""
    return pack_chunks(
        _build_training_chunks(read_documents(spark, data_dir), tokenizer_dir).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document."""
    findings_df = find_secrets(read_documents(spark, data_dir).select("doc_id", "text"))
    return _build_span_report(findings_df, [rule.kind for rule in BASE_RULES])


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages from each document and report the removed spans."""
    deduplicated_df = deduplicate_substrings(read_documents(spark, data_dir))
    formatted_spans = transform(
        "removed", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return deduplicated_df.withColumn("removed", array_join(formatted_spans, ","))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_jaccard_groups(read_documents(spark, data_dir)).drop("text_key")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and select one document to keep per group."""
    return exact_groups(read_documents(spark, data_dir)).drop("text_key")


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as flat token files, then read back each document's offset, token count and checksum."""
    output_folder = resolve_output_folder(spark, output, "token-files")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), output_folder, tokenizer_path, end_id=2
    )
    return read_token_files(output_folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def mix_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return plan_training_mix(read_documents(spark, data_dir)).decisions()


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    return _build_span_report(
        detect_pii(read_documents(spark, data_dir)),
        [pii_type.name for pii_type in BASE_PII_TYPES],
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and a two-epoch cap."""
    return plan_mix(docs, weights=(3, 1, 2), budget_share=1.5, max_epochs=2)


def build_packed_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed chunks with their token ids, checksum and position, ready for ``assemble_sequences``."""
    return pack_chunks(_build_training_chunks(docs, tokenizer_dir), SEQUENCE_TOKENS)


def _build_training_chunks(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    """Split documents into chunks that fit in a sequence, each with its token ids and their checksum."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks_df = tokenize_and_chunk(
        docs, tokenizer_path, end_id=1, capacity=SEQUENCE_TOKENS
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def _build_span_report(findings_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report each document's base finding counts by kind, a digest of those findings, and all spans as text."""
    spans_df = findings_df.select(
        "doc_id", "spans", F.filter("spans", lambda span: span["base"]).alias("base")
    )

    def count_findings(kind: str):
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(listed(col("base")), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_findings, base_kinds),
        digest,
        listed(col("spans")).alias("spans"),
    )
