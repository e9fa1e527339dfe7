"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, regardless of their names or types. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from groundswell.llm.exact_dedup import drop_exact_copies
from groundswell.llm.jaccard_join import drop_near_copies
from groundswell.llm.jobs import (
    build_packed_chunks,
    read_documents,
    read_labels,
    plan_training_mix,
)
from groundswell.llm.quality import drop_low_quality_documents, learn_quality_rules
from groundswell.llm.staging import store
from groundswell.storage.workspace import temporary_tables, create_workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by fixed rules and rules learned from the labels in ``sf_dir``. Drops null and empty texts."""
    return drop_low_quality_documents(
        docs, learn_quality_rules(docs, read_labels(spark, sf_dir))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster and drop duplicate rows. Texts with no words aren't clustered."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the training mix. Null counts as its own source."""
    return plan_training_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into sequences. A null text yields only the end token.

    Returns one row per chunk with its token ``ids`` and position. ``assemble_sequences`` concatenates them by sequence.
    """
    return build_packed_chunks(docs)


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is kept as Parquet until the next one is written."""
    docs = read_documents(spark, sf_dir)
    previous_workspace = None
    for name, stage in PIPELINE_STAGES:
        workspace = create_workspace(spark, name)
        with temporary_tables():
            docs = store(stage(spark, docs, sf_dir), workspace)
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs
