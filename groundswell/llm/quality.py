"""Document quality filtering with two fixed rules and a learned decision list.

Training uses a bounded sample of labelled documents. Evaluation is a single pass with no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit

from groundswell.llm.decision_list import Rule, first_matching_rule, learn_rules
from groundswell.llm.documents import (
    doc_id,
    unique_column_name,
    hash_uniform,
    text_or_empty,
)
from groundswell.llm.staging import limit_arrow_batch_size
from groundswell.llm.text_statistics import text_counts

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def features(counts: Column) -> dict[str, Column]:
    """Build the feature columns available to rules from a ``text_counts`` struct."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "mark_share": ratio("n_marks", "word_chars"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "distinct_share": ratio("n_distinct_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "word_length": ratio("word_chars", "n_words"),
        "line_length": ratio("n_words", "n_lines"),
        "n_words": counts["n_words"].cast("double"),
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> list[Rule]:
    """Learn rejection rules from ``labels`` (doc_id, quality), where 0 marks a low-quality document.

    Samples at most ``max_examples`` labelled IDs by hash. Label rows containing nulls are dropped, and the
    lowest label per ID is used. Duplicate IDs count as one example. Documents that fail the fixed rules
    are excluded from training. Returns no rules unless both classes have examples.
    """
    limit_arrow_batch_size(docs.sparkSession)
    doc_labels = (
        labels.select(doc_id(), "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
    )
    sample_key = hash_uniform(col("doc_id"))
    # Prefilter to reduce the number of rows that the exact limit has to merge.
    prefiltered = doc_labels.where(
        sample_key <= 2 * max_examples / max(1, doc_labels.count())
    )
    sample = broadcast(prefiltered.orderBy(sample_key).limit(max_examples))

    labelled = docs.select(doc_id(), text_or_empty()).join(sample, "doc_id")
    counts_df = labelled.select(
        "doc_id", "bad", text_counts(col("text")).alias("counts")
    )
    examples = counts_df.groupBy("doc_id", "bad").agg(F.min("counts").alias("counts"))
    feature_cols = features(col("counts"))
    training_df = (
        examples.where(~_fails_base_checks(col("counts")))
        .withColumns(feature_cols)
        .drop("counts")
    )
    table = training_df.toArrow().sort_by("doc_id")
    return learn_rules(
        {name: table[name].to_numpy() for name in feature_cols},
        np.array(table["bad"], bool),
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``doc_id``, ``text_counts`` fields, ``base_failed``, ``kept`` and first matching ``rule``.

    ``base_failed`` is true if the text has fewer than ten words (including null or empty text) or more than
    20% of its words are in repeated windows. A document is kept if it passes these checks and matches no rule.
    Each row is evaluated on its text alone, so null and duplicate IDs do not affect the result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    counts = col("counts")
    counts_df = docs.select(doc_id(), text_counts(text_or_empty()).alias("counts"))
    flag_cols = _fails_base_checks(counts).alias("base_failed"), _passes_quality_checks(
        counts, rules
    ).alias("kept")
    return counts_df.select(
        "doc_id",
        "counts.*",
        *flag_cols,
        first_matching_rule(rules, features(counts)).alias("rule"),
    )


def drop_low_quality_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, preserving all input columns."""
    limit_arrow_batch_size(docs.sparkSession)
    counts_col = unique_column_name(docs, "counts")
    return (
        docs.withColumn(counts_col, text_counts(text_or_empty()))
        .where(_passes_quality_checks(col(counts_col), rules))
        .drop(counts_col)
    )


def _fails_base_checks(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _passes_quality_checks(counts: Column, rules: Sequence[Rule]) -> Column:
    return (
        ~_fails_base_checks(counts)
        & first_matching_rule(rules, features(counts)).isNull()
    )
