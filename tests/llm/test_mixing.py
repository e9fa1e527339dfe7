"""Tests for data mixing: per-source targets against an iterative reference, and sampling budgets and weights."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, expr, lit

from groundswell.llm.jobs import mix_decisions, plan_training_mix
from groundswell.llm.mixing import plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_docs_retained,
    to_multiset,
    make_docs_df,
    make_random_text,
    read_table,
    words,
)


def compute_expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        if not (
            over_cap := [
                source
                for source, weight in weights.items()
                if scale * weight > 2 * sizes[source]
            ]
        ):
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_valid_mix(decisions, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    assert to_multiset(row[:3] for row in decisions) == to_multiset(
        (i, len(words(text)), sizes[source]) for i, text, source in rows
    )
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in decisions if row.source == source]
        epochs = target // sizes[source] if sizes[source] else 0
        assert all(
            row.target == pytest.approx(target) and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


@pytest.mark.usefixtures("many_slices")
def test_each_source_is_within_half_a_document_of_target(spark):
    rng = random.Random(0)
    sources = ["hot"] * 9 + ["Z", "a", "a", "é", "🎲", "ｚ", "ｚ", "", None, None]
    rows = [
        (doc_id, make_random_text(doc_id, rng.randrange(40)), rng.choice(sources))
        for doc_id in range(100, 700)
    ]
    rows += [(1, None, "hot"), (2, " ", "wordless"), (None, "no id", "a")]
    docs = make_docs_df(spark, rows)
    mix = plan_training_mix(docs)
    decisions = mix.decisions().collect()
    assert_valid_mix(decisions, rows)
    copies = {row.doc_id: row.copies for row in decisions}
    assert_docs_retained(
        mix.apply(docs), docs, [row for row in rows for _ in range(copies[row[0]])]
    )
    assert to_multiset(
        plan_training_mix(make_docs_df(spark, rows[::-1]).repartition(5))
        .decisions()
        .collect()
    ) == to_multiset(decisions)


def test_sampling_favors_high_quality_and_excludes_unlisted_sources(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id < 9000, 'web', 'other') AS source"
    )
    quality = array(lit(1.0), lit(4.0), lit(None))[expr("int(doc_id % 3)")]
    mix = plan_mix(docs, {"web": 1, None: 5}, budget_share=0.05, quality=quality)
    sample_counts = Counter(
        (row.source, row.doc_id % 3) for row in mix.apply(docs).collect()
    )
    assert sample_counts.total() == 600
    assert sample_counts == pytest.approx({("web", 0): 126, ("web", 1): 474}, abs=30)


def test_budget_above_all_caps_repeats_every_row_max_epochs_times(spark):
    docs = make_docs_df(spark, EDGE_CASE_ROWS)
    assert_docs_retained(
        plan_mix(docs, [1], budget_share=9, max_epochs=3).apply(docs),
        docs,
        EDGE_CASE_ROWS * 3,
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_docs_df(spark, []), [1, -1])


def test_job_returns_valid_mix_decision_for_every_document(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table(medium_dir).to_pylist()
    ]
    assert_valid_mix(mix_decisions(spark, medium_dir).collect(), rows)
