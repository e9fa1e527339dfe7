"""Tests for text statistics against a reference implementation, and for learned rules on held-out labels."""

from collections import Counter

import numpy as np
import pytest

from groundswell.llm.decision_list import Condition, Rule, learn_rules
from groundswell.llm.jobs import quality_verdicts, read_documents, read_labels
from groundswell.llm.quality import (
    drop_low_quality_documents,
    evaluate_quality,
    learn_quality_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_docs_retained,
    to_multiset,
    make_docs_df,
    make_random_text,
    read_texts,
    words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_statistics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference_implementation(spark):
    edge_cases = [
        make_random_text(1, 9),
        make_random_text(1, 10),
        f"a b c d e {make_random_text(2, 40)} a b c d e",
        f"a b c d e {make_random_text(2, 39)} a b c d e",
        "a b c d e",
        "A b c d e a b c d e",
        "x x x x x x",
        "same\n \n \nsame\nsame \nsame\r\n\nsame",
        "<#1> $5 & 10% * | é",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(edge_cases, 100),
        *enumerate([make_random_text(3, 70_000)] * 12, 200),
    ]
    actual = (
        evaluate_quality(make_docs_df(spark, rows).coalesce(1), [])
        .select(*BASE_COLUMNS, "kept")
        .collect()
    )
    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        expected_base_statistics(*row) for row in rows
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    def make_dataset(size):
        features = {name: rng.random(size) for name in "abcd"}
        return features, (features["a"] > 0.9) | (
            (features["b"] <= 0.3) & (features["c"] > 0.6)
        )

    rng = np.random.default_rng(1)
    (x_train, y_train), (x_test, y_test) = make_dataset(6000), make_dataset(6000)
    rules = learn_rules(x_train, y_train ^ (rng.random(6000) < 0.03))
    assert 2 <= len(rules) <= 4
    assert (
        np.any([rule.holds(x_test) for rule in rules], axis=0) == y_test
    ).mean() > 0.99


@pytest.mark.parametrize("share_bad", [0, 0.1, 1])
def test_uninformative_labels_produce_no_rules(share_bad):
    rng = np.random.default_rng(2)
    assert (
        learn_rules(
            {"a": rng.random(5000), "flat": np.ones(5000)}, rng.random(5000) < share_bad
        )
        == []
    )


def test_first_matching_rule_is_reported_and_applied(spark):
    uppercase_rule = Rule(
        (Condition("capital_share", True, 0.5), Condition("n_words", False, 20))
    )
    rules = [uppercase_rule, Rule((Condition("capital_share", True, 0.1),))]
    rows = [
        (1, make_random_text(1, 20).upper()),
        (2, make_random_text(1, 21).upper()),
        (3, make_random_text(1, 20)),
        (None, make_random_text(2)),
        (4, None),
    ]
    docs = make_docs_df(spark, rows)
    assert to_multiset(
        evaluate_quality(docs, rules).select("doc_id", "kept", "rule").collect()
    ) == to_multiset(
        [
            (1, False, "capital_share > 0.5 AND n_words <= 20"),
            (2, False, "capital_share > 0.1"),
            (3, True, None),
            (None, True, None),
            (4, False, None),
        ]
    )
    assert_docs_retained(drop_low_quality_documents(docs, rules), docs, rows[2:4])


def test_rule_learning_handles_edge_case_labels_and_small_max_examples(spark):
    rows = [
        (
            doc_id,
            make_random_text(doc_id).replace(" ", "$ " if doc_id % 3 == 0 else " "),
        )
        for doc_id in range(100, 220)
    ]
    label_rows = [(doc_id, int(doc_id % 3 != 0)) for doc_id, _ in rows]
    labels = spark.createDataFrame(
        [*label_rows, *label_rows[:9], (None, 0), (4, None), (999, 0)],
        "doc_id long, quality int",
    )
    (rule,) = learn_quality_rules(
        make_docs_df(spark, [*rows, *EDGE_CASE_ROWS]), labels, max_examples=60
    )
    # The threshold is midway between the symbol share of clean texts (0) and low-quality texts (about 1/6).
    assert rule.conditions == (
        Condition("symbol_share", True, pytest.approx(0.08, abs=0.005)),
    )
    assert learn_quality_rules(make_docs_df(spark, []), labels) == []
    assert learn_quality_rules(make_docs_df(spark, rows), labels.limit(0)) == []
    assert evaluate_quality(make_docs_df(spark, []), [rule]).collect() == []


def test_learned_rules_generalize_to_held_out_labels(spark, medium_dir):
    docs = read_documents(spark, medium_dir)
    labels = read_labels(spark, medium_dir)
    rules = learn_quality_rules(docs, labels.where("doc_id % 3 != 0"))
    held_out = labels.where("doc_id % 3 = 0")
    predictions = (
        evaluate_quality(docs, rules)
        .join(held_out, "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in predictions if row.quality == 1]) >= 0.98
    assert (
        np.mean([row.kept == row.quality for row in predictions])
        > np.mean([row.quality for row in predictions]) + 0.03
    )


def test_job_computes_statistics_for_every_document(spark, small_dir):
    actual = quality_verdicts(spark, small_dir).select(BASE_COLUMNS).collect()
    assert to_multiset(actual) == to_multiset(
        expected_base_statistics(*row) for row in read_texts(small_dir)
    )
