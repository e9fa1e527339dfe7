"""Tests for PII detection against reference regexes and synthetic examples. All names and numbers are fictitious."""

import hashlib
import random
import re

import numpy as np

from groundswell.llm.jobs import personal_data_findings
from groundswell.llm.label_model import fit_classifier, fit_label_model
from groundswell.llm.pii import detect_pii, mask_pii, train_span_classifier
from groundswell.llm.pii_labelers import BASE_PII_TYPES, GIVEN_NAMES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_docs_retained,
    to_multiset,
    make_docs_df,
    make_random_text,
    read_texts,
)


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
    ]
    return (
        14 <= len(weighted_digits) <= 19
        and sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def expected_base_spans(text: str | None) -> str:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return ",".join(span for _, _, span in sorted(spans))


def test_label_model_recovers_reliabilities_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    polarities = np.array([True, True, True, True, False])
    rate_if_true = np.array([0.9, 0.7, 0.6, 0.5, 0.02])
    rate_if_false = np.array([0.02, 0.05, 0.45, 0.5, 0.4])
    y_true = rng.random(50_000) < 0.3
    votes = rng.random((50_000, 5)) < np.where(
        y_true[:, None], rate_if_true, rate_if_false
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, polarities)
    np.testing.assert_allclose(
        [model.rate_if_true, model.rate_if_false],
        [rate_if_true, rate_if_false],
        atol=0.02,
    )
    assert model.reliability[0] > 0.9 > 0.4 > model.reliability[3]
    weights = fit_classifier(patterns, counts, model)
    accuracy = ((weights[0] + votes @ weights[1:] > 0) == y_true).mean()
    assert (
        accuracy
        > 0.95
        > 0.8
        > ((votes @ np.where(polarities, 1, -1) > 0) == y_true).mean()
    )


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"..@+-_ ()a🎲\n", "255", "256", "007", "1", "x@y.z"]
    fragments += ["4111 1111", "1111-1111", "+1 ", "5550100", "1.2.3"]
    edge_cases = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8 999.1.2.3.4 0000000001.2.3.04",
        "4111111111111111 and 4111111111111112 and 0 4111111111111111",
        "+123456789 +1234567890 x +123456789012345 x +1234567890123456",
        "1" * 30_000,
        "1 " * 30_000,
        "x@" + "y." * 20_000 + "z",
        "me@mail.example " * 3000,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*edge_cases, *("".join(rng.choices(fragments, k=50)) for _ in range(500))],
            100,
        ),
    ]
    rows += [(None, "nameless@mail.example"), (7, "10.0.0.1")]
    actual = [
        (
            doc_id,
            ",".join(
                f"{span.kind}:{span.start}:{span.end}" for span in spans if span.base
            ),
        )
        for doc_id, spans in detect_pii(make_docs_df(spark, rows)).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, expected_base_spans(text)) for doc_id, text in rows
    )
    assert detect_pii(make_docs_df(spark, []), BASE_PII_TYPES).collect() == []


def make_pii_example(rng: random.Random) -> tuple[str, str]:
    """Return a sentence and its masked version. About half are hard negatives that only resemble PII."""
    surname = make_random_text(rng.random(), 1).capitalize()
    phone_number = f"{rng.randint(201, 699)}-555-01{rng.randint(10, 99)}"
    name = f"{rng.choice(GIVEN_NAMES.split())} {surname}"
    prefix, value, kind = rng.choice(
        [
            (rng.choice(["dear", "ask dr.", "ask dr.", "we met"]), name, "name"),
            (rng.choice(["call", "or try"]), phone_number, "tel"),
            (
                rng.choice(["ssn", "filed under"]),
                f"123-{rng.randint(10, 99)}-4567",
                "ssn",
            ),
            (
                rng.choice(["lives at", "lives at", "meet at"]),
                f"{rng.randint(1, 99)} {surname} Street",
                "address",
            ),
            ("pay to account", "DE89 3704 0044 0532 0130 00", "iban"),
            ("under the", f"{surname} Public License", None),
            ("we saw", f"Blue {surname}", None),
            ("order", f"0{rng.randint(100, 999)} 000 1234", None),
            ("part", "000-12-3456", None),
            ("version", "1.2.300.4", None),
        ]
    )
    suffix = make_random_text(rng.random(), 9)
    return (
        f"{prefix} {value} {suffix}",
        f"{prefix} {f'[{kind}]' if kind else value} {suffix}",
    )


def test_classifier_masks_held_out_pii_and_ignores_hard_negatives(spark):
    rng = random.Random(0)
    classifier = train_span_classifier(
        make_docs_df(
            spark, [(doc_id, make_pii_example(rng)[0]) for doc_id in range(3000)]
        )
    )
    assert classifier.reliabilities["name", "gazetteer:given"] > 0.9
    cases = [make_pii_example(rng) for _ in range(300)]
    docs = make_docs_df(
        spark, [*enumerate(text for text, _ in cases), *EDGE_CASE_ROWS[:5]]
    )
    assert_docs_retained(
        mask_pii(docs, classifier),
        docs,
        [*enumerate(text for _, text in cases), *EDGE_CASE_ROWS[:5]],
    )


def test_job_reports_base_spans_without_false_positives(spark, medium_dir):
    expected = [
        (
            doc_id,
            *(spans.count(kind) for kind in REFERENCE_RULES),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, text in read_texts(medium_dir)
        for spans in [expected_base_spans(text)]
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        personal_data_findings(spark, medium_dir).collect()
    ) == to_multiset(expected)
