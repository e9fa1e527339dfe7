"""Tests for the trigram-indexed secret scan against reference regexes. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundswell.llm.jobs import secret_findings
from groundswell.llm.secret_scan import RULES, SecretRule, find_secrets, mask_secrets
from groundswell.llm.spans import listed
from groundswell.llm.trigram_index import TrigramIndex
from groundswell.llm.trigram_query import MATCH_ALL, all_of, any_of, build_trigram_query
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_docs_retained,
    to_multiset,
    make_docs_df,
    read_texts,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def expected_base_spans(text: str | None) -> str:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(span for _, _, span in sorted(spans))


def matches_query(text: str, query) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", all_of(["aki", "kia"])),
        ("ab[cd]e", any_of([all_of(["abc", "bce"]), all_of(["abd", "bde"])])),
        ("(foo.*|bar)+x*baz", all_of([any_of(["foo", "bar"]), "baz"])),
        ("key(word)?", any_of(["key", all_of(["key", "eyw", "ywo", "wor", "ord"])])),
        *(
            (pattern, MATCH_ALL)
            for pattern in (
                "[0-9a-f]{24,}",
                "foo|ab",
                "(foo)*",
                "[^a]bc",
                r"\p{L}abc",
                "[a[b]]cde",
            )
        ),
    ],
)
def test_build_trigram_query_extracts_required_trigrams(pattern, query):
    assert build_trigram_query(pattern) == query


@pytest.mark.parametrize(
    "pattern",
    [
        RULES[0].pattern,
        "ab{0,3}c(de|f?g)hi",
        "(?i)x(y|Z){2}é+abc",
        r"a\.b[_-]?cd(?=ef)ef",
    ],
)
@settings(deadline=None, max_examples=50)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))),
        build_trigram_query(pattern),
    )


def test_base_spans_match_full_scan(spark):
    rng = random.Random(0)
    fragments = [*"\"'=: \n🎲é", "token", "PassWord", "api_key", "APIKEY", "ſecret"]
    fragments += ["abc", "AKIA", "Z" * 8, "0a" * 6, "a" * 11]
    edge_cases = [
        "secret=token: abcdefgh",
        "token=12345",
        "token=123456",
        "AKIA" + "7" * 15,
        "f" * 23,
    ]
    edge_cases += ["token=abcdef " * 5000]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*edge_cases, *("".join(rng.choices(fragments, k=60)) for _ in range(400))],
            -200,
        ),
    ]
    rows += [(None, "passwd: nameless"), (7, "token = 'third-of-two'")]
    findings = find_secrets(make_docs_df(spark, rows))
    assert to_multiset(
        findings.select("doc_id", listed(findings.spans)).collect()
    ) == to_multiset((i, expected_base_spans(text)) for i, text in rows)


def test_detects_and_masks_additional_secret_types(spark):
    secrets = {
        "privatekey": "-----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "google": "AIza" + "X" * 35,
        "stripe": "sk_live_" + "X" * 16,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "bearer": "Bearer " + "X" * 20,
        "login": "://someone:XXXX@",
        "assign": "token=" + "ab" * 20,
    }
    rows = [
        *(
            (doc_id, f"🎲 {secret} é {secret}")
            for doc_id, secret in enumerate(secrets.values())
        ),
        *EDGE_CASE_ROWS[:5],
    ]
    expected = [
        *((doc_id, f"🎲 [{kind}] é [{kind}]") for doc_id, kind in enumerate(secrets)),
        *EDGE_CASE_ROWS[:5],
    ]
    docs = make_docs_df(spark, rows)
    assert_docs_retained(mask_secrets(docs), docs, expected)


def test_full_index_supports_new_rules_and_prunes_documents(spark):
    docs = make_docs_df(
        spark, [(1, "PIN-1234"), (2, "pin-x"), (3, "in- pin"), (64, "pi 1234")]
    )
    pattern = r"(?i)pin-[0-9]{4}"
    index = TrigramIndex.build(docs)
    flagged_docs = index.with_candidacy(
        docs, [build_trigram_query(pattern), MATCH_ALL], "may"
    )
    assert dict(flagged_docs.select("doc_id", "may").collect()) == {
        n: [n != 64, True] for n in (1, 2, 3, 64)
    }
    findings = find_secrets(docs, [SecretRule("pin", pattern)], index)
    assert dict(findings.select("doc_id", listed(findings.spans)).collect()) == {
        1: "pin:0:8",
        2: "",
        3: "",
        64: "",
    }
    assert find_secrets(make_docs_df(spark, []), RULES[1:3]).collect() == []


def test_job_reports_base_span_counts_and_hashes(spark, medium_dir):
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
    assert to_multiset(secret_findings(spark, medium_dir).collect()) == to_multiset(
        expected
    )
