"""Finding credentials in documents through a trigram index, with SQL functions only.

Each rule's pattern gives a Boolean query over trigrams. The pattern itself runs only on the documents
whose postings meet that query, or on all if it requires no trigram.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, sort_array, transform, when

from groundswell.llm.documents import unique_column_name, text_or_empty
from groundswell.llm.spans import mask_spans, find_matches, span
from groundswell.llm.trigram_index import TrigramIndex
from groundswell.llm.trigram_query import all_of, build_trigram_query, trigrams_in
from groundswell.storage.workspace import create_workspace


@dataclass(frozen=True)
class SecretRule:
    """One kind of secret.

    Attributes:
        kind: its name in the spans.
        pattern: a Java regular expression that cannot match nothing.
        check: a pattern that must be found in a match. A match that fails is dropped, and not tried again.
        base: whether its spans are marked as base findings.
    """

    kind: str
    pattern: str
    check: str | None = None
    base: bool = False


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"

BASE_RULES = (
    SecretRule(
        "assign",
        f"{_ASSIGNMENT_PATTERN}{_VALUE_CHAR}+",
        check=f"^{_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{6}}",
        base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    SecretRule("hex", r"[0-9a-f]{24,}", base=True),
)
"""A value of six or more characters given to a telling name, a cloud access key id, and a long hex string."""

# The published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "privatekey",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]++-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[a-z]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("login", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: TrigramIndex | None = None,
    name: str = "spans",
) -> DataFrame:
    """Add to each row the spans of its secrets, by start and then in the order of the rules.

    ``index`` must have been built from the same documents; without it, one is built for these rules.
    Matches of one rule are leftmost and do not overlap, while those of different rules may. A null or
    empty text has no spans. Each row gets the spans of its own text, also where ids are null or repeated.
    Other columns are carried along, and one called ``name`` is replaced.
    """
    if not rules:
        raise ValueError("there must be a rule")
    candidacy = unique_column_name(docs, "candidacy")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    with create_workspace(docs.sparkSession, "trigrams") as scratch:
        index = index or TrigramIndex.build(docs, trigrams_in(all_of(queries)), scratch)
        marked = index.with_candidacy(docs, queries, candidacy)
    found = (
        when(col(candidacy)[rank], _verified(rule, rank)).otherwise(array())
        for rank, rule in enumerate(rules)
    )
    return marked.withColumn(name, sort_array(concat(*found))).drop(candidacy)


def mask_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """The documents with each secret in ``text`` replaced by ``[kind]``. A null text stays null."""
    name = unique_column_name(docs, "spans")
    return (
        find_secrets(docs, rules, name=name)
        .withColumn("text", mask_spans(col("text"), col(name)))
        .drop(name)
    )


def _verified(rule: SecretRule, rank: int) -> Column:
    found = find_matches(text_or_empty(), rule.pattern)
    if rule.check:
        found = F.filter(found, lambda match: match["value"].rlike(rule.check))
    return transform(found, lambda match: span(match, rank, rule.kind, lit(rule.base)))
