"""Build a query for the trigrams a text must contain to match a regular expression.

Based on Cox, "Regular expression matching with a trigram index". Trigrams are lowercase ASCII, so one
index serves patterns of either case. Unsupported syntax adds no constraints, which can produce extra
candidates but never misses a match.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_EXPANSIONS = 32
_REPEAT_OPS = syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT
_ZERO_WIDTH_OPS = syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT
# Syntax that differs between Java and Python: nested classes, intersections, \v, and Unicode or comment flags.
_UNSUPPORTED_SYNTAX = re.compile(
    r"\[\^?\]|\[(?:\\.|[^\]\\])*\[|&&|\\v|\(\?[a-zA-Z]*[uUx]"
)


@dataclass(frozen=True)
class Clause:
    """An AND of terms if ``needs_all`` is set, otherwise an OR. Each term is a trigram or a nested clause."""

    needs_all: bool
    terms: frozenset["Clause | str"]


Query = Clause | str

MATCH_ALL = Clause(True, frozenset())
"""The query that matches every text."""


def all_of(terms: Iterable[Query]) -> Query:
    """Combine queries with AND."""
    unique_terms = frozenset(terms) - {MATCH_ALL}
    return (
        next(iter(unique_terms))
        if len(unique_terms) == 1
        else Clause(True, unique_terms)
    )


def any_of(terms: Iterable[Query]) -> Query:
    """Combine one or more queries with OR."""
    unique_terms = frozenset(terms)
    if MATCH_ALL in unique_terms:
        return MATCH_ALL
    return (
        next(iter(unique_terms))
        if len(unique_terms) == 1
        else Clause(False, unique_terms)
    )


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that contains a match for the pattern."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _sequence_query(sequence: Iterable[tuple]) -> Query:
    """Build a query by expanding runs of nodes into literals where possible and recursing into the rest."""
    terms, literals = [], {""}
    for node in sequence:
        expansions = _expand_node(*node)
        if extended := _concat_expansions(literals, expansions):
            literals = extended
            continue
        terms.append(_literals_query(literals))
        if not expansions:
            terms.append(_node_query(*node))
        literals = expansions or {""}
    return all_of([*terms, _literals_query(literals)])


def _node_query(opcode: object, operand) -> Query:
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(operand[-1])
    if opcode is syntax.BRANCH:
        return any_of(map(_sequence_query, operand[1]))
    if opcode in _REPEAT_OPS and operand[0] > 0:
        return _sequence_query(operand[2])
    return MATCH_ALL


def _literals_query(literals: set[str]) -> Query:
    def extract_trigrams(text: str) -> Iterable[str]:
        return filter(
            str.isascii, (text[start : start + 3] for start in range(len(text) - 2))
        )

    return any_of(all_of(extract_trigrams(text)) for text in literals)


def _expand_node(opcode: object, operand) -> set[str] | None:
    """Return all strings a node can match, or None if they are unknown or too many to enumerate."""
    if opcode is syntax.LITERAL:
        return {chr(operand).lower() if operand < 128 else chr(operand)}
    if opcode in _ZERO_WIDTH_OPS:
        return {""}
    if opcode is syntax.IN:
        return _union_expansions([_expand_node(*member) for member in operand])
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(operand[-1])
    if opcode is syntax.BRANCH:
        return _union_expansions([_expand_sequence(branch) for branch in operand[1]])
    if opcode in _REPEAT_OPS and operand[1] <= 8:
        return _union_expansions(
            [
                _expand_sequence([*operand[2]] * n)
                for n in range(operand[0], operand[1] + 1)
            ]
        )
    return None


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    expansions = {""}
    for node in sequence:
        expansions = _concat_expansions(expansions, _expand_node(*node))
    return expansions


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes and suffixes and len(prefixes) * len(suffixes) <= _MAX_EXPANSIONS:
        return {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return None


def _union_expansions(alternatives: list[set[str] | None]) -> set[str] | None:
    if (
        all(alternatives)
        and len(expansions := set().union(*alternatives)) <= _MAX_EXPANSIONS
    ):
        return expansions
    return None
