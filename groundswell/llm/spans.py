"""Find, format and mask regex matches using only Spark SQL functions.

A *span* is a struct with ``start`` and ``end`` (zero-based code point offsets, end exclusive), its ``kind``,
the ``rank`` of that kind in its list, and a ``base`` flag for detections that a model cannot override.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has ``start``, ``end``, ``value``, and up to ``CONTEXT_CHARS`` of context ``before`` and
    ``after`` it, truncated at the adjacent match. Offsets are cumulative sums of the match and gap
    lengths, so the text is scanned twice regardless of the number of matches.
    """

    def build_matches(values: Column, gaps: Column, ends: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                (ends[i] - length(value)).alias("start"),
                ends[i].alias("end"),
                value.alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return let(
            _prefix_scan(lengths, lambda a, b: a + b),
            lambda ends: build_matches(values, gaps, ends),
        )

    def locate_if_nonempty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_nonempty)


def span(match: Column, rank: int, kind: str, is_base: Column) -> Column:
    """Build the span struct for a match. Spans sort by start offset, then by the rank of their kind."""
    sort_fields = (
        match["start"].alias("start"),
        lit(rank).alias("rank"),
        match["end"].alias("end"),
    )
    return struct(*sort_fields, lit(kind).alias("kind"), is_base.alias("base"))


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` with ``[kind]``. Overlapping spans share the first span's placeholder."""

    def build_masked_text(
        sorted_spans: Column, characters: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(current_span: Column, i: Column) -> Column:
            segment = concat(
                slice_text(max_ends[i], current_span["start"]),
                lit("["),
                current_span["kind"],
                lit("]"),
            )
            return when(current_span["start"] >= max_ends[i], segment)

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def apply_mask(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(array_prepend(sorted_spans["end"], 0), greatest)
        masked = let(
            split(text, ""),
            lambda characters: let(
                max_ends, lambda ends: build_masked_text(sorted_spans, characters, ends)
            ),
        )
        return when(size(sorted_spans) > 0, masked).otherwise(text)

    return let(spans, apply_mask)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of a non-empty array of lengths in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(initial: Column) -> Column:
        levels = sequence(lit(0), log2(size(initial)).cast("int"))
        return aggregate(
            transform(levels, lambda level: F.pow(2, level).cast("int")),
            initial,
            scan_step,
        )

    return let(values.cast("array<int>"), scan)
