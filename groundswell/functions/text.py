"""Text normalization for names and RSVP responses."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    substring,
    transform,
    trim,
    when,
)

from groundswell.functions import to_column

# U+0000 to U+0020: the C0 control characters and the ASCII space.
TRIM_CHARS = "".join(map(chr, range(0x21)))

_YES_CASE_VARIANTS = ["".join(letters) for letters in product("yY", "eE", "sS")]


def trimmed(text: Column | str) -> Column:
    """Strip ``TRIM_CHARS`` from both ends, preserving case, inner whitespace and non-breaking spaces."""
    text = to_column(text)
    # Trimming by a character set is slow; checking the first and last bytes skips it for nearly every name.
    is_trimmed = (text >= "!") & (substring(text.cast("binary"), -1, 1) > lit(b" "))
    return when(is_trimmed, text).otherwise(btrim(text, lit(TRIM_CHARS)))


def folded(text: Column | str) -> Column:
    """Normalize a name to lowercase with single spaces between words."""
    return trim(regexp_replace(lower(text), r"[\x00-\x20\xA0]+", " "))


def distinct_names(names: Column | str) -> Column:
    """Trim and deduplicate an array of names, dropping nulls."""
    return array_distinct(transform(array_compact(names), trimmed))


def is_interested(response: Column | str) -> Column:
    """Return whether the trimmed response is "yes", ignoring case. Never returns null."""
    return coalesce(trimmed(response).isin(_YES_CASE_VARIANTS), lit(False))


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(to_column(data).cast("string"))
