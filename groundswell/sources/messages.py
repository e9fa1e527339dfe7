"""Decode and encode RSVP messages.

A message is a JSON object from which six fields are extracted; the rest are ignored. Missing or
null fields take their defaults. Integers may be quoted, or have a fractional part that is truncated.
A message that is not a JSON object, or has an invalid value in an extracted field, is *malformed* and
gets defaults for all six fields, so bad input never fails a job and the row count is preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, struct, when

from groundswell.functions.json import STRICT_JSON_OPTIONS, encode
from groundswell.sources.tables import TOPICS_TYPE

# Extracted fields and their defaults, as SQL expressions.
FIELD_DEFAULTS = {
    "response": "'no'",
    "rsvp_id": "0L",
    "mtime": "0L",
    "guests": "0L",
    "group_topics": f"cast(array() AS {TOPICS_TYPE})",
    "event_name": "''",
}

INTEGER_FIELDS = ("rsvp_id", "mtime", "guests")

_SCHEMA_TEMPLATE = """response {leaf}, rsvp_id {leaf}, mtime {leaf}, guests {leaf},
    group struct<group_topics: array<struct<urlkey: {leaf}, topic_name: {leaf}>>>,
    event struct<event_name: {leaf}>, _unreadable string"""

# An object or array parsed as a string yields its JSON text, which starts with a brace or bracket.
_HAS_BRACKETED_STRING = r"""regexp_like(
    concat_ws('\n', '', _text.response, _text.event.event_name,
              _text.group.group_topics.urlkey, _text.group.group_topics.topic_name),
    '\n[{\\[]')"""

_HAS_NON_SCALAR_STRING_FIELD = """_typed IS NOT NULL AND exists(
    concat(array(_typed.response, _typed.event.event_name),
           coalesce(_typed.group.group_topics.urlkey, array()),
           coalesce(_typed.group.group_topics.topic_name, array())),
    leaf -> coalesce(schema_of_variant(leaf) RLIKE '^(OBJECT|ARRAY)', false))"""


def decode_messages(records: DataFrame, source_col: str = "msg_value") -> DataFrame:
    """Add a ``malformed`` flag and the six RSVP fields, decoded from a string or UTF-8 binary column.

    Each message is parsed once with all leaf fields as strings. Only the few ambiguous messages
    (a fractional number, a type mismatch, a leading bracket) are reparsed with variant leaf fields.
    """
    needs_reparse = " OR ".join(
        [
            _HAS_BRACKETED_STRING,
            *(
                _cast_failed(name, _strict_string_to_bigint(name))
                for name in INTEGER_FIELDS
            ),
        ]
    )
    is_malformed = " OR ".join(
        [
            "_text IS NULL OR _text._unreadable IS NOT NULL",
            _HAS_NON_SCALAR_STRING_FIELD,
            *(
                _cast_failed(name, _checked_bigint_cast(name))
                for name in INTEGER_FIELDS
            ),
        ]
    )
    field_exprs = {
        "response": "_text.response",
        "group_topics": "_text.group.group_topics",
        "event_name": "_text.event.event_name",
        **{name: _checked_bigint_cast(name) for name in INTEGER_FIELDS},
    }
    return (
        records.select(
            "*", _evaluate_once(_parse_json(source_col, "string")).alias("_text")
        )
        .select(
            "*",
            _evaluate_once(
                when(F.expr(needs_reparse), _parse_json(source_col, "variant"))
            ).alias("_typed"),
        )
        .select("*", _evaluate_once(F.expr(is_malformed)).alias("malformed"))
        .selectExpr(
            "* EXCEPT (_text, _typed)",
            *(
                f"coalesce(if(malformed, NULL, {field_exprs[name]}), {default}) AS {name}"
                for name, default in FIELD_DEFAULTS.items()
            ),
        )
    )


def is_default_record() -> Column:
    """Return whether all six decoded fields equal their defaults, as they do for a malformed message."""
    return F.expr(
        " AND ".join(f"{name} = {default}" for name, default in FIELD_DEFAULTS.items())
    )


def encode_message() -> Column:
    """Serialize a row's six RSVP fields to a JSON message, preserving their exact values."""
    return encode(
        struct(
            "response",
            *INTEGER_FIELDS,
            struct("group_topics").alias("group"),
            struct("event_name").alias("event"),
        )
    )


def _parse_json(source_col: str, leaf_type: str) -> Column:
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unreadable"}
    return from_json(
        col(source_col).cast("string"), _SCHEMA_TEMPLATE.format(leaf=leaf_type), options
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so predicate pushdown cannot inline and re-evaluate it."""
    return explode(array(expr))


def _strict_string_to_bigint(name: str) -> str:
    """Build a SQL cast to bigint that rejects the space or control character padding a plain cast accepts."""
    return rf"if(_text.{name} RLIKE r'\A[+-]?[0-9]+\z', try_cast(_text.{name} AS bigint), NULL)"


def _checked_bigint_cast(name: str) -> str:
    """Build a range-checked SQL cast to bigint. A plain cast accepts the double 2**63, one above the maximum."""
    dtype = f"schema_of_variant(_typed.{name})"
    is_castable = f"{dtype} LIKE 'DECIMAL%' OR {dtype} = 'DOUBLE' AND try_cast(_typed.{name} AS double) < {2**63}D"
    return f"coalesce({_strict_string_to_bigint(name)}, if({is_castable}, try_cast(_typed.{name} AS bigint), NULL))"


def _cast_failed(name: str, cast_expr: str) -> str:
    return f"(_text.{name} IS NOT NULL AND {cast_expr} IS NULL)"
