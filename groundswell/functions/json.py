"""JSON column helpers: strict decoding, encoding, and schemaless lookups."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    raise_error,
    regexp_like,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

# Spark enables these two non-standard JSON extensions by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps each SQL type to a regex matching the variant types that may be cast to it.
_COMPATIBLE_TYPE_PATTERNS = {
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "string": "^STRING",
}


def decode_strict(text: Column | str, schema: DataType | str) -> Column:
    """Parse JSON with a struct, array or map schema. Malformed or empty input fails the job."""
    decoded = from_json(text, schema, {**STRICT_JSON_OPTIONS, "mode": "FAILFAST"})
    return coalesce(decoded, raise_error("Malformed JSON: the text is null or empty"))


def encode(value: Column | str) -> Column:
    """Serialize a struct, array or map to compact JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def try_parse_json_object(text: Column | str) -> Column:
    """Parse the text into a variant, or return null if it is not a JSON object."""
    return when(regexp_like(text, lit(r"\A[ \t\r\n]*\{")), try_parse_json(text))


def lookup(variant: Column | str, path: str, sql_type: str) -> Column:
    """Extract the ``bigint``, ``double`` or ``string`` at ``path``, or null if missing or of an incompatible type."""
    value = try_variant_get(variant, path, "variant")
    return when(
        schema_of_variant(value).rlike(_COMPATIBLE_TYPE_PATTERNS[sql_type]),
        value.try_cast(sql_type),
    )
