"""Profile the JSON paths in raw messages to detect schema drift in the feed."""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    isnull,
    sort_array,
)

from groundswell.functions.json import try_parse_json_object

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PATHS_TYPE = "array<struct<path: string, json_type: string>>"

# A JSON node: its path and value, plus its members if it is an object or its elements if it is an array.
_NODE_TEMPLATE = """named_struct('path', {path}, 'value', {value},
    'members', try_cast({value} AS map<string, variant>), 'elements', try_cast({value} AS array<variant>))"""

_JSON_TYPE_EXPR = """CASE WHEN node.members IS NOT NULL THEN 'object' WHEN node.elements IS NOT NULL THEN 'array'
    ELSE decode(schema_of_variant(node.value), 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'number')
    END"""

_CHILDREN_EXPR = f"""coalesce(
    transform(map_entries(node.members), m -> {_NODE_TEMPLATE.format(path="concat(node.path, '.', m.key)", value="m.value")}),
    transform(node.elements, e -> {_NODE_TEMPLATE.format(path="concat(node.path, '[]')", value="e")}),
    array())"""

# Breadth-first traversal. Depth is bounded by the number of opening brackets and the parser's limit of 1,000.
_TRAVERSAL_EXPR = f"""aggregate(
    sequence(0, least(regexp_count(line_text, r'[{{\\[]'), 1000)),
    named_struct('level', array({_NODE_TEMPLATE.format(path="'$'", value="tree")}), 'found', cast(array() AS {_PATHS_TYPE})),
    (walk, depth) -> if(size(walk.level) = 0, walk, named_struct(
        'level', flatten(transform(walk.level, node -> {_CHILDREN_EXPR})),
        'found', concat(walk.found, transform(walk.level, node -> struct(node.path, {_JSON_TYPE_EXPR} AS json_type))))),
    walk -> walk.found)"""

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*(?:(?P<object>\{)|(?P<array>\[)|(?P<boolean>true|false)|(?P<null>null)
    |(?P<string>"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
    |(?P<number>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)|(?P<mark>[^ \t\r\n]))""",
    re.VERBOSE,
)


def profile_json_paths(lines: DataFrame) -> DataFrame:
    """Count values by path and type across all lines that are JSON objects.

    Paths start with ``$`` and append ``.key`` for object members and ``[]`` for array elements. Lines are
    parsed and traversed in the JVM. Only lines that look like objects but fail to parse there, for example
    due to deep nesting or a very long number, fall back to a Python UDF.
    """
    parsed = lines.select(
        "line_text",
        "arrival_ms",
        explode(array(try_parse_json_object("line_text"))).alias("tree"),
    )
    jvm_paths = parsed.where("tree IS NOT NULL").selectExpr(
        "arrival_ms", f"{_TRAVERSAL_EXPR} AS found"
    )
    unparsed = parsed.where(
        isnull("tree") & col("line_text").rlike(r"(?s)\A\s*\{.*\}\s*\z")
    )
    all_paths = jvm_paths.union(
        unparsed.select("arrival_ms", arrow_udf(_scan_lines, _PATHS_TYPE)("line_text"))
    )
    # After sorting, an entry that differs from the previous one is the line's first with that path and type.
    sorted_paths = all_paths.select(
        "arrival_ms", explode(array(sort_array("found"))).alias("found")
    )
    entries_expr = "inline(transform(found, (one, i) -> struct(one, NOT one <=> get(found, i - 1) AS is_first)))"
    return (
        sorted_paths.selectExpr("arrival_ms", entries_expr)
        .groupBy("one.path", "one.json_type")
        .agg(
            count("*").alias("occurrences"),
            count_if("is_first").alias("line_count"),
            F.min("arrival_ms").alias("first_arrival_ms"),
        )
    )


def _scan_lines(texts: pa.Array) -> pa.Array:
    paths_per_line = [_scan_paths(text) if text else [] for text in texts.to_pylist()]
    return pa.array(
        paths_per_line,
        pa.list_(pa.struct({"path": pa.string(), "json_type": pa.string()})),
    )


def _scan_paths(text: str) -> list[tuple[str, str]]:
    """Return the path and type of every value in a JSON object of any depth, or an empty list for invalid JSON."""
    paths = []
    stack = []
    path = "$"
    expected = {"value"}
    for token in _TOKEN_PATTERN.finditer(text):
        token_type = token.lastgroup
        lexeme = token[token.lastgroup]
        if token_type == "string" and "key" in expected:
            # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
            path = (
                f"{stack[-1][0]}.{json.loads(lexeme).encode(errors='replace').decode()}"
            )
            expected = {":"}
            continue
        if (lexeme if token_type == "mark" else "value") not in expected:
            return []
        if token_type != "mark":
            paths.append((path, token_type))
        if token_type in ("object", "array"):
            stack.append((path, "}" if token_type == "object" else "]"))
        elif lexeme in ("}", "]"):
            stack.pop()

        if not stack:
            expected = set()
        elif lexeme == ":":
            expected = {"value"}
        elif lexeme in ("{", "[", ","):
            parent_path, closer = stack[-1]
            path = f"{parent_path}[]"
            expected = {
                "key" if closer == "}" else "value",
                *([] if lexeme == "," else [closer]),
            }
        else:
            expected = {",", stack[-1][1]}
    return [] if stack else paths
