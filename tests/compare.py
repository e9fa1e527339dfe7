"""Helpers for comparing a job's output with a reference query in DuckDB SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ], (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _normalize_type(dtype: pa.DataType):
    if pa.types.is_list(dtype):
        return [_normalize_type(dtype.value_type)]
    if pa.types.is_struct(dtype):
        return {field.name: _normalize_type(field.type) for field in dtype}
    return str(dtype)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*table.to_pydict().values())
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _close(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-12)
    return value == expected
