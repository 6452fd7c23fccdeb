"""Helpers for comparing query results against DuckDB, ignoring row order."""

import json
import math
from collections.abc import Collection
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from salelens.plans.equivalent_sql import load_statement


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


@cache
def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in `data_dir`."""
    return run_statement(load_statement(name), data_dir)


def run_statement(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL string in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    as_json: Collection[str] = (),
):
    """Assert that columns and rows match, comparing floats with a tolerance and `as_json` columns as parsed JSON."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual, as_json), _sorted_rows(expected, as_json)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _approx_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def _sorted_rows(table: pa.Table, as_json: Collection[str]) -> list[dict]:
    rows = [
        {name: _normalize_value(value, name in as_json) for name, value in row.items()}
        for row in table.to_pylist()
    ]
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]

    def sort_key(row: dict) -> tuple:
        exact_values = [
            value for name, value in row.items() if name not in float_columns
        ]
        return repr(exact_values), [
            float(f"{row[name] or 0:.6g}") for name in float_columns
        ]

    return sorted(rows, key=sort_key)


def _normalize_value(value, is_json: bool):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if is_json and value is not None:
        try:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        except ValueError:
            return value
    return value


def _approx_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected
