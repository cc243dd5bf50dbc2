"""Test helpers for comparing results and reading input tables without Spark."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from creaseline.sources.tables import SCHEMAS, table_path


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(record.values()) for record in records(selected_df)), key=_sort_key
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_input_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_duckdb_sql(data_dir: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run `sql` in DuckDB against the input tables, replacing any named in `overrides`."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if name in overrides:
                conn.from_arrow(overrides[name]).create_view(name)
            else:
                conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    result = actual.toArrow()
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_records(result.to_pylist(), expected.to_pylist())


def assert_same_records(
    actual: Iterable[dict], expected: Iterable[dict], tolerance=1e-9
) -> None:
    def sort_records(rows: Iterable[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _sort_key(row[name] for name in sorted(row))
        )

    actual = sort_records(actual)
    expected = sort_records(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row.keys() == expected_row.keys()
        mismatches = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatches, f"{mismatches} differ:\n{actual_row}\n{expected_row}"


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-11)
    return actual == expected


def _sort_key(values: Iterable) -> tuple:
    """Build a sort key that compares non-float values first, so rounding cannot change their order."""
    values = list(values)
    exact_keys = [
        (0, 0) if v is None or isinstance(v, float) else (1, v) for v in values
    ]
    return exact_keys, [v for v in values if isinstance(v, float)]
