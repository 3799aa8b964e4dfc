"""Helpers for comparing Spark results against reference SQL queries run in DuckDB."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.sources.raw import SCHEMAS


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with the raw tables in `source_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{parquet_glob}'")
        return pa.table(connection.sql(sql))


def fetch_sql_rows(source_dir: str, sql: str) -> list[tuple]:
    """Run `sql` and return the rows as tuples."""
    return _to_tuples(run_sql(source_dir, sql))


def assert_matches_sql(
    df: DataFrame, source_dir: str, sql: str, check_row_order: bool = False
) -> None:
    """Assert that schema and rows match, including duplicates; doubles to 9 significant digits."""
    expected = run_sql(source_dir, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _to_tuples(df.toArrow())
    expected_rows = _to_tuples(expected)
    assert len(actual_rows) == len(expected_rows)
    if not check_row_order:
        actual_rows.sort(key=_non_float_sort_key)
        expected_rows.sort(key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected
