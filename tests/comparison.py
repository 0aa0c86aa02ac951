"""Helpers for order-independent result comparison and query plan inspection."""

import contextlib
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tracklag.queries.statements import load_statement


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_float_reprs, [round(cell, 6) for cell in row if isinstance(cell, float)]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), (
        actual[len(expected) :] + expected[len(actual) :]
    )[:3]


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def get_sql_rows(name: str, folder: str) -> list[tuple]:
    """Run the named library SQL statement in DuckDB and return its rows."""
    return to_tuples(run_sql(load_statement(name), folder))


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    expected = run_sql(sql, folder)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def plan_of(frame: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        frame.explain(mode)
    return stdout.getvalue()
