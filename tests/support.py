"""Helpers for comparing results."""

import io
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession

Rows = list[dict[str, Any]]


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override settings on the shared Spark session."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_rows(df: DataFrame) -> Rows:
    """Collect a small DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict[Any, dict[str, Any]]:
    """Collect a small DataFrame into a dictionary of rows by key, asserting that the key is unique."""
    rows = collect_rows(df)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{keys} is not a key"
    return by_key


def run_duckdb_query(folder: str | os.PathLike, sql: str) -> Rows:
    """Run a DuckDB query against the Parquet tables in a folder and return its rows."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that columns match in order and rows match in any order, comparing floats within ``tolerance``."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        diffs = {
            col: (row[col], expected_row[col])
            for col in row
            if not _values_match(row[col], expected_row[col], tolerance)
        }
        assert not diffs, f"{diffs} in {row}"


def _sort_key(row: dict[str, Any]) -> tuple[str, list[float]]:
    values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row.values()
    ]
    return repr([value for value in values if not isinstance(value, float)]), [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, dict):
        return list(actual) == list(expected) and _values_match(
            list(actual.values()), list(expected.values()), tolerance
        )
    if isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    return actual == expected
