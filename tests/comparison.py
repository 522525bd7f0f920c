"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from hiremart.runtime.session import run_concurrently

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "BIGINT[]": "array<bigint>",
    "TIMESTAMP": "timestamp_ntz",
    "STRUCT(skill_type VARCHAR, skill_name VARCHAR)[]": (
        "array<struct<skill_type:string,skill_name:string>>"
    ),
}


def query_cases(*cases: tuple[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test with each ``query`` and the reference SQL for its ``expected`` result."""
    names = [query.__name__ for query, _ in cases]
    return pytest.mark.parametrize(("query", "expected"), cases, ids=names)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_query_matches(
    spark: SparkSession, query: Callable, sql: str, data_dirs: Sequence[str]
) -> None:
    """Assert that a query matches its reference SQL, checking all datasets concurrently."""

    def check_dataset(data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    run_concurrently(
        spark, [partial(check_dataset, data_dir) for data_dir in data_dirs]
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_rows(result, expected.fetchall())


def assert_rows(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(_plain, records), key=_sort_key) for records in (rows, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _plain(value):
    if isinstance(value, dict):
        return _plain(list(value.values()))
    return tuple(map(_plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _same(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return actual == wanted
