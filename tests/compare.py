"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from stayflow.sources import schemas

RUN_TIME_COLUMNS = ("_ingested_at", "_computed_at")

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(source: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables and ``results`` as views."""
    connection = duckdb.connect()
    for table in schemas.TABLES:
        path = Path(source) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    for name, df in results.items():
        connection.register(name, df.toArrow())
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    df: DataFrame, sql: str, source: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    df = df.drop(*RUN_TIME_COLUMNS)
    with connect_duckdb(source) as connection:
        expected = connection.sql(sql)
        duckdb_types = (str(dtype).lower() for dtype in expected.types)
        spark_types = [_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types]
        assert df.dtypes == list(zip(expected.columns, spark_types, strict=True))
        assert_same_rows(collect_rows(df), expected.fetchall(), ordered)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config values within a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10)
    return a == b


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )
