"""Helpers for comparing Spark and DuckDB results, ignoring row order and allowing floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from sensorlake.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load each input table found in ``data_dir``.

    Uses tables instead of views because Parquet statistics ignore NaN, so DuckDB would skip those rows.
    """
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(f"CREATE TABLE {name} AS SELECT * FROM '{path}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_rows(rows: list[tuple], float_indices: set[int]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            value for index, value in enumerate(row) if index not in float_indices
        ]
        floats = [row[index] for index in sorted(float_indices)]
        float_keys = [
            (
                (0, 0)
                if x is None
                else (2, 0) if math.isnan(x) else (1, round(x + 1e-8, 6))
            )
            for x in floats
        ]
        return (
            repr(exact_values),
            float_keys,
            [x for x in floats if x is not None and not math.isnan(x)],
        )

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates."""
    actual, expected = collect_rows(df), [tuple(row) for row in expected]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:20]}"
    if not ordered:
        float_indices = {
            index for index, (_, dtype) in enumerate(df.dtypes) if dtype == "double"
        }
        actual, expected = _sort_rows(actual, float_indices), _sort_rows(
            expected, float_indices
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """The result has the columns, types and rows of the SQL statement over the data folder."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(df, expected.fetchall())
