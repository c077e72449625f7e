"""Helpers for querying a directory of tables with DuckDB and comparing result sets."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from touchline.schemas import TABLES


def sql_rows(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if name in query and path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        rows = connection.execute(query).fetchall()
        columns = [column for column, *_ in connection.description]
    return [dict(zip(columns, row, strict=True)) for row in rows]


def rows_of(frame: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return [row.asDict(recursive=True) for row in frame.collect()]


def by(rows: Iterable[dict] | DataFrame, key: str) -> dict:
    """Index rows by the ``key`` column, asserting that its values are unique."""
    rows = rows_of(rows) if isinstance(rows, DataFrame) else list(rows)
    indexed = {row[key]: row for row in rows}
    assert len(indexed) == len(rows), f"{key} is not unique"
    return indexed


def select_columns(row: dict | None, *columns: str) -> dict:
    """Project a row onto the given columns, returning all nulls if the row is missing."""
    return {column: row[column] if row else None for column in columns}


def _order(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{round(value, 5) + 0.0}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that two result sets match, ignoring row order but not column order."""
    actual = rows_of(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=True
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[column], expected_row[column], tolerance)
            for column in expected_row
        ), f"{actual_row} instead of {expected_row}"
