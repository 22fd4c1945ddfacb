"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from feedforge.crosscheck import expand_sql

parametrize_archives = pytest.mark.parametrize(
    "archive", ["sample", "messy"], indirect=True
)


def connect(archive: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each archive table."""
    connection = duckdb.connect()
    for path in Path(archive).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(archive: str | Path, statement: str, **rule_overrides: str) -> list[tuple]:
    """Run a statement in DuckDB and return its rows. The statement may use the shared views and rules."""
    with connect(archive) as connection:
        return connection.sql(expand_sql(statement, **rule_overrides)).fetchall()


def _plain(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the local time zone."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(
            *(
                [_plain(value) for value in column.to_pylist()]
                for column in arrow_table.columns
            )
        )
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[Sequence]:
    return sorted(
        rows,
        key=lambda row: (
            [repr(value) for value in row if not isinstance(value, float)],
            repr(row),
        ),
    )


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, archive: str | Path, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    with connect(archive) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(collect_rows(actual), collect_rows(expected))
