"""Helpers for comparing Spark results with reference SQL queries and expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with one view per table. Queries fail rather than spill to disk."""
    connection = duckdb.connect(config={"temp_directory": "", "memory_limit": "6GB"})
    connection.execute("SET timezone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC."""
    return [
        {name: _normalize_value(v) for name, v in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ``repr``, using floats only to break ties, so that matching rows line up."""
    return sorted(
        rows, key=lambda r: (repr([v for v in r if type(v) is not float]), repr(r))
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(record.values()) for record in collect_records(selected_df))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = collect_rows(df)
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def assert_matches_sql(df: DataFrame, data_dir: Path | str, query: str) -> None:
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(query)
        sql_columns = [column[0] for column in result.description]
        assert sorted(sql_columns) == sorted(df.columns)
        column_indices = [sql_columns.index(name) for name in df.columns]
        assert_rows_equal(
            df, (tuple(row[i] for i in column_indices) for row in result.fetchall())
        )
