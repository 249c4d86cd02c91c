"""Helpers for comparing results with expected rows, DuckDB queries and earlier file listings."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
}
_ACCOUNT_LOGINS_SQL = """
    SELECT *, CAST(created_dt AS DATE) AS day FROM log_login
    WHERE env_code IS NOT NULL AND game_id IS NOT NULL
      AND uid IS NOT NULL AND created_dt IS NOT NULL
"""


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_sql(query: str, data_dir: str) -> list[tuple]:
    """Run ``query`` in DuckDB and return its rows. The ``account_logins`` view is also available."""
    with connect(data_dir) as connection:
        connection.sql(_ACCOUNT_LOGINS_SQL).create_view("account_logins")
        return connection.sql(query).fetchall()


def list_data_files(folder: str) -> set[str]:
    """List the Parquet files under ``folder`` recursively. Every write produces new file names."""
    return {
        str(path.relative_to(folder)) for path in Path(folder).rglob("part-*.parquet")
    }


def get_rewritten_partitions(folder: str, previous_files: set[str]) -> set[str]:
    """Return the partition values in ``folder`` whose files differ from ``previous_files``."""
    return {
        name.split("/")[0].split("=")[1]
        for name in list_data_files(folder) ^ previous_files
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, preserving timestamps as stored."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding errors."""
    actual = _sort_rows(collect_rows(df))
    for actual_row, expected_row in zip(
        actual, _sort_rows([tuple(row) for row in expected])
    ):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as ``query`` run on ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
        assert_rows_equal(df, expected.fetchall())
