"""Helpers for order-independent row comparison and reference SQL queries in DuckDB."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from munipanel.session import session_settings
from munipanel.sources.schemas import EMPLOYMENT_SOURCES, FEATURE_SOURCES

SOURCE_NAMES = sorted({*FEATURE_SOURCES, *EMPLOYMENT_SOURCES})

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source in ``data_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_NAMES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan without truncating scan metadata."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that rows match in any order, counting duplicates and allowing float summation error."""
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for left_row, right_row in zip(left, right, strict=False):
        assert len(left_row) == len(right_row) and all(
            map(is_same, left_row, right_row)
        ), f"{left_row} != {right_row}"
    assert len(left) == len(
        right
    ), f"{left[len(right) :][:3]} != {right[len(left) :][:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a SQL query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [DUCKDB_TO_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(df, expected.fetchall())


def check_in_parallel(check: Callable[[str], None], data_dirs: Sequence[str]) -> None:
    """Run a check on several data directories concurrently, as tiny tables leave most cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = {data_dir: pool.submit(check, data_dir) for data_dir in data_dirs}
    for data_dir, future in futures.items():
        if error := future.exception():
            error.add_note(f"on the tables in {data_dir}")
            raise error


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return sorted((tuple(map(_to_utc, row)) for row in rows), key=_sort_key)


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _sort_key(row: tuple) -> tuple:
    numbers = [value for value in row if isinstance(value, float | int)]
    non_numeric = [repr(value) for value in row if not isinstance(value, float | int)]
    return non_numeric, [f"{value + 0.0:.7e}" for value in numbers]


def is_same(got, wanted) -> bool:
    """Return whether two values are equal, allowing for float error due to summation order."""
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
