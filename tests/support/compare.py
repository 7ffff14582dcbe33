"""Compare Spark results with DuckDB results or plain Python rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fleetlens.sql_definitions import build_definition_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_definition(
    data_dir, name: str, query: str = "SELECT * FROM defined"
) -> list[tuple]:
    """Run a query against the named SQL definition, which is exposed as the CTE ``defined``."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(
            f"WITH defined AS ({build_definition_sql(name)}) {query}"
        ).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def assert_matches_definition(result_df: DataFrame, name: str, data_dir) -> None:
    assert_matches_sql(result_df, build_definition_sql(name), data_dir)


def assert_matches_sql(result_df: DataFrame, query: str, data_dir) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(query)
        columns = [(column[0], str(column[1])) for column in cursor.description]
        assert result_df.dtypes == [
            (column, _SPARK_TYPES.get(dtype, dtype.lower()))
            for column, dtype in columns
        ]
        assert_same_rows(result_df, cursor.fetchall())
