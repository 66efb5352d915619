"""Helpers for comparing a job's output with a DuckDB query over the same data directory."""

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "DOUBLE[]": "array<double>",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(query).df()


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match the query result, ignoring row order. Doubles use a 1e-9 tolerance."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        schema = list(zip(expected.columns, types))
        assert actual.dtypes == schema, f"{actual.dtypes} instead of {schema}"
        assert_same_rows(actual.collect(), expected.fetchall(), data_dir)


def assert_same_rows(actual, expected, label: str = "the result") -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{label} gives {len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or _close(
            got, wanted
        ), f"{label} gives {got!r:.600} instead of {wanted!r:.600}"


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first so that floating-point error cannot reorder rows that have a key."""
    exact_values = [
        (i, value)
        for i, value in enumerate(row)
        if not isinstance(value, (float, list, type(None)))
    ]
    return exact_values, [
        (i, round(value, 6)) for i, value in enumerate(row) if isinstance(value, float)
    ]


def _close(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
