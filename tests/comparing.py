"""Helpers for comparing Spark results with expected rows or DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from importlib import import_module
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from martwright.catalog import QUERIES
from martwright.sinks.table import Table
from martwright.sources.schemas import RAW_TABLES

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "FLOAT[]": "array<float>",
}


def expected_sql(query_name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    package = QUERIES[query_name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.expected_sql"), query_name.upper(), None)


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in RAW_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their exact values first, so that floating-point error cannot reorder them."""

    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        rounded_floats = [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]
        return exact_values, [value is None for value in row], rounded_floats

    return sorted(rows, key=sort_key)


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order and within float tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_rows(df, expected.fetchall())


@contextmanager
def out_of_reach(table: Table, partitions: Collection[int]) -> Iterator[None]:
    """Temporarily corrupt the data files in the given partitions so that reading them fails.

    On exit, restore the files and assert that they are still part of the table.
    """
    files = table.read(partitions).inputFiles()
    original_contents = {
        path: path.read_bytes()
        for path in (Path(urlparse(file).path) for file in files)
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert files and set(files) <= set(table.read().inputFiles())


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and (
            got == wanted or np.allclose(got, wanted, atol=1e-7)
        )
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
