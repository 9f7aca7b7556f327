"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def xxh64(parts: Sequence[str | None]) -> int | None:
    """Return the signed XXH64 of the strings, seeded with 42 and then with each previous digest."""
    if None in parts:
        return None
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part.encode(), seed=digest)
    return digest - 2**64 if digest >= 2**63 else digest


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_glob)).create_view(table_path.stem)

    def hash_batch(batch: pa.ChunkedArray) -> pa.Array:
        return pa.array(map(xxh64, batch.to_pylist()), pa.int64())

    connection.create_function(
        "xxh64",
        hash_batch,
        ["VARCHAR[]"],
        "BIGINT",
        type="arrow",
        null_handling="special",
    )
    return connection


def assert_matches_sql(actual_df: DataFrame, query: str, folder: str) -> None:
    """Assert that the schema and rows match the query's, including duplicates, in any row order."""
    with connect(folder) as connection:
        expected = connection.sql(query)
        expected_types = [
            _SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order.

    Doubles are compared with a tolerance because floating-point sums depend on summation order.
    """
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]
