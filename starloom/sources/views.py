"""Expose a table's active folders to SQL-only readers, by view name or by path."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from starloom.functions.columns import quoted, text_literal
from starloom.model import Columns
from starloom.sources import filesystem

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def build_view_query(
    spark: SparkSession, columns: Columns, sources: Mapping[str, str]
) -> str:
    """Build SQL that unions the Parquet paths in ``sources``, each filtered by its predicate."""

    def build_select(source_columns: Sequence[str], clauses: str) -> str:
        projections = (
            f"CAST({quoted(name) if name in source_columns else 'NULL'} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in columns.items()
        )
        return f"SELECT {', '.join(projections)} {clauses}"

    selects = []
    for path, predicate in sources.items():
        pattern = filesystem.literal(filesystem.qualify_path(spark, path))
        source = f"FROM parquet.{quoted(pattern)} WHERE {predicate}"
        selects.append(build_select(spark.read.parquet(pattern).columns, source))
    return " UNION ALL ".join(selects) or build_select([], "WHERE false")


def save_query(
    spark: SparkSession, folder: str, table_version: str, query: str
) -> None:
    """Atomically write a JSON record with ``version`` and ``query`` to ``folder``.

    Versions sort by ``table_version`` and then by time, so a slow writer cannot mask a newer one.
    """
    version = f"{table_version}.{time.time_ns()}"
    file_name = f"{version}-{uuid.uuid4().hex[:8]}.json"
    record = {"version": version, "query": query}
    # Stage the file with an underscore prefix, which readers ignore.
    filesystem.write_bytes(spark, f"{folder}/_{file_name}", json.dumps(record).encode())
    filesystem.move(spark, f"{folder}/_{file_name}", f"{folder}/{file_name}")


def create_or_replace_view(spark: SparkSession, view_name: str, query: str) -> None:
    """Create or replace a view for ``query`` in Spark's catalog."""
    *database, name = map(quoted, view_name.split("."))
    if database:
        # A catalog without a metastore starts empty in each application.
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {'.'.join(database)}")
    spark.sql(f"CREATE OR REPLACE VIEW {'.'.join([*database, name])} AS {query}")


def partition_predicate(folders: Sequence[str]) -> str:
    """Build a SQL predicate for partition folders that share a layout, e.g. ``year=2020/part=3``."""
    partition_specs = [
        [segment.split("=") for segment in folder.split("/")] for folder in folders
    ]
    columns_sql = ", ".join(
        f"CAST({quoted(name)} AS STRING)" for name, _ in partition_specs[0]
    )
    values = (
        "/".join(unquote(v) for _, v in spec if v != _NULL_PARTITION)
        for spec in partition_specs
    )
    return f"concat_ws('/', {columns_sql}) IN ({', '.join(map(text_literal, values))})"
