"""Publish a stored star schema for analysts and BI tools."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from starloom.functions.columns import quoted, text_literal
from starloom.model import Fact
from starloom.sources import filesystem
from starloom.sources.lake import Lake


def export_wide_table(
    lake: Lake,
    spec: Fact,
    columns: Sequence[str],
    partition_by: str,
    view: str | None = None,
) -> DataFrame:
    """Overwrite the ``<fact>_wide`` mart with ``columns`` of the denormalized star and return it.

    The output is plain Parquet partitioned by ``partition_by``. If given, ``view`` names a Spark
    catalog view for downstream tools, which switches to each new export once it is complete.
    """
    wide_df = lake.star(spec).joined().select(*columns)
    table = lake.table("marts", f"{spec.name}_wide", dict(wide_df.dtypes), partition_by)
    stored_df = table.replace(wide_df)
    if view is not None:
        table.publish(view)
    return stored_df


def publish_gold_tables(lake: Lake, spec: Fact, database: str) -> None:
    """Publish each gold table as a Spark catalog view of the same name in ``database``.

    This only needs to run once. The lake tracks the views and refreshes them after each completed
    write, so SQL in any session sees exactly the live rows. With a metastore, the views outlive
    the cluster. Without one, other applications can read each view's SQL from
    ``gold/<table>.live``.
    """
    location = text_literal(
        filesystem.qualify_path(lake.spark, lake.path("catalog", database))
    )
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"
    )
    for table in spec.tables:
        lake.gold(table).publish(f"{database}.{table.name}")


def open_gold_tables(lake: Lake, spec: Fact) -> None:
    """Register the current snapshot of each gold table as a temporary view of the same name."""
    for table in spec.tables:
        lake.gold(table).read().createOrReplaceTempView(table.name)


def query_gold(
    lake: Lake, spec: Fact, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run Spark SQL against the gold tables, binding ``parameters`` to ``:name`` markers."""
    open_gold_tables(lake, spec)
    return lake.spark.sql(statement, args=dict(parameters or {}))
