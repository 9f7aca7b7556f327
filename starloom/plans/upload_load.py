"""Jobs that load many small CSV files. Invalid files are quarantined without failing the job."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    concat,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    sort_array,
)

from starloom.functions.times import month_number
from starloom.model import Feed
from starloom.operators.conform import conform
from starloom.session import run_concurrently, write_counting
from starloom.sources.filesystem import scratch
from starloom.sources.lake import Lake
from starloom.sources.uploads import (
    validate_feed_uploads,
    parse_lines,
    required_column_names,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class UploadLoad:
    """Result of an upload job: the silver table and the rejected files, each with a ``reason``."""

    rows: DataFrame
    refused: DataFrame


def ingest_uploads(lake: Lake, feed: Feed, uploads_df: DataFrame) -> UploadLoad:
    """Overwrite the feed's upload table with typed rows from files with all required columns."""
    files = validate_feed_uploads(uploads_df, feed)
    parsed_df = parse_lines(files.where(isnull("reason")), list(feed.columns))
    table = lake.table("silver", f"{feed.name}_uploads")
    stored_df, rejected_df = run_concurrently(
        lake.spark,
        partial(table.replace, conform(parsed_df, feed)),
        partial(_quarantine_rejected_files, lake, feed, files),
    )
    return UploadLoad(stored_df, rejected_df)


def append_evolving_uploads(
    lake: Lake, feed: Feed, uploads_df: DataFrame
) -> UploadLoad:
    """Append new files with schema evolution, one load per calendar month, oldest first.

    Columns that the feed does not declare are added as strings when they first appear.
    Earlier loads are not rewritten and return null for those columns.
    """
    table = lake.table("silver", f"{feed.name}_evolving")
    files = validate_feed_uploads(uploads_df, feed, keeps_extras=True)
    accepted_df = files.where(isnull("reason"))
    accepted_df = accepted_df.withColumn("month", month_number(col("modified_at")))
    if table.exists():
        accepted_df = accepted_df.join(
            table.read().select("file_name").distinct(), "file_name", "anti"
        )
    with scratch(lake.spark) as store:
        staged_df, rejected_df, _ = run_concurrently(
            lake.spark,
            partial(store, accepted_df, partition_by="month"),
            partial(_quarantine_rejected_files, lake, feed, files),
            replace(
                table, columns={"file_name": "string", **feed.columns}
            ).create_if_absent,
        )
        for month, new_columns in _new_columns_by_month(staged_df, feed):
            evolved_feed = replace(
                feed, columns={**feed.columns, **dict.fromkeys(new_columns, "string")}
            )
            parsed_df = parse_lines(
                staged_df.where(col("month") == month), list(evolved_feed.columns)
            )
            table.append(conform(parsed_df, evolved_feed, keep=["file_name"]))
    return UploadLoad(table.read(), rejected_df)


def _new_columns_by_month(
    files: DataFrame, feed: Feed
) -> Sequence[tuple[int, list[str]]]:
    """Return (month, undeclared column names) pairs in chronological order."""
    # The file_name metadata column (the upload's name) overrides a CSV column of the same name.
    ignored = concat(required_column_names(feed), lit(["", "file_name"]))
    names_df = files.select(
        "month", explode_outer(array_except("header", ignored)).alias("name")
    )
    return sorted(
        names_df.groupBy("month").agg(sort_array(collect_set("name"))).collect()
    )


def _quarantine_rejected_files(lake: Lake, feed: Feed, files: DataFrame) -> DataFrame:
    rejected_df = files.where(isnotnull("reason")).drop("header")
    table = lake.table("quarantine", f"{feed.name}_uploads", dict(rejected_df.dtypes))
    log.info(
        "Refused %d %s uploads",
        write_counting(table.replace, rejected_df)["rows"],
        feed.name,
    )
    return table.read()
