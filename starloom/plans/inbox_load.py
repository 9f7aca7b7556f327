"""Incrementally load many small CSV files into a star schema. Cost scales only with the new files.

    uploads/inbox/<feed>/                  landing zone for incoming files
    uploads/claimed/<run time>/<feed>/     files being processed by a run
    uploads/archive/<run time>/<feed>/     processed files, unchanged and never listed again

A run claims the whole inbox with one rename, and archives it with another once it is loaded and
recorded. Every step is idempotent, so the next run finishes any files that are still claimed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, size, when

from starloom.functions.columns import sum_counts
from starloom.functions.csv_text import has_content, lines_after_header
from starloom.functions.file_names import matches_feed
from starloom.functions.times import moment, utc_now
from starloom.model import Dimension, Fact, Feed, HistoryDimension
from starloom.operators.conform import conform
from starloom.operators.members import find_new_members
from starloom.plans.fact_updates import append_new_facts
from starloom.plans.history_load import merge_batch
from starloom.session import run_concurrently
from starloom.sources import filesystem
from starloom.sources.lake import Lake
from starloom.sources.uploads import validate_headers, parse_lines, read_uploads

log = logging.getLogger(__name__)

_RUN_NAME_FORMAT = "%Y%m%dT%H%M%S"


@dataclass(frozen=True)
class InboxReport:
    """A run's file and row counts for one feed, and the gold table's row count afterwards."""

    run_time: datetime
    feed: str
    waiting_files: int
    refused_files: int
    raw_rows: int
    gold_rows: int


def inbox_folder(lake: Lake) -> str:
    return lake.path("uploads", "inbox")


def load_inbox(
    lake: Lake, spec: Fact, run_time: datetime | None = None
) -> list[InboxReport]:
    """Load each feed's pending files as one batch at ``run_time``, dimensions first.

    Facts are append-only. A file without a valid header, or not named ``<feed>_*.csv``, is
    permanently rejected and recorded with the reason in the quarantine table ``<feed>_inbox``. All
    of a feed's files are recorded in ``control/<feed>_inbox``. Anything outside the feed folders is
    archived without being loaded.
    """
    spark = lake.spark
    claimed_path = lake.path("uploads", "claimed")
    interrupted_runs = sorted(_list_names(lake, claimed_path))
    reports = [
        report for run in interrupted_runs for report in _complete_run(lake, spec, run)
    ]
    run = (run_time or utc_now()).strftime(_RUN_NAME_FORMAT)
    if run in interrupted_runs:
        return reports
    if inbox_entries := _list_names(lake, inbox_folder(lake)):
        if unknown_entries := inbox_entries - {
            table.feed.name for table in spec.tables
        }:
            log.warning(
                "Not loading %d entries of the inbox, such as %s",
                len(unknown_entries),
                min(unknown_entries),
            )
        if filesystem.exists(spark, lake.path("uploads", "archive", run)):
            raise FileExistsError(f"There has been a run at {run} already")
        filesystem.move(spark, inbox_folder(lake), f"{claimed_path}/{run}")
    return reports + _complete_run(lake, spec, run)


def _list_names(lake: Lake, folder: str) -> set[str]:
    return {
        path.rpartition("/")[2] for path in filesystem.find(lake.spark, folder, "*")
    }


def _complete_run(lake: Lake, spec: Fact, run: str) -> list[InboxReport]:
    dimension_loads = [
        partial(_load_feed, lake, dimension, run) for dimension in spec.dimensions
    ]
    reports = [
        *run_concurrently(lake.spark, *dimension_loads),
        _load_feed(lake, spec, run),
    ]
    claimed_path = lake.path("uploads", "claimed", run)
    if filesystem.exists(lake.spark, claimed_path):
        filesystem.move(lake.spark, claimed_path, lake.path("uploads", "archive", run))
    return reports


def _load_feed(lake: Lake, spec: Dimension | Fact, run: str) -> InboxReport:
    feed = spec.feed
    table = lake.gold(spec)
    run_time = datetime.strptime(run, _RUN_NAME_FORMAT)
    folder = lake.path("uploads", "claimed", run, feed.name)
    metrics = (0, 0, 0)
    table.create_if_absent()
    if filesystem.exists(lake.spark, folder):
        with filesystem.scratch(lake.spark) as store:
            files = store(_validate_files(lake, feed, folder))
            lines = parse_lines(files.where(isnull("reason")), list(feed.columns))
            rows = conform(lines, feed, keep=())
            if isinstance(spec, Fact):
                append_new_facts(lake, spec, store(rows), run_time)
            elif isinstance(spec, HistoryDimension):
                merge_batch(lake, spec, rows, run_time, run)
            else:
                table.append(find_new_members(table.read(), rows, spec), run)
            entries = _record_files(
                lake, feed, files.withColumn("processed_at", moment(run_time)), run
            )
        metrics = entries.agg(
            count("*"), count("reason"), sum_counts("raw_rows")
        ).first()
    report = InboxReport(run_time, feed.name, *metrics, table.read().count())
    log.info("%s", report)
    return report


def _validate_files(lake: Lake, feed: Feed, folder: str) -> DataFrame:
    """Return the files in a feed's folder with a rejection ``reason``, which is null if valid."""
    uploads = read_uploads(lake.spark, folder)
    has_valid_name = matches_feed(col("file_name"), feed)
    validated = validate_headers(
        uploads.withColumn("csv_text", when(has_valid_name, col("csv_text"))), feed
    )
    return validated.withColumn(
        "reason", when(has_valid_name, col("reason")).otherwise("misnamed")
    )


def _record_files(lake: Lake, feed: Feed, files: DataFrame, run: str) -> DataFrame:
    """Quarantine rejected files, then write and return a control table entry for every file."""
    line_count = size(F.filter(lines_after_header(col("csv_text")), has_content))
    entries = files.withColumn("raw_rows", when(isnull("reason"), line_count))
    entries = entries.drop("csv_text", "header")
    lake.quarantine(f"{feed.name}_inbox").append(
        entries.where(isnotnull("reason")), run
    )
    return lake.table("control", f"{feed.name}_inbox").append(entries, run)
