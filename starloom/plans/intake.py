"""Shared file ingestion steps: select pending files, read them, and record them as processed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from enum import Enum
from functools import partial
from itertools import accumulate, count, takewhile

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, lit, map_from_arrays, when

from starloom.functions.columns import all_not_null, sum_counts
from starloom.functions.file_names import matches_feed
from starloom.functions.times import moment, utc_now
from starloom.model import Feed, Store
from starloom.operators.conform import conform
from starloom.plans.audit import Audit
from starloom.session import run_concurrently, create_local_df
from starloom.sources.deliveries import BadHeaderError, read_deliveries
from starloom.sources.lake import Lake
from starloom.sources.ledger import (
    LEDGER_COLUMNS,
    LOAD_ORDER,
    progress,
    filter_unprocessed,
)

log = logging.getLogger(__name__)

_ONE_SECOND = timedelta(seconds=1)


class NothingToLoadError(FileNotFoundError):
    """Raised when a feed has no pending files."""


class StaleDeliveryError(NothingToLoadError):
    """Raised when all of a feed's pending files are older than one already loaded."""


class FactMode(Enum):
    """Write mode for a fact table: full rebuild, insert only, or upsert."""

    REBUILD = "rebuild"
    APPEND = "append"
    UPSERT = "upsert"


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how a load selects and timestamps its files.

    By default, a load takes the newest pending file, timestamps it with ``run_time`` (the current
    time, if None) and fails if no file is pending. With ``backlog`` it takes all pending files,
    oldest first in batches of ``files_per_load``, and timestamps the nth with ``run_time`` plus n
    seconds. A feed's timestamps strictly increase, so a restarted backlog continues the sequence.

    In a Type 2 dimension or a rebuilt fact table, a file older than one already loaded would
    reintroduce stale data, so it stays pending unless ``allow_stale`` is set. Other loads accept
    such files. With ``strict``, failed checks abort a load before its files are recorded.
    """

    run_time: datetime | None = None
    backlog: bool = False
    files_per_load: int = 64
    allow_stale: bool = False
    strict: bool = False
    fact_mode: FactMode = FactMode.REBUILD

    def __post_init__(self) -> None:
        if self.files_per_load < 1:
            raise ValueError("files_per_load must be at least 1")


@dataclass(frozen=True)
class LedgerEntry:
    """One file's row in the ledger. The counts are populated as the load progresses.

    ``is_late`` is true if a newer file from the same feed was loaded first.
    """

    file_name: str
    processed_at: datetime
    modified_at: datetime
    raw_rows: int | None = None
    rejected_rows: int | None = None
    added_rows: int | None = None
    closed_rows: int | None = None
    current_rows: int | None = None
    is_late: bool = False


@dataclass(frozen=True)
class LoadReport:
    """Summary of a run for one feed. ``audit`` is None if nothing was loaded."""

    feed: str
    files: Sequence[LedgerEntry] = field(default_factory=list)
    audit: Audit | None = None
    stale_files: int = 0


def run_loads(
    lake: Lake,
    feed: Feed,
    options: LoadOptions,
    load_batch: Callable[[list[LedgerEntry]], LoadReport],
    resumed: LoadReport | None = None,
) -> LoadReport:
    """Pass the feed's pending files to ``load_batch``, which must ``record`` them.

    The file listing and ledger are read once per run. Late files are batched separately. A bad
    header fails the run at that file: earlier files are loaded and the rest stay pending.
    """
    options = replace(options, run_time=options.run_time or utc_now())
    files, stale_count = _select_files(lake, feed, options)
    report = replace(resumed or LoadReport(feed.name), stale_files=stale_count)
    for is_late in (True, False):
        file_group = [file for file in files if file.is_late == is_late]
        for start in range(0, len(file_group), options.files_per_load):
            batch_report = _load_until_bad_header(
                load_batch, file_group[start : start + options.files_per_load]
            )
            report = replace(
                report,
                files=[*report.files, *batch_report.files],
                audit=batch_report.audit,
            )
    stale_message = f"Refused {stale_count} {feed.name} files that are older than the last one loaded"
    if not (report.files or options.backlog):
        if stale_count:
            raise StaleDeliveryError(stale_message)
        raise NothingToLoadError(
            f"No {feed.name}_*.csv is waiting in {lake.raw_folder}"
        )
    if stale_count:
        log.warning(stale_message)
    return report


def read_typed_files(lake: Lake, feed: Feed, files: Sequence[LedgerEntry]) -> DataFrame:
    """Read each file into typed rows using its own header, with its timestamp as ``landed_at``."""
    file_names = [file.file_name for file in files]
    landed_at = moment(files[-1].processed_at)
    if len(files) > 1:
        timestamps = lit([str(file.processed_at) for file in files]).cast(
            "array<timestamp_ntz>"
        )
        landed_at = map_from_arrays(lit(file_names), timestamps)[col("file_name")]
    lines = read_deliveries(lake.spark, lake.raw_folder, feed, file_names)
    return conform(lines.withColumn("landed_at", landed_at), feed, keep=["landed_at"])


def store_snapshot(
    lake: Lake, feed: Feed, files: Sequence[LedgerEntry], rows: DataFrame, store: Store
) -> DataFrame:
    """Overwrite the silver snapshot with the last file's rows; return all ``rows``, materialized."""
    snapshot = lake.snapshot(feed)
    last_timestamp = moment(files[-1].processed_at)
    if len(files) == 1:
        return snapshot.replace(rows).withColumn("landed_at", last_timestamp)
    materialized = store(rows)
    snapshot.replace(materialized.where(col("landed_at") == last_timestamp))
    return materialized


def sum_per_file(
    files: Sequence[LedgerEntry], timestamp: Column, count: Column
) -> Column:
    """Build an array of per-file sums of ``count``, matching rows to files by ``timestamp``."""
    return array(
        *(
            sum_counts(count, where=timestamp == moment(file.processed_at))
            for file in files
        )
    )


def line_metrics(files: Sequence[LedgerEntry], feed: Feed) -> dict[str, Column]:
    """Build aggregates that count each file's total lines and lines with a null key.

    Apply them to ``read_typed_files`` output with an added ``source_rows`` column, which holds the
    number of input lines that each row represents.
    """
    landed_at = col("landed_at")
    source_rows = col("source_rows")
    return {
        "raw_rows": sum_per_file(files, landed_at, source_rows),
        "rejected_rows": sum_per_file(
            files, landed_at, when(~all_not_null(feed.keys), source_rows)
        ),
    }


def with_counts(
    files: Sequence[LedgerEntry], **counts: Sequence[int]
) -> list[LedgerEntry]:
    """Return the entries with count fields populated from lists holding one value per file."""
    return [
        replace(file, **{name: values[index] for name, values in counts.items()})
        for index, file in enumerate(files)
    ]


def with_running_row_count(
    files: Sequence[LedgerEntry], final_count: int
) -> list[LedgerEntry]:
    """Set ``current_rows`` to the running total after each file, derived from ``final_count``."""
    deltas = [file.added_rows - (file.closed_rows or 0) for file in files]
    _, *running_counts = accumulate(deltas, initial=final_count - sum(deltas))
    return with_counts(files, current_rows=running_counts)


def entries_to_df(lake: Lake, files: Sequence[LedgerEntry]) -> DataFrame:
    """Convert a load's entries to a single-partition DataFrame so they are written as one file."""
    return create_local_df(
        lake.spark, LEDGER_COLUMNS, [asdict(file) for file in files]
    ).coalesce(1)


def record(
    lake: Lake, report: LoadReport, options: LoadOptions, label: str | None = None
) -> LoadReport:
    """Record the loaded files in the ledger. This is always the last step of a load."""
    if options.strict:
        report.audit.require_passed()
    lake.ledger().append(entries_to_df(lake, report.files), label)
    for file in report.files:
        log.info("%s", file)
    return report


def _load_until_bad_header(
    load_batch: Callable[[list[LedgerEntry]], LoadReport], files: list[LedgerEntry]
) -> LoadReport:
    """Load ``files``; on a bad header, retry with only the preceding files and re-raise.

    The retry is safe because headers are read before anything is written.
    """
    try:
        return load_batch(files)
    except BadHeaderError as error:
        bad_file_names = error.file_names
        if preceding_files := list(
            takewhile(lambda file: file.file_name not in bad_file_names, files)
        ):
            load_batch(preceding_files)
        raise


def _select_files(
    lake: Lake, feed: Feed, options: LoadOptions
) -> tuple[list[LedgerEntry], int]:
    """Return this run's timestamped files, oldest first, and the number skipped as stale."""
    ledger = (
        lake.ledger().read(missing_ok=True).where(matches_feed(col("file_name"), feed))
    )
    (last_timestamp, high_watermark), pending_files = run_concurrently(
        lake.spark,
        partial(progress, ledger),
        filter_unprocessed(lake.listing(feed), ledger).select(*LOAD_ORDER).collect,
    )

    def is_late(file: Row) -> bool:
        return high_watermark is not None and file < high_watermark

    first_timestamp = (
        options.run_time + _ONE_SECOND if options.backlog else options.run_time
    )
    if last_timestamp is not None:
        first_timestamp = max(
            first_timestamp, last_timestamp.replace(microsecond=0) + _ONE_SECOND
        )
    eligible_files = sorted(
        file for file in pending_files if options.allow_stale or not is_late(file)
    )
    timestamps = (first_timestamp + index * _ONE_SECOND for index in count())
    files = [
        LedgerEntry(file.file_name, timestamp, file.modified_at, is_late=is_late(file))
        for file, timestamp in zip(
            eligible_files if options.backlog else eligible_files[-1:], timestamps
        )
    ]
    return files, len(pending_files) - len(eligible_files)
