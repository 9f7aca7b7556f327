"""Jobs that load entire feeds from raw text into typed silver tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from starloom.functions.columns import all_not_null
from starloom.model import Columns, Feed, HistoryDimension
from starloom.operators.conform import (
    conform,
    count_copies,
    deduplicate_by_key,
    drop_null_keys,
)
from starloom.plans.audit import IntegrityError
from starloom.quality.fields import has_problem, find_invalid_lines
from starloom.session import run_concurrently, write_counting
from starloom.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class SilverLoad:
    """Result of a silver load: the table contents and the number of rejected raw rows."""

    rows: DataFrame
    rejected_rows: int


def store_member_batches(
    lake: Lake, spec: HistoryDimension, raw_df: DataFrame
) -> SilverLoad:
    """Write one typed row per file and business key. Reprocessing a file overwrites only its rows.

    ``source_rows`` counts the key's rows in the file, and ``conflicting`` is true if their
    attributes differ.
    """
    typed_df = conform(raw_df, spec.feed, keep=["file_name"])
    attributes = struct(*spec.attributes)
    members_df = deduplicate_by_key(
        drop_null_keys(typed_df, spec.keys),
        ["file_name", *spec.keys],
        spec.precedence,
        source_rows=count("*"),
        conflicting=F.min(attributes) != F.max(attributes),
    )
    extra_columns = {"source_rows": "bigint", "conflicting": "boolean"}
    stored_df, rejected_rows = run_concurrently(
        lake.spark,
        partial(_overwrite_file_rows, lake, spec.feed, members_df, extra_columns),
        typed_df.where(~all_not_null(spec.keys)).count,
    )
    log.info("Rejected %d %s rows without a key", rejected_rows, spec.feed.name)
    return SilverLoad(stored_df, rejected_rows)


def store_record_batches(lake: Lake, feed: Feed, raw_df: DataFrame) -> SilverLoad:
    """Write each file's distinct typed rows, with their occurrence count in ``copies``.

    No rows are rejected. Reprocessing a file overwrites only its rows.
    """
    records_df = count_copies(conform(raw_df, feed, keep=["file_name"]))
    return SilverLoad(
        _overwrite_file_rows(lake, feed, records_df, {"copies": "bigint"}),
        rejected_rows=0,
    )


def validate_feed(lake: Lake, feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Quarantine raw rows with a missing key or an unparseable number; cast and write the rest.

    Returns the quarantined rows with their original values and a ``problems`` column.
    """
    invalid_df = find_invalid_lines(raw_df, feed)
    quarantine = lake.table("quarantine", f"{feed.name}_lines", dict(invalid_df.dtypes))
    silver_table = lake.table("silver", f"{feed.name}_screened")
    invalid_metrics, valid_metrics, raw_count = run_concurrently(
        lake.spark,
        partial(write_counting, quarantine.replace, invalid_df),
        partial(
            write_counting,
            silver_table.replace,
            conform(raw_df.where(~has_problem(feed)), feed),
        ),
        raw_df.count,
    )
    summary = f"{feed.name}: {invalid_metrics['rows']} quarantined and {valid_metrics['rows']} passed of {raw_count}"
    if invalid_metrics["rows"] + valid_metrics["rows"] != raw_count:
        raise IntegrityError(summary)
    log.info(summary)
    return quarantine.read()


def _overwrite_file_rows(
    lake: Lake, feed: Feed, rows: DataFrame, extra: Columns
) -> DataFrame:
    columns = {"file_name": "string", **feed.columns, **extra}
    table = lake.table(
        "silver", f"{feed.name}_batches", columns, partition_by="file_name"
    )
    table.replace_partitions(rows)
    return table.read()
