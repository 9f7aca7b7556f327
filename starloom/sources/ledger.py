"""Find pending files using the processed-file ledger.

Raw files are never moved. A file counts as processed once its name is in the ledger, so the raw
folder remains a complete source from which the warehouse can be rebuilt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, struct

from starloom.functions.file_names import feed_name, written_at
from starloom.model import Columns, Feed
from starloom.operators.conform import deduplicate_by_key
from starloom.operators.timeline import Timeline

# A ledger migrated from another system only needs the first two columns.
LEDGER_COLUMNS: Columns = {
    "file_name": "string",
    "processed_at": "timestamp_ntz",
    "modified_at": "timestamp_ntz",
    "raw_rows": "bigint",
    "rejected_rows": "bigint",
    "added_rows": "bigint",
    "closed_rows": "bigint",
    "current_rows": "bigint",
}

LOAD_ORDER = ("modified_at", "file_name")


def filter_unprocessed(listing_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the listed files whose exact name is not in the ledger."""
    return listing_df.join(ledger_df.select("file_name"), "file_name", "left_anti")


def progress(ledger_df: DataFrame) -> Row:
    """Return the latest processing time (``last_stamp``) and file by ``LOAD_ORDER`` (``newest``).

    Migrated entries without a ``modified_at`` are ignored. Both fields are null if no entries remain.
    """
    native_entries_df = ledger_df.where(isnotnull("modified_at"))
    latest_file = F.max(struct(*LOAD_ORDER)).alias("newest")
    return native_entries_df.agg(
        F.max("processed_at").alias("last_stamp"), latest_file
    ).first()


def with_feed(listing_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add a ``feed`` name column and drop files that match none of ``feeds``."""
    files_df = listing_df.withColumn("feed", feed_name(col("file_name"), feeds))
    return files_df.where(col("feed").isNotNull())


def latest_file_per_feed(listing_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return each feed's latest file in load order, with the feed's file count as ``files``."""
    files_df = with_feed(listing_df, feeds).select("feed", "file_name", "modified_at")
    return deduplicate_by_key(files_df, ["feed"], LOAD_ORDER, files=count("*"))


def is_latest_pending(
    listing_df: DataFrame, ledger_df: DataFrame, feed: Feed
) -> Column:
    """Build a predicate matching the raw rows of the feed's latest pending file, if any."""
    latest_file = latest_file_per_feed(
        filter_unprocessed(listing_df, ledger_df), [feed]
    ).first()
    # Comparing to a literal enables predicate pushdown, so the scan skips the other files' data.
    return (
        lit(False) if latest_file is None else col("file_name") == latest_file.file_name
    )


def build_load_queue(
    listing_df: DataFrame, ledger_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Return the pending files with their ``queue_position`` within each feed.

    A file is flagged ``is_late`` if a file ahead of it in the queue was written after it.
    """
    pending_df = with_feed(filter_unprocessed(listing_df, ledger_df), feeds)
    timeline = Timeline.of(pending_df, ["feed"], LOAD_ORDER)
    pending_df = pending_df.withColumn("written_at", written_at(col("file_name")))
    pending_df = timeline.before(pending_df, F.sum, _files_ahead=lit(1))
    pending_df = timeline.before(pending_df, F.max, _latest_ahead=col("written_at"))
    return timeline.next(pending_df, _next_file=col("file_name")).select(
        "file_name",
        "feed",
        "modified_at",
        "written_at",
        (coalesce("_files_ahead", lit(0)) + 1).cast("int").alias("queue_position"),
        isnull("_next_file").alias("is_newest"),
        coalesce(col("_latest_ahead") > col("written_at"), lit(False)).alias("is_late"),
    )
