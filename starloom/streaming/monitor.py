"""Streaming job that monitors each feed's daily row count and null key rate."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.columns import all_not_null
from starloom.model import Columns, Feed
from starloom.operators.conform import conform, union_all
from starloom.sources.lake import Lake
from starloom.sources.tables import Table
from starloom.streaming.runner import (
    Source,
    read_micro_batch,
    start_stream,
    get_streaming_df,
)

_STREAM_NAME = "feed_figures"

METRIC_COLUMNS: Columns = {
    "feed": "string",
    "landed_on": "date",
    "row_count": "bigint",
    "null_key_rows": "bigint",
    "null_key_share": "double",
    "first_landed": "timestamp_ntz",
    "last_landed": "timestamp_ntz",
}


def metrics_table(lake: Lake) -> Table:
    return lake.table("marts", "daily_feed_figures", METRIC_COLUMNS)


def update_metrics(
    metrics_df: DataFrame, feed_batches: Iterable[tuple[Feed, DataFrame]]
) -> DataFrame:
    """Add new raw rows to the row counts and null key counts in ``metrics_df``, by feed and day."""
    landed_at = col("landed_at")
    delta_dfs = (
        conform(raw_df, feed).select(
            lit(feed.name).alias("feed"),
            landed_at.cast("date").alias("landed_on"),
            lit(1).alias("row_count"),
            (~all_not_null(feed.keys)).cast("int").alias("null_key_rows"),
            landed_at.alias("first_landed"),
            landed_at.alias("last_landed"),
        )
        for feed, raw_df in feed_batches
    )
    by_feed_and_day = union_all([metrics_df, *delta_dfs]).groupBy("feed", "landed_on")
    return by_feed_and_day.agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_key_rows").alias("null_key_rows"),
        (F.sum("null_key_rows") / F.sum("row_count")).alias("null_key_share"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )


def stream_feed_metrics(
    lake: Lake, sources: Mapping[Feed, Source], every: str | None = None
) -> StreamingQuery:
    """Keep ``metrics_table`` up to date from one source per feed.

    The table, with one row per feed and day, is the only state, so late data is never dropped.
    """
    table = metrics_table(lake)
    table.create_if_absent()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        dfs_by_feed = {
            feed: batch_df.where(col("_feed") == feed.name) for feed in sources
        }
        feed_batches = [
            (feed, chunk_df)
            for feed, source in sources.items()
            for chunk_df in read_micro_batch(
                lake, _STREAM_NAME, feed, source, dfs_by_feed[feed], label
            )
        ]
        table.replace(update_metrics(table.read(), feed_batches), label)

    tagged_dfs = [
        get_streaming_df(sources[feed]).withColumn("_feed", lit(feed.name))
        for feed in sources
    ]
    return start_stream(
        lake, _STREAM_NAME, union_all(tagged_dfs), process_batch, every=every
    )
