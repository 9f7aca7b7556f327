"""Streaming jobs that maintain dimensions. State is kept in tables, not in the state store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from starloom.model import Columns, Dimension, HistoryDimension
from starloom.operators import history
from starloom.operators.conform import conform, drop_null_keys
from starloom.operators.joins import lookup
from starloom.operators.members import find_new_members
from starloom.sources.filesystem import scratch
from starloom.sources.lake import Lake
from starloom.sources.tables import HistoryTable
from starloom.streaming.runner import Source, start_feed_stream

_PROGRESS_COLUMNS: Columns = {"landed_at": "timestamp_ntz"}


def stream_history(
    lake: Lake, spec: HistoryDimension, source: Source, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of raw rows into an SCD Type 2 dimension, effective at their ``landed_at``.

    The resulting history matches a batch load regardless of how many deliveries a micro-batch
    contains, provided they arrive complete and in order. A row for an existing member cannot be
    merged if it is older than an already applied delivery, or not newer than the current version.
    Such rows are quarantined in ``<dimension>_late`` for restatement.

    Each micro-batch reads only the buckets of current rows that contain its keys, and rewrites
    only those with changes.
    """
    table = lake.gold(spec)
    table.create_if_absent()
    progress_table = lake.table("control", f"{spec.name}_progress", _PROGRESS_COLUMNS)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        if progress_table.written_as(label) is not None:
            return
        incoming_df = drop_null_keys(conform(batch_df, spec.feed), spec.keys)
        watermark_df = progress_table.read(missing_ok=True)
        if table.written_as(label) is None:
            current_df = table.current_for(incoming_df)
            on_time_df = _quarantine_late_rows(
                lake, spec, incoming_df, current_df, watermark_df, label
            )
            _merge_changes(table, spec, on_time_df, current_df, label)
        else:
            table.refresh_views()
        timestamps_df = watermark_df.union(incoming_df.select("landed_at"))
        progress_table.replace(
            timestamps_df.agg(F.max("landed_at").alias("landed_at")), label
        )

    return start_feed_stream(lake, spec.name, spec.feed, source, merge_batch, every)


def stream_members(
    lake: Lake, spec: Dimension, source: Source, every: str | None = None
) -> StreamingQuery:
    """Append new members from a stream of raw rows to an insert-only dimension."""
    table = lake.gold(spec)
    table.create_if_absent()

    def append_new_members(batch_df: DataFrame, label: str) -> None:
        table.append(
            find_new_members(table.read(), conform(batch_df, spec.feed), spec), label
        )

    return start_feed_stream(
        lake, spec.name, spec.feed, source, append_new_members, every
    )


def _merge_changes(
    table: HistoryTable,
    spec: HistoryDimension,
    incoming_df: DataFrame,
    current_df: DataFrame,
    label: str,
) -> None:
    with scratch(table.spark) as materialize:
        versions_df = materialize(
            history.versions_from_changes(incoming_df, spec, col("landed_at"))
        )
        changes_df = materialize(
            history.drop_noop_versions(current_df, versions_df, spec)
        )
        if not changes_df.isEmpty():
            merge = partial(history.merge_versions, versions=changes_df, spec=spec)
            table.advance_for(changes_df, merge, label)


def _quarantine_late_rows(
    lake: Lake,
    spec: HistoryDimension,
    incoming_df: DataFrame,
    current_df: DataFrame,
    watermark_df: DataFrame,
    label: str,
) -> DataFrame:
    """Quarantine late-arriving rows that cannot be merged and return the remaining rows."""
    landed_at = col("landed_at")
    latest_start = F.max("effective_from")
    is_before_watermark = landed_at < watermark_df.scalar()
    if (
        incoming_df.where(
            is_before_watermark | (landed_at <= current_df.agg(latest_start).scalar())
        ).count()
        == 0
    ):
        return incoming_df
    version_starts_df = current_df.groupBy(*spec.keys).agg(
        latest_start.alias("current_since")
    )
    joined_df = lookup(incoming_df, version_starts_df, spec.keys, "left")
    current_since = col("current_since")
    is_late = coalesce(
        current_since.isNotNull()
        & (is_before_watermark | (landed_at <= current_since)),
        lit(False),
    )
    lake.quarantine(f"{spec.name}_late").append(joined_df.where(is_late), label)
    return joined_df.where(~is_late).drop("current_since")
