"""Run streaming queries that write each micro-batch to each table exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from itertools import groupby

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.model import Columns, Feed
from starloom.session import create_local_df
from starloom.sources import deliveries
from starloom.sources.deliveries import FileArrivalStream, PartFile
from starloom.sources.lake import Lake

log = logging.getLogger(__name__)

Source = DataFrame | FileArrivalStream
"""A stream of a feed's raw lines, or of the CSV files that hold them."""

_REJECTED_FILE_COLUMNS: Columns = {"file_name": "string", "reason": "string"}


def start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, label)`` for each micro-batch of ``stream_df``.

    On restart, Spark replays the unfinished batch with the same label, so table writes that use
    the label are neither lost nor duplicated. ``every`` is the trigger interval (such as
    ``"1 minute"``); if omitted, the stream processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint never reuses a label.
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch_df, f"{query_id}-{batch_id}")

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", lake.path("control", "streams", name))
        .trigger(**trigger)
        .start()
    )


def start_feed_stream(
    lake: Lake,
    name: str,
    feed: Feed,
    source: Source,
    handler: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``start_stream``, calling ``handler`` on each chunk from ``read_micro_batch``."""

    def process_chunks(batch_df: DataFrame, label: str) -> None:
        for index, chunk_df in enumerate(
            read_micro_batch(lake, name, feed, source, batch_df, label)
        ):
            handler(chunk_df, f"{label}.{index}" if index else label)

    return start_stream(
        lake, name, get_streaming_df(source), process_chunks, every=every
    )


def get_streaming_df(source: Source) -> DataFrame:
    return source.files if isinstance(source, FileArrivalStream) else source


def read_micro_batch(
    lake: Lake, name: str, feed: Feed, source: Source, batch_df: DataFrame, label: str
) -> Iterator[DataFrame]:
    """Yield a micro-batch's raw rows. Files are read oldest first, in chunks of whole deliveries.

    Each file is parsed using its own header. A delivery with an invalid header is skipped and
    recorded, with the reason, in the quarantine table ``<name>_refused_files``.
    """
    if not isinstance(source, FileArrivalStream):
        yield batch_df
        return
    paths = [row.path for row in batch_df.select("path").collect()]
    parts = deliveries.describe_parts(lake.spark, source.folder, paths)
    if header_errors := deliveries.find_header_errors(parts, feed):
        rejections = [
            dict(zip(_REJECTED_FILE_COLUMNS, error)) for error in header_errors.items()
        ]
        rejected_df = create_local_df(lake.spark, _REJECTED_FILE_COLUMNS, rejections)
        lake.quarantine(f"{name}_refused_files").append(
            rejected_df, f"{label}-{feed.name}"
        )
    for chunk in _chunk_parts(
        [p for p in parts if p.file_name not in header_errors], source.bytes_per_step
    ):
        yield deliveries.read_parts(lake.spark, source.folder, feed, chunk)


def _chunk_parts(
    parts: Sequence[PartFile], target_bytes: int
) -> Iterator[list[PartFile]]:
    """Yield chunks of about ``target_bytes``, keeping parts with the same landing time together."""
    landing_times = deliveries.landing_times(parts)

    def get_landing_time(part: PartFile) -> datetime:
        return landing_times[part.file_name]

    chunk, chunk_bytes = [], 0
    for _, group in groupby(sorted(parts, key=get_landing_time), get_landing_time):
        for part in group:
            chunk.append(part)
            chunk_bytes += part.size
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, then raise the first failure, if any."""
    failures = []
    try:
        for query in queries:
            try:
                query.awaitTermination()
            except StreamingQueryException as exc:
                log.error("Stream %s has failed; any others go on", query.id)
                failures.append(exc)
    finally:
        for query in queries:
            query.stop()
    if failures:
        raise failures[0]
