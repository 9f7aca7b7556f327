"""List and read CSV deliveries in the raw folder.

A delivery is either a single file or a folder, named the same way, of part files that each have a
header. Parallel writers use folders for large batches. A delivery's landing time is that of its
last part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    substr,
    substring,
    substring_index,
    translate,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from starloom.functions import csv_text
from starloom.functions.columns import to_ddl, quoted
from starloom.functions.times import to_utc
from starloom.model import Columns, Feed
from starloom.operators.conform import union_all
from starloom.operators.joins import lookup
from starloom.session import run_concurrently, create_local_df
from starloom.sources import filesystem

LISTING_COLUMNS: Columns = {"file_name": "string", "modified_at": "timestamp_ntz"}

# Files up to this size are read in full, in a single job, to extract their headers.
SMALL_FILE_BYTES = 8 << 20
_HEADER_BYTES = 1 << 16
_FILE_COLUMNS: Columns = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


class BadHeaderError(ValueError):
    """Raised when a file's header does not contain each feed column exactly once."""

    def __init__(self, message: str, file_names: Collection[str] = ()) -> None:
        super().__init__(message)
        self.file_names = frozenset(file_names)


@dataclass(frozen=True)
class PartFile:
    """Metadata for one part file of the delivery ``file_name``."""

    path: str
    file_name: str
    modified_at: datetime
    size: int
    header: Sequence[str]


@dataclass(frozen=True, eq=False)
class FileArrivalStream:
    """A stream with the ``path`` of each file that lands in ``folder``.

    Jobs process each micro-batch in chunks of whole deliveries, about ``bytes_per_step`` at a time.
    """

    files: DataFrame
    folder: str
    bytes_per_step: int


def list_deliveries(
    spark: SparkSession, folder: str, feed: Feed | None = None
) -> DataFrame:
    """List each delivery's ``file_name`` and ``modified_at`` (UTC), optionally for one feed.

    No files are opened. Zero-byte files are skipped because they have no header yet.
    """
    return (
        _read_matching_files(spark, folder, feed)
        .groupBy(_delivery_name(spark, folder, col("path")).alias("file_name"))
        .agg(to_utc(F.max("modificationTime")).alias("modified_at"))
    )


def read_delivery(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read one delivery with ``read_deliveries`` and select only the feed's columns."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return read_deliveries(spark, folder, feed, [name]).select(
        *map(quoted, feed.columns)
    )


def read_deliveries(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    file_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read raw rows as ``Feed.raw_columns`` from all the feed's deliveries, or only ``file_names``.

    Columns are matched by name, ignoring case and order, and extra columns are dropped. Empty fields
    become null, short rows are padded with nulls and long rows are truncated.
    """
    if file_names is None:
        parts = _describe_files(_read_matching_files(spark, folder, feed), folder)
    else:
        parts = describe_parts(
            spark, folder, [f"{folder}/{name}" for name in file_names]
        )
    empty_deliveries = set(file_names or ()) - {part.file_name for part in parts}
    if errors := dict.fromkeys(empty_deliveries, "has no header") | find_header_errors(
        parts, feed
    ):
        raise BadHeaderError(f"{folder}/{min(errors)} {errors[min(errors)]}", errors)
    return read_parts(spark, folder, feed, parts)


def describe_parts(
    spark: SparkSession, folder: str, paths: Sequence[str]
) -> list[PartFile]:
    """Return the metadata and header of each file at or under ``paths``."""
    return (
        _describe_files(
            _read_binary_files(spark, list(map(filesystem.literal, paths))), folder
        )
        if paths
        else []
    )


def find_header_errors(parts: Sequence[PartFile], feed: Feed) -> dict[str, str]:
    """Validate part headers against the feed and return an error message per invalid delivery."""
    errors = {}
    for part in parts:
        header_cols = [name.lower() for name in part.header]
        if invalid_cols := [
            name for name in feed.columns if header_cols.count(name.lower()) != 1
        ]:
            errors[part.file_name] = (
                f"lacks or repeats the column {', '.join(invalid_cols)}"
            )
    return errors


def landing_times(parts: Sequence[PartFile]) -> dict[str, datetime]:
    """Return the modification time of each delivery's latest part."""
    return {
        part.file_name: part.modified_at
        for part in sorted(parts, key=lambda p: p.modified_at)
    }


def read_parts(
    spark: SparkSession, folder: str, feed: Feed, parts: Sequence[PartFile]
) -> DataFrame:
    """Read parts that have passed ``find_header_errors``, using one scan per distinct header."""
    paths_by_header = defaultdict(list)
    for part in parts:
        paths_by_header[tuple(part.header)].append(filesystem.literal(part.path))
    scans = [
        _scan(spark, folder, feed, header, paths)
        for header, paths in paths_by_header.items()
    ]
    raw_df = union_all(scans) if scans else create_local_df(spark, feed.raw_columns)

    landed_at = landing_times(parts)
    staggered_deliveries = {
        part.file_name for part in parts if part.modified_at < landed_at[part.file_name]
    }
    if not staggered_deliveries:
        return raw_df
    landing_rows = [
        {"file_name": name, "modified_at": landed_at[name]}
        for name in staggered_deliveries
    ]
    joined_df = lookup(
        raw_df,
        create_local_df(spark, LISTING_COLUMNS, landing_rows),
        ["file_name"],
        "left",
    )
    joined_df = joined_df.withColumn("landed_at", coalesce("modified_at", "landed_at"))
    return joined_df.drop("modified_at")


def stream_deliveries(
    spark: SparkSession, folder: str, feed: Feed, bytes_per_step: int = 16 << 30
) -> FileArrivalStream:
    """Stream the paths of the feed's files as they land, without opening the files."""
    reader = (
        _stream_reader(spark, folder).format("binaryFile").schema(to_ddl(_FILE_COLUMNS))
    )
    return FileArrivalStream(
        reader.load(_pattern(folder, feed)).select("path"), folder, bytes_per_step
    )


def stream_archive(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Stream raw rows from Parquet files with the ``Feed.raw_columns`` schema."""
    reader = _stream_reader(spark, folder).schema(to_ddl(feed.raw_columns))
    return reader.parquet(filesystem.literal(folder), recursiveFileLookup=True)


def _stream_reader(spark: SparkSession, folder: str) -> DataStreamReader:
    filesystem.make_folder(spark, folder)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.option("maxFileAge", "36500d")


def _read_binary_files(spark: SparkSession, patterns: list[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(patterns)
    )


def _read_matching_files(
    spark: SparkSession, folder: str, feed: Feed | None
) -> DataFrame:
    try:
        return _read_binary_files(
            spark, [_pattern(folder, feed) if feed else filesystem.literal(folder)]
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_local_df(spark, _FILE_COLUMNS)


def _describe_files(files: DataFrame, folder: str) -> list[PartFile]:
    """Collect the metadata and header of each file.

    For a delivery's large or compressed parts, the header is read from just one and reused.
    """
    spark = files.sparkSession
    metadata_cols = [
        "path",
        _delivery_name(spark, folder, col("path")),
        to_utc(col("modificationTime")),
        "length",
    ]
    content_prefix = translate(
        substring("content", 1, _HEADER_BYTES).cast("string"), "\r", "\n"
    )
    header = when(col("path").endswith(".csv"), csv_text.header_fields(content_prefix))
    small_files_df = files.where(col("length") <= SMALL_FILE_BYTES).select(
        *metadata_cols, header
    )
    large_files_df = files.where(col("length") > SMALL_FILE_BYTES).select(
        *metadata_cols, lit(None)
    )
    parts = [PartFile(*row) for row in small_files_df.union(large_files_df).collect()]
    sample_paths = {part.file_name: part.path for part in parts if part.header is None}
    sampled_headers = run_concurrently(
        spark, *(partial(_read_header, spark, path) for path in sample_paths.values())
    )
    headers = dict(zip(sample_paths, sampled_headers))
    return [
        replace(p, header=headers[p.file_name]) if p.header is None else p
        for p in parts
    ]


def _read_header(spark: SparkSession, path: str) -> Sequence[str]:
    line = col("value")
    lines_df = spark.read.text(filesystem.literal(path)).where(
        csv_text.has_content(line)
    )
    first_row = lines_df.select(csv_text.header_fields(line)).first()
    return first_row[0] if first_row else []


def _scan(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    header: Sequence[str],
    paths: list[str],
) -> DataFrame:
    feed_cols = {name.lower() for name in feed.columns}
    source_cols = [
        name if name.lower() in feed_cols else f"_unused{i}"
        for i, name in enumerate(header)
    ]
    source_col_lookup = {name.lower(): name for name in source_cols}
    # Without enforceSchema=False, a part with a different column order would be silently misread.
    reader = spark.read.options(header=True, enforceSchema=False)
    # The path is percent-encoded. Escape plus signs so url_decode does not turn them into spaces.
    path = url_decode(F.replace("_metadata.file_path", lit("+"), lit("%2B")))
    return reader.csv(paths, to_ddl(dict.fromkeys(source_cols, "string"))).select(
        _delivery_name(spark, folder, path).alias("file_name"),
        to_utc(col("_metadata.file_modification_time")).alias("landed_at"),
        *(
            col(quoted(source_col_lookup[name.lower()])).alias(name)
            for name in feed.columns
        ),
    )


def _pattern(folder: str, feed: Feed) -> str:
    return filesystem.literal(f"{folder}/{feed.name}_") + "*.csv"


def _delivery_name(spark: SparkSession, folder: str, path: Column) -> Column:
    """Extract the first segment of a file's path relative to ``folder``."""
    relative_path = substr(path, lit(len(filesystem.qualify_path(spark, folder)) + 2))
    return substring_index(relative_path, "/", 1)
