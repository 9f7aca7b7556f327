"""Read many small CSV files, each with its own header.

Spark's CSV reader maps columns by position across all files in a read, and one read per file does
not scale to millions of files. Instead, each file's text is loaded as a single row and parsed with
built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    col,
    concat,
    explode,
    get,
    lit,
    size,
    substring_index,
    when,
)

from starloom.functions import csv_text
from starloom.functions.file_names import matches_feed
from starloom.functions.times import to_utc
from starloom.model import Columns, Feed
from starloom.operators.skew import estimated_bytes
from starloom.sources import filesystem

UPLOAD_COLUMNS: Columns = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "csv_text": "string",
}

# By default, Spark assumes a 4 MB file open cost and so starts a task for every 32 files.
_FILES_PER_TASK = 2_000
_BYTES_PER_TASK = 32 << 20


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's UTF-8 files, one per row. Zero-byte files have a null ``modified_at``."""
    files_df = spark.read.format("binaryFile").load(filesystem.literal(folder))
    paths_df, num_files = filesystem.input_files(files_df)
    parallelism = min(spark.sparkContext.defaultParallelism, num_files)
    num_tasks = max(
        parallelism,
        num_files // _FILES_PER_TASK,
        estimated_bytes(files_df) // _BYTES_PER_TASK,
        1,
    )
    uploads_df = files_df.coalesce(num_tasks).select(
        substring_index("path", "/", -1).alias("file_name"),
        to_utc(col("modificationTime")).alias("modified_at"),
        col("content").cast("string").alias("csv_text"),
    )
    # Spark lists zero-byte files but produces no rows for them.
    file_names_df = paths_df.select(substring_index("path", "/", -1).alias("file_name"))
    empty_files_df = file_names_df.join(
        uploads_df.select("file_name"), "file_name", "left_anti"
    )
    all_files_df = uploads_df.unionByName(
        empty_files_df.withColumn("csv_text", lit("")), allowMissingColumns=True
    )
    # Repartition to avoid skew: files are read in size order, so one task would get all large ones.
    return all_files_df.repartition(num_tasks, "file_name")


def with_header(uploads_df: DataFrame) -> DataFrame:
    """Add a ``header`` column with each upload's lowercased column names."""
    # Using a generator (explode) parses the header once. A plain expression would be re-evaluated
    # for every reference in a pushed-down filter.
    header = csv_text.header_names(col("csv_text"))
    return uploads_df.withColumn("header", explode(array(header)))


def validate_feed_uploads(
    uploads_df: DataFrame, feed: Feed, *, keeps_extras: bool = False
) -> DataFrame:
    """Run ``validate_headers`` on the uploads whose file names match the feed."""
    feed_uploads_df = uploads_df.where(matches_feed(col("file_name"), feed))
    return validate_headers(feed_uploads_df, feed, keeps_extras=keeps_extras)


def validate_headers(
    uploads_df: DataFrame, feed: Feed, *, keeps_extras: bool = False
) -> DataFrame:
    """Add each upload's ``header`` and, if it is invalid for the feed, a rejection ``reason``.

    Duplicate names among extra columns only matter with ``keeps_extras``, since those columns are
    otherwise dropped.
    """
    header = col("header")
    required = required_column_names(feed)
    missing = array_except(required, header)
    duplicates = duplicate_column_names(header)
    if not keeps_extras:
        duplicates = array_intersect(duplicates, required)
    reason = (
        when(size(header) == 0, "no header")
        .when(size(missing) > 0, concat(lit("missing: "), array_join(missing, ",")))
        .when(
            size(duplicates) > 0, concat(lit("repeated: "), array_join(duplicates, ","))
        )
    )
    return with_header(uploads_df).withColumn("reason", reason)


def required_column_names(feed: Feed) -> Column:
    """Return the column names a header must contain, in the feed's column order."""
    return lit([name.lower() for name in feed.columns])


def duplicate_column_names(header: Column) -> Column:
    """Return the column names that appear more than once in a header."""
    duplicates = F.filter(
        header, lambda name, index: array_position(header, name) <= index
    )
    return array_remove(array_distinct(duplicates), "")


def parse_lines(files_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse the output of ``validate_feed_uploads`` into one row per data line.

    Each row has its ``file_name`` and the requested columns as strings. A value is null if the
    file lacks that column or the line has too few fields.
    """
    positions = array(
        *(array_position("header", name.lower()) - 1 for name in column_names)
    )
    fields = [
        csv_text.unquote(get("_fields", col("_positions")[index])).alias(name)
        for index, name in enumerate(column_names)
    ]
    return (
        files_df.withColumn("_positions", positions.cast("array<int>"))
        .withColumn("_line", explode(csv_text.lines_after_header(col("csv_text"))))
        .where(csv_text.has_content(col("_line")))
        .withColumn("_fields", csv_text.split_fields(col("_line")))
        .select("file_name", *fields)
    )
