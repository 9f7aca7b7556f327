"""File-level quality checks: duplicate files and uploads that do not match their feed's schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    count,
    lit,
    nullif,
    octet_length,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.functions.csv_text import has_content, lines_after_header, split_fields
from starloom.functions.file_names import feed_name
from starloom.model import Feed, Store
from starloom.operators.conform import union_all
from starloom.operators.joins import lookup
from starloom.sources.uploads import (
    duplicate_column_names,
    required_column_names,
    with_header,
)

# Number of independent 64-bit hashes in a file's fingerprint.
_FINGERPRINT_HASHES = 3


def fingerprint_files(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file with an order-independent ``fingerprint`` of its rows.

    Row hashes are summed, so duplicate rows affect the result and each task can pre-aggregate
    its part of a file to one row.
    """
    # The hash skips nulls, so include each field's length to encode their positions.
    lengths = [coalesce(octet_length(name), lit(-1)) for name in feed.columns]
    hash_inputs = [*lengths, *feed.columns]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in range(_FINGERPRINT_HASHES)
    ]
    return raw_df.groupBy(lit(feed.name).alias("feed"), "file_name").agg(
        F.min("landed_at").alias("landed_at"),
        count("*").alias("row_count"),
        array(*hash_sums).alias("fingerprint"),
    )


def find_redeliveries(raw_by_feed: Mapping[Feed, DataFrame], store: Store) -> DataFrame:
    """Return all files, with ``copy_of`` linking duplicates to the earliest match in their feed.

    ``store`` materializes the fingerprints so that the raw data is read only once.
    """
    files_df = store(
        union_all(fingerprint_files(df, feed) for feed, df in raw_by_feed.items())
    )
    join_keys = ["feed", "row_count", "fingerprint"]
    earliest_file = F.min(struct("landed_at", "file_name"))["file_name"]
    originals_df = files_df.groupBy(*join_keys).agg(earliest_file.alias("original"))
    copy_of = nullif("original", "file_name").alias("copy_of")
    return lookup(files_df, originals_df, join_keys).select(
        "feed", "file_name", "landed_at", "row_count", copy_of
    )


def check_uploads(uploads_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Validate each upload's header against its feed's schema and check field counts per line.

    ``status`` is the first match among ``unknown_feed``, ``empty``, ``bad_header`` (a required
    column is missing or duplicated), ``no_rows`` and ``ok``.
    """
    feed = col("feed")
    header = col("header")
    widths = col("widths")
    required = coalesce(
        *(when(feed == spec.name, required_column_names(spec)) for spec in feeds),
        array(),
    )
    missing = array_except(required, header)
    extra = F.filter(header, lambda name: ~array_contains(required, name))
    status = (
        when(feed.isNull(), "unknown_feed")
        .when(size(header) == 0, "empty")
        .when(size(missing) > 0, "bad_header")
        .when(arrays_overlap(duplicate_column_names(header), required), "bad_header")
        .when(size(widths) == 0, "no_rows")
        .otherwise("ok")
    )
    data_lines = F.filter(lines_after_header(col("csv_text")), has_content)
    field_counts = transform(data_lines, lambda line: size(split_fields(line)))
    widths_by_metric = {
        "data_lines": widths,
        "short_lines": F.filter(widths, lambda width: width < size(header)),
        "long_lines": F.filter(widths, lambda width: width > size(header)),
    }
    return (
        with_header(uploads_df)
        .withColumns(
            {"feed": feed_name(col("file_name"), feeds), "widths": field_counts}
        )
        .select(
            "file_name",
            "feed",
            status.alias("status"),
            array_join(missing, ",").alias("missing_columns"),
            array_join(extra, ",").alias("extra_columns"),
            *(
                size(lines).cast("bigint").alias(name)
                for name, lines in widths_by_metric.items()
            ),
        )
    )
