"""Point-in-time reads of a Type 2 dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    struct,
)

from starloom.functions.times import epoch_microseconds, moment, max_timestamp
from starloom.model import HistoryDimension, Store
from starloom.operators.conform import deduplicate_by_key, drop_null_keys, union_all
from starloom.operators.joins import lookup, narrow_to
from starloom.operators.skew import count_keys
from starloom.operators.timeline import Timeline


def valid_at(timestamp: Column) -> Column:
    """Return a predicate for versions valid at ``timestamp`` (start inclusive, end exclusive)."""
    return (col("effective_from") <= timestamp) & (timestamp < version_end())


def version_end() -> Column:
    """Return ``effective_to``, or the maximum timestamp for open-ended versions."""
    return coalesce("effective_to", max_timestamp())


def snapshots_at(
    dimension: DataFrame,
    spec: HistoryDimension,
    timestamps: Sequence[datetime],
    columns: Sequence[str],
) -> DataFrame:
    """Return a snapshot of the dimension at each of ``timestamps``, identified by ``as_of``.

    ``valid_rows`` is 1 unless versions overlap. Overlaps are resolved by taking the latest
    ``effective_from``, then the greatest values of ``columns``.
    """
    valid_versions = (
        drop_null_keys(dimension, spec.keys)
        .withColumn("as_of", explode(array(*map(moment, sorted(set(timestamps))))))
        .where(valid_at(col("as_of")))
        .select("as_of", *spec.keys, "effective_from", *columns)
    )
    return deduplicate_by_key(
        valid_versions, ["as_of", *spec.keys], valid_rows=count("*")
    )


def join_as_of(
    df: DataFrame,
    dimension: DataFrame,
    spec: HistoryDimension,
    timestamp: Column,
    columns: Sequence[str],
    store: Store,
) -> DataFrame:
    """Add ``effective_from`` and ``columns`` from the version valid at each row's ``timestamp``.

    Every input row appears once; the added columns are null where no version is valid. Overlaps
    are resolved as in ``snapshots_at``. ``store`` materializes intermediate results read twice.

    A range join would pair every row with all versions of its key. Instead, this picks the most
    recently started version. A fallback search runs only if that version has expired while an
    earlier one is still valid, which cannot happen in a well-formed history.
    """
    keys = spec.keys
    lookup_time = col("_time")
    version = col("_version")
    timestamped = df.withColumn("_time", timestamp)
    non_empty_versions = drop_null_keys(dimension, keys).where(
        col("effective_from") < version_end()
    )
    versions = non_empty_versions.select(
        *keys,
        struct("effective_from", *columns, version_end().alias("_end")).alias(
            "_version"
        ),
    )
    lookup_keys = store(count_keys(timestamped, [*keys, lookup_time]))
    candidates = store(
        _latest_started_versions(lookup_keys.select(*keys, lookup_time), versions, keys)
    )
    unresolved = candidates.where(version["_end"] <= lookup_time).drop("_version")
    matches = candidates.where(lookup_time < version["_end"])
    if not unresolved.isEmpty():
        matches = matches.unionByName(
            store(_latest_covering_versions(unresolved, versions, keys, store))
        )
    joined = lookup(
        timestamped, matches, [*keys, "_time"], "left", keys_from=lookup_keys
    )
    return joined.select(*df.columns, "_version.*").drop("_end")


def _latest_started_versions(
    lookup_keys: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the most recently started version for each key and ``_time`` in ``lookup_keys``.

    Lookup times with no valid version are dropped. Version starts and lookup times are combined
    into one timeline, which is scanned once in time order.
    """
    lookup_time = col("_time")
    version = col("_version")
    starts = versions.withColumn("_time", version["effective_from"])
    timeline = Timeline.of(
        starts.drop("_version").unionByName(lookup_keys), keys, ["_time"]
    )
    events = (
        timeline.gather(
            union_all([starts, lookup_keys.withColumn("_asked", lit(True))])
        )
        .groupBy(*keys, lookup_time)
        .agg(
            F.max("_asked").alias("_asked"),
            F.max(version).alias("_version"),
            F.max(version["_end"]).alias("_reach"),
        )
    )
    return (
        timeline.before(
            events, F.max, _version_before=version, _reach_before=col("_reach")
        )
        .where(col("_asked") & (lookup_time < greatest("_reach", "_reach_before")))
        .select(
            *keys, lookup_time, greatest(version, "_version_before").alias("_version")
        )
    )


def _latest_covering_versions(
    lookup_keys: DataFrame, versions: DataFrame, keys: Sequence[str], store: Store
) -> DataFrame:
    """Return the latest valid version for each key and ``_time`` in ``lookup_keys``.

    Time is split into buckets of 1, 2, 4, ... microseconds. A timestamp falls in one bucket of
    each size, and a version's interval is the union of its first and last full bucket of each size.
    Aggregating and joining per bucket avoids pairing a timestamp with every version of its key.
    """
    bucket_keys = [*keys, "_size", "_block"]
    version = col("_version")
    size_exponents = explode(sequence(lit(0), lit(62)))

    def bucket_index(micros_col: str, offset: int = 0) -> Column:
        return call_function("shiftright", col(micros_col) + offset, col("_size"))

    lookup_buckets = store(
        lookup_keys.withColumn("_tick", epoch_microseconds(col("_time")))
        .withColumn("_size", size_exponents)
        .select(*keys, "_time", "_size", bucket_index("_tick").alias("_block"))
    )
    bounds = {
        "_from": epoch_microseconds(version["effective_from"]),
        "_to": epoch_microseconds(version["_end"]),
    }
    first_bucket = bucket_index("_from", -1) + 1
    last_bucket = bucket_index("_to") - 1
    version_buckets = (
        lookup(versions, lookup_keys.select(*keys).distinct(), keys, "left_semi")
        .withColumns(bounds)
        .withColumn("_size", size_exponents)
        .where(first_bucket <= last_bucket)
        .withColumn("_block", explode(array(first_bucket, last_bucket)))
    )
    latest_version = F.max(version).alias("_version")
    latest_per_bucket = (
        narrow_to(version_buckets, lookup_buckets, bucket_keys)
        .groupBy(*bucket_keys)
        .agg(latest_version)
    )
    return (
        lookup(lookup_buckets, store(latest_per_bucket), bucket_keys)
        .groupBy(*keys, "_time")
        .agg(latest_version)
    )
