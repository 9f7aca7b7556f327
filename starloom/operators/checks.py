"""Integrity checks. Each returns a DataFrame, so results can be stored, counted or joined."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.columns import sum_counts
from starloom.model import Dimension, Fact, HistoryDimension
from starloom.operators.as_of import version_end
from starloom.operators.conform import count_copies, drop_null_keys, union_all
from starloom.operators.fact_merge import with_business_keys
from starloom.operators.joins import lookup_all
from starloom.operators.star import Star
from starloom.operators.timeline import Timeline


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``, including empty tables."""
    return union_all(
        df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def find_current_row_violations(
    dimension: DataFrame, spec: HistoryDimension
) -> DataFrame:
    """Find business keys without exactly one current row, with their ``current_records`` count."""
    counts = dimension.groupBy(*spec.keys).agg(
        count_if("is_current").alias("current_records")
    )
    return counts.where(col("current_records") != 1)


def key_counts(dimension: DataFrame, spec: Dimension) -> DataFrame:
    """Count the rows per surrogate key as ``cnt``."""
    return count_copies(dimension.select(spec.surrogate_key), "cnt")


def repeated_keys(dimension: DataFrame, spec: Dimension) -> DataFrame:
    """Find surrogate keys that appear in more than one row, with their row count as ``cnt``."""
    return key_counts(dimension, spec).where(col("cnt") > 1)


def find_key_collisions(dimension: DataFrame, spec: Dimension) -> DataFrame:
    """Find the same keys as ``repeated_keys``, adding a ``distinct_rows`` count.

    ``distinct_rows`` is 1 for exact duplicate rows and greater than 1 for a true key collision.
    """
    return (
        count_copies(dimension, "_copies")
        .groupBy(spec.surrogate_key)
        .agg(F.sum("_copies").alias("cnt"), F.count("*").alias("distinct_rows"))
        .where(col("cnt") > 1)
    )


def find_invalid_histories(dimension: DataFrame, spec: HistoryDimension) -> DataFrame:
    """Find keys with an invalid version history, with a count for each type of violation.

    A version is empty if it ends at or before its start, and wrongly flagged if ``is_current``
    disagrees with whether it is open-ended. A non-empty version overlaps if it starts before the
    latest end of the preceding versions, and leaves a gap if it starts after that end.
    """
    start = col("effective_from")
    end = version_end()
    versions = drop_null_keys(dimension, spec.keys)
    timeline = Timeline.of(versions, spec.keys, ["effective_from"])
    by_start = timeline.gather(versions).groupBy(*spec.keys, "effective_from")
    stats_by_start = by_start.agg(
        F.count("*").alias("versions"),
        count_if(col("is_current") != isnull("effective_to")).alias("wrong_flags"),
        count_if(start < end).alias("lasting"),
        F.max(when(start < end, end)).alias("reach"),
    )
    non_empty_count = col("lasting")
    covered_until = col("covered_until")
    # When non-empty versions share a start time, all but the first always count as overlaps.
    overlap_count = non_empty_count - when(start < covered_until, 0).otherwise(1)
    return (
        timeline.before(stats_by_start, F.max, covered_until=col("reach"))
        .groupBy(*spec.keys)
        .agg(
            sum_counts("versions").alias("versions"),
            sum_counts(col("versions") - non_empty_count).alias("empty_versions"),
            sum_counts("wrong_flags").alias("wrong_flags"),
            sum_counts(overlap_count, where=non_empty_count > 0).alias("overlap_count"),
            count_if((non_empty_count > 0) & (start > covered_until)).alias(
                "gap_count"
            ),
        )
        .where(
            greatest("empty_versions", "wrong_flags", "overlap_count", "gap_count") > 0
        )
    )


def referential_integrity(star: Star) -> DataFrame:
    """Return a one-row summary comparing the fact table with its join to all dimensions.

    ``fact_rows`` can equal ``join_rows`` when orphaned facts and join fan-out cancel out, so
    ``orphans`` (and ``no_<role>`` per dimension) and ``fanned_out`` are counted separately.
    ``passed`` requires both to be 0.
    """
    facts = star.facts.select(*(spec.surrogate_key for spec in star.dimensions))
    lookup_tables, match_counts = [], {}
    for spec, dimension in star.dimensions.items():
        count_col = f"_{spec.role}_matches"
        rows_per_key = key_counts(dimension, spec).withColumnRenamed("cnt", count_col)
        lookup_tables.append((rows_per_key, [spec.surrogate_key]))
        match_counts[spec.role] = coalesce(count_col, lit(0))
    fan_out = math.prod(match_counts.values())
    summary = lookup_all(facts, lookup_tables, "left").agg(
        F.count("*").alias("fact_rows"),
        sum_counts(fan_out).alias("join_rows"),
        *(
            count_if(count == 0).alias(f"no_{role}")
            for role, count in match_counts.items()
        ),
        count_if(fan_out == 0).alias("orphans"),
        count_if(fan_out > 1).alias("fanned_out"),
    )
    return summary.withColumn("passed", col("orphans") + col("fanned_out") == 0)


def find_duplicate_grains(star: Star, spec: Fact) -> DataFrame:
    """Find grains stored more than once, including under different Type 2 versions.

    ``versions`` counts their distinct surrogate key combinations, and ``distinct_values`` their
    distinct value combinations.
    """
    return (
        with_business_keys(star.facts, star.dimensions, "inner")
        .groupBy(*spec.grain)
        .agg(
            F.count("*").alias("fact_rows"),
            count_distinct(*spec.surrogate_keys).alias("versions"),
            count_distinct(struct(*spec.values)).alias("distinct_values"),
            F.min("load_ts").alias("first_load"),
            F.max("load_ts").alias("last_load"),
        )
        .where(col("fact_rows") > 1)
    )
