"""Diagnose failed dimension lookups with per-file reconciliation and spelling suggestions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.functions.columns import all_not_null, sum_counts
from starloom.model import Dimension, DimensionRows, Fact
from starloom.operators.conform import count_copies, drop_null_keys
from starloom.operators.facts import loadable_rows
from starloom.operators.joins import lookup
from starloom.operators.members import normalized_keys


def reconcile_files(df: DataFrame, spec: Fact, dimensions: DimensionRows) -> DataFrame:
    """Reconcile each file's typed row counts by dimension lookup outcome.

    Each row is counted in the first matching category: ``null_key_rows``, ``no_<role>_rows`` for
    each dimension, then ``resolved_rows``. ``fact_rows`` is the number of rows that a rebuild from
    the file would write, including join fan-out from duplicate members. ``repeated_rows`` counts
    duplicates of another row in the file.
    """
    counts_df = count_copies(df.select("file_name", *spec.feed.columns))
    matches = []
    for dimension, dimension_df in dimensions.items():
        members_df = loadable_rows(dimension_df, dimension).select(*dimension.keys)
        count_col = f"_{dimension.role}_matches"
        counts_df = lookup(
            counts_df,
            count_copies(members_df, count_col),
            dimension.keys,
            "left",
            keys_from=df,
        )
        matches.append((dimension.role, col(count_col)))

    is_resolved = all_not_null(
        key for dimension in dimensions for key in dimension.keys
    )
    failure_counts = [sum_counts("copies", where=~is_resolved).alias("null_key_rows")]
    for role, match_count in matches:
        is_unmatched = is_resolved & match_count.isNull()
        failure_counts.append(
            sum_counts("copies", where=is_unmatched).alias(f"no_{role}_rows")
        )
        is_resolved = is_resolved & match_count.isNotNull()
    return counts_df.groupBy("file_name").agg(
        sum_counts("copies").alias("raw_rows"),
        *failure_counts,
        sum_counts("copies", where=is_resolved).alias("resolved_rows"),
        sum_counts(col("copies") * math.prod(count for _, count in matches)).alias(
            "fact_rows"
        ),
        sum_counts(col("copies") - 1).alias("repeated_rows"),
    )


def suggest_members(
    df: DataFrame, dimension_df: DataFrame, spec: Dimension
) -> DataFrame:
    """Suggest dimension members for the unmatched natural keys in ``df``.

    A member is a candidate if it differs only in case, surrounding whitespace or Unicode form.
    Returns one row per key and candidate, with the key's ``row_count``. A key with no candidates
    gets a single row with a null surrogate key.
    """
    normalized_cols = normalized_keys(spec)
    key_counts_df = drop_null_keys(
        count_copies(df.select(*spec.keys), "row_count"), spec.keys
    )
    unmatched_df = key_counts_df.join(
        dimension_df.select(*spec.keys).distinct(), spec.keys, "left_anti"
    )
    members_df = (
        dimension_df.withColumns(normalized_cols)
        .select(*normalized_cols, spec.surrogate_key)
        .distinct()
    )
    return (
        unmatched_df.withColumns(normalized_cols)
        .join(members_df, list(normalized_cols), "left")
        .select(*spec.keys, spec.surrogate_key, "row_count")
    )
