"""Detect orphaned and early-arriving facts, whose dimension members are missing or late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    when,
)

from starloom.functions.columns import all_not_null
from starloom.functions.times import min_timestamp, max_timestamp
from starloom.model import DimensionRows, HistoryDimension, Store
from starloom.operators.facts import loadable_rows
from starloom.operators.joins import sparse_lookup


def find_orphans(
    facts: DataFrame, dimensions: DimensionRows, store: Store
) -> DataFrame:
    """Return the rows a fact load would drop, with a ``<role>_problem`` column per dimension.

    The reason is ``null_key``, ``unknown``, or ``no_current`` if the member has only expired rows.
    """
    checked_df = facts
    for spec, dimension in dimensions.items():
        is_loadable = (
            col("is_current") if isinstance(spec, HistoryDimension) else lit(True)
        )
        members = dimension.groupBy(*spec.keys).agg(
            F.max(is_loadable).alias("_loadable")
        )
        reason = (
            when(~all_not_null(spec.keys), "null_key")
            .when(col("_loadable").isNull(), "unknown")
            .when(~col("_loadable"), "no_current")
        )
        checked_df = sparse_lookup(
            checked_df, members, spec.keys, lit(True), store, keys_from=facts
        )
        checked_df = checked_df.withColumn(f"{spec.role}_problem", reason).drop(
            "_loadable"
        )
    reason_cols = [f"{spec.role}_problem" for spec in dimensions]
    return checked_df.where(coalesce(*reason_cols).isNotNull()).select(
        *facts.columns, *reason_cols
    )


def find_early_arriving_facts(
    facts: DataFrame, dimensions: DimensionRows, feeds: DimensionRows, store: Store
) -> DataFrame:
    """Return the facts that landed before one of their members was in its dimension or feed.

    ``feeds`` holds each dimension's typed feed. ``waited_for`` lists the roles that were missing
    on arrival, and ``released_at`` is when the last of them arrived, or null if one never did.
    """
    joined_df = facts
    available_since = {}
    for spec, dimension in dimensions.items():
        since_col = f"_{spec.role}_known_since"
        existing_df = loadable_rows(dimension, spec).select(
            *spec.keys, min_timestamp().alias("landed_at")
        )
        members = (
            existing_df.unionByName(feeds[spec].select(*spec.keys, "landed_at"))
            .groupBy(*spec.keys)
            .agg(F.min("landed_at").alias(since_col))
        )
        joined_df = sparse_lookup(
            joined_df, members, spec.keys, min_timestamp(), store, keys_from=facts
        )
        available_since[spec.role] = coalesce(since_col, max_timestamp())
    missing_roles = [
        when(since > col("landed_at"), role) for role, since in available_since.items()
    ]
    released_at = greatest("landed_at", *available_since.values())
    return joined_df.where(released_at > col("landed_at")).select(
        *facts.columns,
        array_compact(array(*missing_roles)).alias("waited_for"),
        nullif(released_at, max_timestamp()).alias("released_at"),
    )
