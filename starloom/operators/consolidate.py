"""Consolidate unchanged versions, duplicate members and reloaded facts in a stored star schema.

The dimension functions keep every row and add ``merged_into``, which is null for a surviving row
and otherwise holds the surrogate key of the row that replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnull, struct, when

from starloom.functions.columns import all_not_null
from starloom.model import Dimension, Fact, HistoryDimension
from starloom.operators.conform import deduplicate_by_key, drop_null_keys, union_all
from starloom.operators.fact_merge import with_business_keys
from starloom.operators.history import tracked_state
from starloom.operators.joins import lookup
from starloom.operators.members import normalized_keys
from starloom.operators.star import Star
from starloom.operators.timeline import Timeline


def merge_unchanged_versions(dimension: DataFrame, spec: HistoryDimension) -> DataFrame:
    """Merge each unchanged version into its predecessor, extending the predecessor's validity.

    The versions of each key must be contiguous. Rows with a null key pass through unchanged.
    """
    versions = drop_null_keys(dimension, spec.keys)
    timeline = Timeline.of(versions, spec.keys, ["effective_from"])
    attributes = struct(tracked_state(spec), *spec.untracked)
    is_changed = ~col("_content_before").eqNullSafe(attributes)
    start = col("effective_from")

    df = timeline.previous(versions, _content_before=attributes)
    df = timeline.before(
        df, F.max, _kept=when(is_changed, struct(start, spec.surrogate_key))
    )
    df = timeline.after(df, F.min, _end=when(is_changed, start))
    end = when(is_changed, col("_end")).otherwise(col("effective_to"))
    updates = {
        "effective_to": end,
        "is_current": end.isNull(),
        "merged_into": when(~is_changed, col("_kept")[spec.surrogate_key]),
    }
    merged = df.withColumns(updates).select(*spec.columns, "merged_into")
    return union_all([merged, dimension.where(~all_not_null(spec.keys))])


def merge_duplicate_members(members: DataFrame, spec: Dimension) -> DataFrame:
    """Merge members whose keys differ only in case, surrounding whitespace or Unicode form.

    ``members`` holds a dimension's distinct rows with their ``fact_rows`` counts. The member
    referenced by the most facts survives, with ties broken by the greatest surrogate key.
    """
    match_keys = normalized_keys(spec)
    normalized = members.withColumns(match_keys)
    rank = struct("fact_rows", *spec.columns)
    survivor = col("_favourite")
    survivors = normalized.groupBy(*match_keys).agg(F.max(rank).alias("_favourite"))
    merged_into = when(rank != survivor, survivor[spec.surrogate_key])
    return lookup(normalized, survivors, list(match_keys), "left").select(
        *spec.columns, merged_into.alias("merged_into")
    )


def get_retired_keys(merges: DataFrame, spec: Dimension) -> DataFrame:
    """Return the surrogate keys that no surviving row uses, each with its ``merged_into`` key."""
    return (
        merges.groupBy(spec.surrogate_key)
        .agg(
            F.min("merged_into").alias("merged_into"),
            bool_or(isnull("merged_into")).alias("_remains"),
        )
        .where(~col("_remains"))
        .drop("_remains")
    )


def remap_fact_keys(
    facts: DataFrame, retired_keys: DataFrame, spec: Dimension
) -> DataFrame:
    """Replace retired surrogate keys in ``facts`` using the mapping from ``get_retired_keys``."""
    key = spec.surrogate_key
    joined = lookup(facts, retired_keys, [key], "left")
    return joined.withColumn(key, coalesce("merged_into", key)).select(*facts.columns)


def deduplicate_facts(star: Star, spec: Fact) -> DataFrame:
    """Keep the most recently loaded fact per grain, counting its duplicates in ``removed_rows``.

    Ties are broken by the greatest values. Orphaned facts are only deduplicated against facts
    with the same surrogate keys.
    """
    orphan_keys = when(~all_not_null(spec.members), struct(*spec.surrogate_keys))
    deduplicated = deduplicate_by_key(
        with_business_keys(star.facts, star.dimensions).withColumn(
            "_dangling", orphan_keys
        ),
        [*spec.grain, "_dangling"],
        ["load_ts", *spec.values],
        removed_rows=count("*") - 1,
    )
    return deduplicated.select(*spec.columns, "removed_rows")
