"""Repair a stored star schema: fix SCD histories, roll back bad loads and remap surrogate keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from starloom.functions.columns import all_not_null
from starloom.functions.keys import member_key, version_key
from starloom.functions.times import moment, whole_seconds
from starloom.model import Dimension, HistoryDimension, Store
from starloom.operators.conform import drop_null_keys
from starloom.operators.facts import get_current_keys, get_business_keys
from starloom.operators.joins import lookup
from starloom.operators.timeline import Timeline

_REPAIRED_COLUMNS = ("effective_to", "is_current")


def repair_intervals(dimension: DataFrame, spec: HistoryDimension) -> DataFrame:
    """Deduplicate versions by key and start time, and make their validity intervals contiguous.

    Only the last version of each key is current. Identical adjacent versions are not merged, since
    facts may reference either. A version is flagged ``mended`` if its end time or current flag
    differs from ``old_effective_to`` or ``old_is_current``. ``removed_rows`` counts the dropped
    duplicates with the same start time.
    """
    valid_df = drop_null_keys(dimension, spec.keys)
    timeline = Timeline.of(valid_df, spec.keys, ["effective_from"])
    precedence = ["is_current", "effective_to", spec.surrogate_key, *spec.precedence]
    deduped_df = timeline.deduplicate(valid_df, precedence, removed_rows=count("*") - 1)
    next_start = col("_next_start")
    is_valid = next_start.eqNullSafe(col("effective_to")) & (
        next_start.isNull() == col("is_current")
    )
    old_values = {f"old_{name}": col(name) for name in _REPAIRED_COLUMNS}
    return (
        timeline.next(deduped_df, _next_start=col("effective_from"))
        .withColumns({**old_values, "mended": ~is_valid})
        .withColumns({"effective_to": next_start, "is_current": next_start.isNull()})
        .select(*spec.columns, *old_values, "mended", "removed_rows")
    )


def find_removed_versions(
    dimension: DataFrame, repaired_df: DataFrame, spec: HistoryDimension, store: Store
) -> DataFrame:
    """Return each distinct row ``repair_intervals`` removed, with the count in ``copies``."""
    join_keys = [*spec.keys, "effective_from"]
    survivors = (
        repaired_df.where(col("removed_rows") > 0)
        .withColumns({name: col(f"old_{name}") for name in _REPAIRED_COLUMNS})
        .select(*join_keys, struct(*spec.columns).alias("_survivor"))
    )
    is_survivor = col("_survivor").eqNullSafe(struct(*spec.columns))
    return (
        lookup(dimension, store(survivors), join_keys, "left")
        .where(col("_survivor").isNotNull() | ~all_not_null(spec.keys))
        .groupBy(*spec.columns)
        .agg((count("*") - F.max(is_survivor.cast("int"))).alias("copies"))
        .where(col("copies") > 0)
    )


def roll_back_history(dimension: DataFrame, restore_point: datetime) -> DataFrame:
    """Restore the dimension as of ``restore_point``. Versions expired since are ``reopened``."""
    restore_ts = moment(restore_point)
    is_reopened = coalesce(col("effective_to") > restore_ts, lit(False))
    return dimension.where(col("effective_from") <= restore_ts).withColumns(
        {
            "effective_to": when(~is_reopened, col("effective_to")),
            "is_current": is_reopened | col("is_current"),
            "reopened": is_reopened,
        }
    )


def build_current_key_map(dimension: DataFrame, spec: HistoryDimension) -> DataFrame:
    """Map each surrogate key to its member's ``current_key``, or null if there is none."""
    current_keys = get_current_keys(dimension, spec).withColumnRenamed(
        spec.surrogate_key, "current_key"
    )
    return lookup(
        get_business_keys(dimension, spec),
        current_keys,
        spec.keys,
        "left",
        keys_from=dimension,
    )


def rebind_to_current(
    facts: DataFrame, key_map: DataFrame, spec: HistoryDimension
) -> DataFrame:
    """Remap facts to current versions using the output of ``build_current_key_map``.

    The original key is kept as ``old_<key>``. ``status`` is ``moved``, ``kept``, or the reason the
    fact cannot be remapped: ``no_<role>`` for a dangling foreign key, or ``no_current`` if its
    member has only expired versions.
    """
    key = col(spec.surrogate_key)
    current_key = col("current_key")
    status = (
        when(current_key.isNull(), "no_current")
        .when(current_key == key, "kept")
        .otherwise("moved")
    )
    key_map = key_map.select(key, current_key, status.alias("_status"))
    updates = {
        spec.surrogate_key: coalesce(current_key, key),
        f"old_{spec.surrogate_key}": key,
        "status": coalesce("_status", lit(f"no_{spec.role}")),
    }
    return (
        lookup(facts, key_map, [spec.surrogate_key], "left")
        .withColumns(updates)
        .select(*facts.columns, f"old_{spec.surrogate_key}", "status")
    )


def deterministic_key(spec: Dimension) -> Column:
    """Return the surrogate key a load would assign to a row, or null if it has no business key."""
    if isinstance(spec, HistoryDimension):
        return version_key(spec.keys, whole_seconds(col("effective_from")))
    return member_key(spec.keys)


def build_rekey_map(dimension: DataFrame, spec: Dimension) -> DataFrame:
    """Map each stored surrogate key to ``new_<key>``, null unless its rows yield exactly one."""
    new_key = deterministic_key(spec)
    unambiguous_key = when(F.min(new_key) == F.max(new_key), F.min(new_key))
    return dimension.groupBy(spec.surrogate_key).agg(
        unambiguous_key.alias(f"new_{spec.surrogate_key}")
    )
