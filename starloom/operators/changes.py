"""Extract changes from a Type 2 dimension and preview the changes a batch would make."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starloom.model import HistoryDimension
from starloom.operators.conform import drop_null_keys
from starloom.operators.history import current_rows, tracked_state
from starloom.operators.joins import lookup
from starloom.operators.timeline import Timeline


def classify_changes(
    dimension: DataFrame, snapshot: DataFrame, spec: HistoryDimension
) -> DataFrame:
    """Classify the change that loading ``snapshot`` would make to each incoming or current key.

    ``change_kind`` is ``absent``, ``new``, ``tracked``, ``untracked`` (an edit that creates no
    new version) or ``unchanged``. The tracked columns hold the incoming values.
    """
    states = {"tracked": tracked_state(spec)}
    if spec.untracked:
        states["untracked"] = struct(*spec.untracked)
    # Checking the min and max is enough to detect any current row that differs from a state.
    state_bounds = [
        array(F.min(state), F.max(state)).alias(kind) for kind, state in states.items()
    ]
    existing = (
        drop_null_keys(current_rows(dimension), spec.keys)
        .groupBy(*spec.keys)
        .agg(count("*").alias("current_rows"), struct(*state_bounds).alias("_stored"))
    )
    change_kind = when(col("_delivered").isNull(), "absent").when(
        col("_stored").isNull(), "new"
    )
    for name, state in states.items():
        change_kind = change_kind.when(
            col("_stored")[name] != array(state, state), name
        )
    return (
        snapshot.withColumn("_delivered", lit(True))
        .join(existing, spec.keys, "full")
        .select(
            *spec.keys,
            change_kind.otherwise("unchanged").alias("change_kind"),
            coalesce("current_rows", lit(0)).alias("current_rows"),
            *spec.tracked,
        )
    )


def lost_edits(
    dimension: DataFrame, snapshot: DataFrame, spec: HistoryDimension
) -> DataFrame:
    """Find edits in ``snapshot`` that a load ignores because no tracked column changed.

    Returns one row per key, ``attribute`` and ``stored_value``, with both values cast to strings.
    """

    def diff_attribute(name: str) -> Column:
        stored_value = col(name)
        delivered_value = col("_delivered")[name]
        diff = struct(
            lit(name).alias("attribute"),
            stored_value.cast("string").alias("stored_value"),
            delivered_value.cast("string").alias("delivered_value"),
        )
        return when(~stored_value.eqNullSafe(delivered_value), diff)

    return (
        lookup(current_rows(dimension), _delivered_values(snapshot, spec), spec.keys)
        .where(col("_state") == tracked_state(spec))
        .where(col("_delivered") != struct(*spec.untracked))
        .select(
            *spec.keys,
            inline(array_compact(array(*map(diff_attribute, spec.untracked)))),
        )
        .distinct()
    )


def apply_type1_edits(
    current: DataFrame, snapshot: DataFrame, spec: HistoryDimension
) -> DataFrame:
    """Apply the edits reported by ``lost_edits`` to ``current`` as Type 1 overwrites.

    Changed rows are flagged as ``edited``. An incoming null never overwrites a stored value,
    since it may just be a field that failed to parse.
    """
    incoming = when(col("_state") == tracked_state(spec), col("_delivered"))
    updates = {
        name: coalesce(incoming[name], name).alias(name) for name in spec.untracked
    }
    is_edited = struct(*updates.values()) != struct(*spec.untracked)
    return (
        lookup(current, _delivered_values(snapshot, spec), spec.keys, "left")
        .withColumns({**updates, "edited": is_edited})
        .select(*spec.columns, "edited")
    )


def build_change_log(dimension: DataFrame, spec: HistoryDimension) -> DataFrame:
    """Return one row per change between consecutive versions, with ``old_`` and ``new_`` values.

    ``days_held`` is the number of calendar days between the start dates of the two versions.
    """
    # Break ties on effective_from by effective_to and the tracked values, nulls last.
    tie_breakers = [
        expr
        for name in ("effective_to", *spec.tracked)
        for expr in (isnull(name), col(name))
    ]
    versions = drop_null_keys(dimension, spec.keys).select(
        *spec.keys, "effective_from", "effective_to", *spec.tracked
    )
    sort_columns = {"_tie_break": struct(*tie_breakers)}
    timeline = Timeline.of(
        versions.withColumns(sort_columns), spec.keys, ["effective_from", "_tie_break"]
    )
    state = tracked_state(spec)
    version = struct("effective_from", *spec.tracked, state.alias("_state"))
    previous = col("_old")
    change_columns = [
        column
        for name in spec.tracked
        for column in (
            previous[name].alias(f"old_{name}"),
            col(name).alias(f"new_{name}"),
        )
    ]
    return (
        timeline.previous(
            timeline.gather(versions).distinct().withColumns(sort_columns), _old=version
        )
        .where(previous["_state"] != state)
        .select(
            *spec.keys,
            col("effective_from").alias("changed_at"),
            *change_columns,
            datediff("effective_from", previous["effective_from"]).alias("days_held"),
        )
    )


def _delivered_values(snapshot: DataFrame, spec: HistoryDimension) -> DataFrame:
    untracked = struct(*spec.untracked).alias("_delivered")
    return snapshot.select(*spec.keys, tracked_state(spec).alias("_state"), untracked)
