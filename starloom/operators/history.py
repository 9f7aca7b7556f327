"""SCD Type 2 dimensions: derive versions from source batches and merge them into stored history.

A load has two steps. ``build_initial_versions`` (one batch) or ``derive_versions`` (any number of
batches) builds versions from the source data alone. ``merge_versions`` then joins each key's first
incoming version to its current rows. A backlog of any length therefore needs only one merge, and
produces the same rows and keys as loading its batches sequentially.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.keys import member_key, version_key
from starloom.functions.times import moment
from starloom.model import HistoryDimension
from starloom.operators.conform import deduplicate_by_key, drop_null_keys
from starloom.operators.joins import lookup, narrow_to
from starloom.operators.timeline import Timeline


def current_rows(dimension: DataFrame) -> DataFrame:
    """Return the versions flagged as current."""
    return dimension.where("is_current")


def tracked_state(spec: HistoryDimension, row: Column | None = None) -> Column:
    """Pack the tracked columns, or those fields of ``row``, into a struct for change detection."""

    def tracked_value(name: str) -> Column:
        column = col(name) if row is None else row[name]
        return column if spec.null_as is None else coalesce(column, lit(spec.null_as))

    return struct(*(tracked_value(name).alias(name) for name in spec.tracked))


def snapshot(batch: DataFrame, spec: HistoryDimension) -> DataFrame:
    """Deduplicate a typed batch by business key, dropping rows with a null key column."""
    valid_df = drop_null_keys(batch, spec.keys).select(*spec.feed.columns)
    return deduplicate_by_key(valid_df, spec.keys, spec.precedence)


def latest_snapshot(batches: DataFrame, spec: HistoryDimension) -> DataFrame:
    """Return a ``snapshot`` of multiple batches with each key's latest row by ``landed_at``."""
    valid_df = drop_null_keys(batches, spec.keys).select(
        *spec.feed.columns, "landed_at"
    )
    return deduplicate_by_key(
        valid_df, spec.keys, ["landed_at", *spec.precedence]
    ).drop("landed_at")


def build_initial_versions(
    members: DataFrame, spec: HistoryDimension, run_time: datetime
) -> DataFrame:
    """Convert each ``snapshot`` row to an open-ended first version effective from ``run_time``."""
    validity_columns = {
        "effective_from": moment(run_time),
        "effective_to": lit(None).cast("timestamp_ntz"),
        "is_first": lit(True),
    }
    return _with_key_and_current_flag(members.withColumns(validity_columns), spec)


def build_placeholder_versions(
    dimension: DataFrame, df: DataFrame, spec: HistoryDimension, run_time: datetime
) -> DataFrame:
    """Build a first version with null attributes for each key in ``df`` not in the dimension.

    A placeholder is identified by its surrogate key, which, unlike that of a regular version,
    is derived without a timestamp.
    """
    incoming_keys = drop_null_keys(df.select(*spec.keys).distinct(), spec.keys)
    existing_keys = narrow_to(dimension, df, spec.keys).select(*spec.keys).distinct()
    null_attributes = {
        name: lit(None).cast(spec.columns[name]) for name in spec.attributes
    }
    missing_members = incoming_keys.join(
        existing_keys, spec.keys, "left_anti"
    ).withColumns(null_attributes)
    versions = build_initial_versions(missing_members, spec, run_time)
    return versions.withColumn(spec.surrogate_key, member_key(spec.keys)).select(
        *spec.columns
    )


def is_placeholder(spec: HistoryDimension) -> Column:
    """Return a predicate matching ``build_placeholder_versions`` rows not yet populated."""
    all_attributes_null = reduce(and_, map(isnull, spec.attributes))
    return all_attributes_null & col(spec.surrogate_key).eqNullSafe(
        member_key(spec.keys)
    )


def derive_versions(
    records: DataFrame,
    spec: HistoryDimension,
    timeline: Timeline,
    *,
    keep_repeats: bool = False,
) -> DataFrame:
    """Derive versions from ``records``, which must be unique per key and ``effective_from``.

    A version starts at each key's first row, flagged ``is_first``, and at every row whose tracked
    columns differ from the previous row's. Any other columns of the starting row are preserved.
    With ``keep_repeats``, unchanged rows are retained with a null ``is_first`` and surrogate key.
    """
    state = tracked_state(spec)
    prev_state = col("_state_before")
    start = col("effective_from")
    flagged_df = (
        timeline.previous(records, _state_before=state)
        .withColumn(
            "is_first", when(~prev_state.eqNullSafe(state), prev_state.isNull())
        )
        .drop("_state_before")
    )
    is_change = isnotnull("is_first")
    if not keep_repeats:
        return _with_key_and_current_flag(
            timeline.next(flagged_df.where(is_change), effective_to=start), spec
        )
    intervals = timeline.after(flagged_df, F.min, effective_to=when(is_change, start))
    surrogate_key = when(is_change, col(spec.surrogate_key))
    return _with_key_and_current_flag(intervals, spec).withColumn(
        spec.surrogate_key, surrogate_key
    )


def versions_from_changes(
    changes: DataFrame, spec: HistoryDimension, effective_time: Column
) -> DataFrame:
    """Drop null keys and duplicates from a typed feed and derive versions by ``effective_time``."""
    records = changes.select(*spec.feed.columns, effective_time.alias("effective_from"))
    records = drop_null_keys(records, [*spec.keys, "effective_from"])
    timeline = Timeline.of(records, spec.keys, ["effective_from"])
    return derive_versions(
        timeline.deduplicate(records, spec.precedence), spec, timeline
    )


def build_history(
    changes: DataFrame, spec: HistoryDimension, effective_time: Column
) -> DataFrame:
    """Build the dimension from scratch by applying all ``changes`` in ``effective_time`` order."""
    return versions_from_changes(changes, spec, effective_time).select(*spec.columns)


def restate_history(
    changes: DataFrame, spec: HistoryDimension, valid_time: Column, arrival_time: Column
) -> DataFrame:
    """Build history by valid time, as in ``build_history``, while also tracking arrival time.

    ``known_at`` is the earliest arrival of a version's starting row. ``arrived_late`` is true if a
    record with a later valid time had already arrived for the key, making the version retroactive.
    """
    records = changes.select(
        *spec.feed.columns,
        valid_time.alias("effective_from"),
        arrival_time.alias("_arrival"),
    )
    records = drop_null_keys(records, [*spec.keys, "effective_from"])
    timeline = Timeline.of(records, spec.keys, ["effective_from"])
    deduped_df = timeline.deduplicate(
        records, spec.precedence, known_at=F.min("_arrival")
    )
    deduped_df = timeline.after(deduped_df, F.min, _newer_known_at=col("known_at"))
    arrived_late = coalesce(col("_newer_known_at") < col("known_at"), lit(False))
    return derive_versions(deduped_df, spec, timeline).select(
        *spec.columns, "known_at", arrived_late.alias("arrived_late")
    )


def expire_changed(
    current: DataFrame, versions: DataFrame, spec: HistoryDimension
) -> DataFrame:
    """Expire each ``current`` row at the start of the first incoming version that differs from it.

    Rows with no incoming version, or no change, are returned as is. A placeholder takes the
    attributes of its key's first version but keeps its own surrogate key and ``effective_from``.
    """
    incoming = col("_new")
    placeholder_flag = col("_is_placeholder")
    covers_first_version = placeholder_flag | (
        tracked_state(spec, incoming) == tracked_state(spec)
    )
    expired_at = when(covers_first_version, col("_end")).otherwise(col("_start"))
    updates = {
        name: when(placeholder_flag, incoming[name]).otherwise(col(name))
        for name in spec.attributes
    }
    updates["effective_to"] = coalesce(expired_at, "effective_to")
    updates["is_current"] = expired_at.isNull()
    return (
        lookup(current, _get_first_versions(versions, spec), spec.keys, "left")
        .withColumn("_is_placeholder", is_placeholder(spec))
        .withColumns(updates)
        .select(*spec.columns)
    )


def filter_new_versions(
    current: DataFrame, versions: DataFrame, spec: HistoryDimension
) -> DataFrame:
    """Return ``versions`` except first ones that match a ``current`` row or fill a placeholder."""
    first_versions = _get_first_versions(versions, spec)
    existing_df = narrow_to(current, first_versions, spec.keys).select(
        *(col(key).alias(f"_stored_{key}") for key in spec.keys),
        when(~is_placeholder(spec), tracked_state(spec)).alias("_state"),
    )
    key_conditions = [col(key) == col(f"_stored_{key}") for key in spec.keys]
    is_covered = isnull("_state") | (col("_state") == tracked_state(spec, col("_new")))
    new_df = first_versions.join(
        existing_df.distinct(), [*key_conditions, is_covered], "left_anti"
    ).select(
        *spec.keys,
        "_new.*",
        col("_start").alias("effective_from"),
        col("_end").alias("effective_to"),
    )
    return (
        _with_key_and_current_flag(new_df, spec)
        .select(*spec.columns)
        .unionByName(versions.where(~col("is_first")).select(*spec.columns))
    )


def drop_noop_versions(
    current: DataFrame, versions: DataFrame, spec: HistoryDimension
) -> DataFrame:
    """Drop the ``versions`` of keys for which ``merge_versions`` would be a no-op."""
    state = tracked_state(spec)
    is_comparable = (F.min(state) == F.max(state)) & ~bool_or(is_placeholder(spec))
    current_states = current.groupBy(*spec.keys).agg(
        when(is_comparable, F.min(state)).alias("_known")
    )
    is_noop = col("is_first") & col("is_current") & state.eqNullSafe(col("_known"))
    return (
        lookup(versions, current_states, spec.keys, "left")
        .where(~is_noop)
        .drop("_known")
    )


def merge_versions(
    current: DataFrame, versions: DataFrame, spec: HistoryDimension
) -> DataFrame:
    """Merge ``versions`` into ``current``, returning the retained, expired and new rows."""
    return expire_changed(current, versions, spec).unionByName(
        filter_new_versions(current, versions, spec)
    )


def apply_batch(
    dimension: DataFrame, batch: DataFrame, spec: HistoryDimension, run_time: datetime
) -> DataFrame:
    """Load one typed batch and return the full dimension. The operation is idempotent."""
    versions = build_initial_versions(snapshot(batch, spec), spec, run_time)
    merged_df = merge_versions(current_rows(dimension), versions, spec)
    return merged_df.unionByName(dimension.where(~col("is_current")))


def _get_first_versions(versions: DataFrame, spec: HistoryDimension) -> DataFrame:
    """Return each key's first version.

    Both branches of a merge join these same rows by key, so Spark reuses a single shuffle.
    """
    return drop_null_keys(versions.where("is_first"), spec.keys).select(
        *spec.keys,
        struct(*spec.attributes).alias("_new"),
        col("effective_from").alias("_start"),
        col("effective_to").alias("_end"),
    )


def _with_key_and_current_flag(
    versions: DataFrame, spec: HistoryDimension
) -> DataFrame:
    return versions.withColumns(
        {
            spec.surrogate_key: version_key(spec.keys, col("effective_from")),
            "is_current": col("effective_to").isNull(),
        }
    )
