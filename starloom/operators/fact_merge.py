"""Incrementally merge deliveries into an existing fact table.

Facts are matched on ``Fact.grain``, so a fact is recognised even after its Type 2 member gets a
new version and therefore a new surrogate key. Incoming rows are ordered by ``landed_at``; input
without that column is treated as a single delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from starloom.functions.times import min_timestamp, reverse_time_key
from starloom.model import DimensionRows, Fact, HistoryDimension
from starloom.operators.conform import (
    count_copies,
    expand_copies,
    deduplicate_by_key,
    drop_null_keys,
)
from starloom.operators.facts import (
    to_fact_schema,
    get_current_keys,
    get_business_keys,
    load_timestamp,
    resolve_keys,
)
from starloom.operators.joins import (
    gathered_lookup,
    join_nulls_equal,
    lookup,
    narrow_to,
    find_new_rows,
)
from starloom.operators.skew import estimated_bytes
from starloom.operators.timeline import Timeline


def with_business_keys(
    facts: DataFrame, dimensions: DimensionRows, how: str = "left"
) -> DataFrame:
    """Add the business keys of each Type 2 dimension to ``facts``, joining on the surrogate key.

    Orphaned facts get null business keys, or are dropped if ``how`` is ``inner``.
    """
    enriched = facts
    for spec, dimension in dimensions.items():
        if isinstance(spec, HistoryDimension):
            business_keys = get_business_keys(dimension, spec)
            enriched = lookup(
                enriched, business_keys, [spec.surrogate_key], how, keys_from=facts
            )
    return enriched


def get_earliest_per_grain(
    df: DataFrame, spec: Fact, dimensions: DimensionRows
) -> DataFrame:
    """Return the earliest row per grain by ``landed_at``, with surrogate keys resolved.

    Ties are broken by the greatest values. ``source_rows`` counts the input rows per grain. Rows
    with no dimension match are kept, with null surrogate keys.
    """

    def keep_earliest(keyed_df: DataFrame) -> DataFrame:
        priority = reverse_time_key(col("landed_at")).alias("_priority")
        candidates = keyed_df.select(*spec.grain, priority, *spec.values, "landed_at")
        return deduplicate_by_key(candidates, spec.grain, source_rows=count("*")).drop(
            "_priority"
        )

    return _resolve_keys_and_reduce(df, dimensions, keep_earliest)


def find_new_facts(
    existing: DataFrame, incoming: DataFrame, spec: Fact, load_time: datetime | None
) -> DataFrame:
    """Return facts for the ``incoming`` grains that have resolved keys and are not in ``existing``.

    ``existing`` comes from ``with_business_keys`` and ``incoming`` from ``get_earliest_per_grain``.
    """
    resolved = drop_null_keys(incoming, spec.surrogate_keys)
    new_rows = find_new_rows(resolved, existing.select(*spec.grain), spec.members)
    return to_fact_schema(new_rows, spec, load_time)


def collect_states_per_grain(
    df: DataFrame, spec: Fact, dimensions: DimensionRows, load_time: datetime | None
) -> DataFrame:
    """Collect the ``states`` that each grain goes through when the rows are loaded in order.

    Surrogate keys and ``source_rows`` are handled as in ``get_earliest_per_grain``. Each state
    holds a ``load_ts`` and the latest values for that load, and differs from the previous state.
    With a ``load_time`` there is a single state. Otherwise there is at most one per distinct
    ``landed_at``, of which only a few are expected.
    """
    state = struct("load_ts", *spec.values)

    def collect_states(keyed_df: DataFrame) -> DataFrame:
        load_ts = load_timestamp(load_time).alias("load_ts")
        candidates = keyed_df.select(*spec.grain, load_ts, "landed_at", *spec.values)
        latest_per_load = deduplicate_by_key(
            candidates, [*spec.grain, "load_ts"], source_rows=count("*")
        )
        if load_time is not None:
            return latest_per_load.select(
                *spec.grain, array(state).alias("states"), "source_rows"
            )
        grain_states = latest_per_load.groupBy(*spec.grain).agg(
            sort_array(collect_list(state)).alias("states"),
            F.sum("source_rows").alias("source_rows"),
        )
        return grain_states.withColumn(
            "states", _drop_unchanged_states(col("states"), spec)
        )

    return _resolve_keys_and_reduce(df, dimensions, collect_states)


def compute_fact_upserts(
    existing: DataFrame, incoming: DataFrame, spec: Fact
) -> DataFrame:
    """Compute the inserts and updates needed to merge ``incoming`` into ``existing``.

    ``existing`` comes from ``with_business_keys`` and ``incoming`` from
    ``collect_states_per_grain``. Each upsert has its surrogate keys, detail columns, ``copies``
    and ordered ``states``. Unless ``is_new`` is true, the first state is the stored one. Existing
    facts keep their surrogate keys.
    """
    resolved = drop_null_keys(incoming, spec.surrogate_keys)
    existing_states = count_copies(narrow_to(existing, resolved, spec.grain)).select(
        *spec.grain,
        struct(*spec.surrogate_keys).alias("_keys"),
        array(struct("load_ts", *spec.values)).alias("_stored"),
        "copies",
    )
    return (
        join_nulls_equal(resolved, existing_states, spec.grain, "left")
        .withColumn("states", coalesce(concat("_stored", "states"), "states"))
        .select(
            *(
                coalesce(col("_keys")[key], key).alias(key)
                for key in spec.surrogate_keys
            ),
            *spec.details,
            _drop_unchanged_states(col("states"), spec).alias("states"),
            coalesce("copies", lit(1)).alias("copies"),
            isnull("_stored").alias("is_new"),
        )
        .where(col("is_new") | (size("states") > 1))
    )


def get_final_facts(upserts: DataFrame, spec: Fact) -> DataFrame:
    """Return fact rows for the final state of each upsert from ``compute_fact_upserts``."""
    final_states = upserts.select("*", inline(F.slice("states", -1, 1)))
    return expand_copies(final_states.select(*spec.columns, "copies"))


def get_superseded_facts(upserts: DataFrame, spec: Fact) -> DataFrame:
    """Return every state but the last of each upsert, with ``copies`` and ``replaced_at``."""
    superseded = posexplode(F.slice("states", 1, size("states") - 1)).alias(
        "_place", "_state"
    )
    replaced_at = get("states", col("_place") + 1)["load_ts"].alias("replaced_at")
    states = upserts.select("*", superseded).select("*", "_state.*")
    return states.select(*spec.columns, "copies", replaced_at)


def apply_changes(facts: DataFrame, upserts: DataFrame, spec: Fact) -> DataFrame:
    """Apply the output of ``compute_fact_upserts`` to ``facts``, without any dimension lookups."""
    outdated = upserts.where(~col("is_new")).select(
        "*", inline(F.slice("states", 1, 1))
    )
    columns = list(spec.columns)
    unchanged = lookup(
        facts, outdated.select(columns), columns, "left_anti", nulls_equal=True
    )
    return unchanged.unionByName(get_final_facts(upserts, spec))


def deduplicate_records(
    df: DataFrame, spec: Fact, dimensions: DimensionRows
) -> DataFrame:
    """Return distinct records with their keys, latest ``landed_at`` and ``source_rows`` count."""

    def deduplicate(keyed_df: DataFrame) -> DataFrame:
        return keyed_df.groupBy(*spec.grain, *spec.values).agg(
            F.max("landed_at").alias("landed_at"), count("*").alias("source_rows")
        )

    return _resolve_keys_and_reduce(df, dimensions, deduplicate)


def get_latest_deliveries(
    records: DataFrame, spec: Fact, scope_columns: Sequence[str]
) -> DataFrame:
    """Return the latest ``landed_at`` per scope, such as a contest.

    ``records`` comes from ``deduplicate_records``.
    """
    resolved = records.dropna(
        subset=[key for key in spec.surrogate_keys if key in scope_columns]
    )
    return resolved.groupBy(*scope_columns).agg(F.max("landed_at").alias("landed_at"))


def build_restated_facts(
    records: DataFrame, latest_deliveries: DataFrame, spec: Fact, load_time: datetime
) -> DataFrame:
    """Build each scope's facts from its latest delivery, as found by ``get_latest_deliveries``.

    A scope is always delivered in full, so records missing from that delivery count as deleted.
    """
    resolved = drop_null_keys(records, spec.surrogate_keys)
    restated = lookup(
        resolved,
        latest_deliveries,
        latest_deliveries.columns,
        "left_semi",
        nulls_equal=True,
    )
    return to_fact_schema(restated, spec, load_time)


def compare_facts(old_facts: DataFrame, new_facts: DataFrame, spec: Fact) -> DataFrame:
    """Return one row for each grain in either input, with its ``change`` type.

    ``change`` is ``added``, ``removed``, ``unchanged``, or ``corrected`` if the two inputs have
    different sets of values for the grain.
    """
    columns = [*spec.grain, *spec.values]
    combined = old_facts.select(*columns, lit(False).alias("_is_new")).unionByName(
        new_facts.select(*columns, lit(True).alias("_is_new"))
    )
    records = combined.groupBy(*columns).agg(
        bool_or(~col("_is_new")).alias("_in_old"), bool_or("_is_new").alias("_in_new")
    )
    change_kind = (
        when(~bool_or("_in_old"), "added")
        .when(~bool_or("_in_new"), "removed")
        .when(bool_and(col("_in_old") & col("_in_new")), "unchanged")
        .otherwise("corrected")
    )
    return records.groupBy(*spec.grain).agg(change_kind.alias("change"))


def build_correction_log(df: DataFrame, spec: Fact) -> DataFrame:
    """Return one row per change to a fact between deliveries, with ``old_`` and ``new_`` values."""
    valid_df = drop_null_keys(df, spec.feed.keys)
    timeline = Timeline.of(valid_df, spec.natural_grain, ["landed_at"])
    deliveries = timeline.deduplicate(
        valid_df.select(*spec.natural_grain, "landed_at", *spec.values)
    )
    values = struct(*spec.values)
    with_previous = timeline.previous(
        deliveries, _old=struct("landed_at", values.alias("values"))
    )
    corrections = with_previous.where(col("_old.values") != values)
    return timeline.before(corrections, F.sum, _earlier=lit(1)).select(
        *spec.natural_grain,
        col("landed_at").alias("corrected_at"),
        col("_old.landed_at").alias("previous_at"),
        *(col("_old.values")[name].alias(f"old_{name}") for name in spec.values),
        *(col(name).alias(f"new_{name}") for name in spec.values),
        (coalesce("_earlier", lit(0)) + 1).cast("int").alias("correction_no"),
    )


def _drop_unchanged_states(states: Column, spec: Fact) -> Column:
    def get_values(state: Column) -> Column:
        return struct(*(state[name].alias(name) for name in spec.values))

    def is_change(state: Column, index: Column) -> Column:
        return (index == 0) | (get_values(state) != get_values(get(states, index - 1)))

    return F.filter(states, is_change)


def _resolve_keys_and_reduce(
    df: DataFrame,
    dimensions: DimensionRows,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Resolve the keys the grain needs, apply ``reduce_fn``, then resolve the Type 2 keys.

    Each grain belongs to one member, so ``reduce_fn`` shares its shuffle with the largest lookup.
    """
    if "landed_at" not in df.columns:
        df = df.withColumn("landed_at", min_timestamp())
    versioned_dims = {
        spec: members
        for spec, members in dimensions.items()
        if isinstance(spec, HistoryDimension)
    }
    unversioned_dims = {
        spec: members
        for spec, members in dimensions.items()
        if spec not in versioned_dims
    }
    keyed_df = resolve_keys(df, unversioned_dims)
    if not versioned_dims:
        return reduce_fn(keyed_df)
    largest_spec = max(
        versioned_dims, key=lambda spec: estimated_bytes(versioned_dims[spec])
    )
    current_keys = get_current_keys(versioned_dims.pop(largest_spec), largest_spec)
    reduced = gathered_lookup(
        keyed_df,
        current_keys,
        largest_spec.keys,
        "left",
        reduce=reduce_fn,
        keys_from=df,
    )
    return resolve_keys(reduced, versioned_dims, keys_from=df)
