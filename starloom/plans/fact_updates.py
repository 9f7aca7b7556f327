"""Jobs that load typed deliveries into a fact table or quarantine rows that cannot be loaded.

Each job is idempotent and changes the facts in a single write. For a partitioned table, it reads
only the partitions referenced by the batch and writes only those that change. If ``load_time`` is
None, each fact uses its row's ``landed_at``, as if the deliveries were loaded sequentially.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from starloom.functions.columns import all_not_null, sum_counts
from starloom.functions.times import moment
from starloom.model import DimensionRows, Fact, HistoryDimension, Store
from starloom.operators import fact_merge
from starloom.operators.conform import count_copies
from starloom.operators.facts import build_facts, prune_dimensions
from starloom.operators.history import build_placeholder_versions
from starloom.operators.joins import lookup
from starloom.operators.orphans import find_early_arriving_facts, find_orphans
from starloom.plans import fact_undo
from starloom.session import run_concurrently, observe_metrics
from starloom.sources.filesystem import scratch
from starloom.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Counts of facts inserted per load time, facts updated, and rows dropped as unresolved."""

    table: str
    inserted_at: Mapping[datetime, int]
    updated: int = 0
    unresolved: int | None = None

    @property
    def inserted(self) -> int:
        return sum(self.inserted_at.values())


def rebuild_facts(
    lake: Lake, spec: Fact, rows: DataFrame, load_time: datetime
) -> MergeReport:
    """Overwrite the table with the rows that match every dimension, including duplicates."""
    facts = build_facts(rows, spec, lake.dimensions(spec), load_time)
    fact_undo.record_rebuild(lake, spec, load_time)
    return MergeReport(spec.name, {load_time: lake.gold(spec).replace(facts).count()})


def append_new_facts(
    lake: Lake, spec: Fact, rows: DataFrame, load_time: datetime | None
) -> MergeReport:
    """Append the earliest record for each new grain key. Existing facts are not rewritten."""
    table = lake.gold(spec)
    with scratch(lake.spark) as store:
        dimensions = prune_dimensions(lake.dimensions(spec), rows, store)
        earliest = fact_merge.get_earliest_per_grain(rows, spec, dimensions)
        incoming, unresolved_count = _store_resolved(earliest, spec, store)
        existing = fact_merge.with_business_keys(
            table.read_for(incoming), dimensions, "inner"
        )
        inserted = table.append(
            fact_merge.find_new_facts(existing, incoming, spec, load_time)
        )
    return _build_merge_report(
        spec, dict(inserted.groupBy("load_ts").count().collect()), 0, unresolved_count
    )


def upsert_facts(
    lake: Lake, spec: Fact, rows: DataFrame, load_time: datetime | None
) -> MergeReport:
    """Insert facts with new grain keys and update existing ones from the latest delivery."""
    table, is_new = lake.gold(spec), col("is_new")
    with scratch(lake.spark) as store:
        dimensions = prune_dimensions(lake.dimensions(spec), rows, store)
        states = fact_merge.collect_states_per_grain(rows, spec, dimensions, load_time)
        incoming, unresolved_count = _store_resolved(states, spec, store)
        existing = fact_merge.with_business_keys(
            table.read_for(incoming), dimensions, "inner"
        )
        changes = store(fact_merge.compute_fact_upserts(existing, incoming, spec))
        by_insert_time = changes.groupBy(when(is_new, col("states")[0]["load_ts"]))
        counts, _ = run_concurrently(
            lake.spark,
            by_insert_time.sum("copies").collect,
            partial(
                fact_undo.note_replaced,
                lake,
                spec,
                fact_merge.get_superseded_facts(changes, spec),
            ),
        )
        inserted_at = dict(counts)
        if updated_count := inserted_at.pop(None, 0):
            table.replace_for(
                changes, lambda facts: fact_merge.apply_changes(facts, changes, spec)
            )
        else:
            table.append(fact_merge.get_final_facts(changes, spec))
    return _build_merge_report(spec, inserted_at, updated_count, unresolved_count)


def restate_scopes(
    lake: Lake, spec: Fact, rows: DataFrame, scope: Sequence[str], load_time: datetime
) -> MergeReport:
    """Rebuild each ``scope`` in the batch from its latest delivery; leave other facts unchanged."""
    table = lake.gold(spec)
    with scratch(lake.spark) as store:
        dimensions = prune_dimensions(lake.dimensions(spec), rows, store)
        deduplicated = fact_merge.deduplicate_records(rows, spec, dimensions)
        incoming, unresolved_count = _store_resolved(deduplicated, spec, store)
        scopes = store(fact_merge.get_latest_deliveries(incoming, spec, scope))
        restated = fact_merge.build_restated_facts(incoming, scopes, spec, load_time)

        def restate(facts: DataFrame) -> DataFrame:
            return lookup(
                facts, scopes, scope, "left_anti", nulls_equal=True
            ).unionByName(restated)

        can_prune_partitions = spec.partition_by in scope
        existing = (
            table.read_for(scopes)
            if can_prune_partitions
            else table.read(missing_ok=True)
        )
        replaced_facts = count_copies(
            lookup(existing, scopes, scope, "left_semi", nulls_equal=True)
        )
        replaced_facts = replaced_facts.withColumn("replaced_at", moment(load_time))
        inserted_count, _ = run_concurrently(
            lake.spark,
            restated.count,
            partial(fact_undo.note_replaced, lake, spec, replaced_facts),
        )
        if can_prune_partitions:
            table.replace_for(scopes, restate)
        else:
            table.replace(restate(existing))
    return _build_merge_report(spec, {load_time: inserted_count}, 0, unresolved_count)


def quarantine_orphans(lake: Lake, spec: Fact, rows: DataFrame) -> DataFrame:
    """Quarantine and return the rows a load would drop, with their failed dimension lookups."""
    with scratch(lake.spark) as store:
        orphans = find_orphans(rows, lake.dimensions(spec), store)
        return lake.quarantine(f"{spec.name}_orphans").replace(orphans)


def infer_members(
    lake: Lake, spec: HistoryDimension, rows: DataFrame, run_time: datetime
) -> DataFrame:
    """Insert and return a placeholder for each member in ``rows`` missing from the dimension.

    Run this before a fact load to keep facts that would otherwise be dropped. When the real member
    arrives, its load fills in the placeholder, so those facts pick up the actual attributes.
    """
    table = lake.gold(spec)
    return table.append(
        build_placeholder_versions(table.read(missing_ok=True), rows, spec, run_time)
    )


def stage_early_arriving_facts(
    lake: Lake, spec: Fact, rows: DataFrame, deliveries: DimensionRows
) -> tuple[DataFrame, DataFrame]:
    """Split early-arriving facts into released and parked rows, then write and return both.

    Released rows are ready to load; parked rows are still missing a dimension member.
    """
    released_table = lake.table("silver", f"{spec.name}_released")
    parked_table = lake.quarantine(f"{spec.name}_parked")
    with scratch(lake.spark) as store:
        early_facts = store(
            find_early_arriving_facts(rows, lake.dimensions(spec), deliveries, store)
        )
        released_rows, parked_rows = run_concurrently(
            lake.spark,
            partial(
                released_table.replace, early_facts.where(isnotnull("released_at"))
            ),
            partial(parked_table.replace, early_facts.where(isnull("released_at"))),
        )
    return released_rows, parked_rows


def _store_resolved(
    incoming: DataFrame, spec: Fact, store: Store
) -> tuple[DataFrame, int]:
    """Materialize the rows and return them with the total ``source_rows`` missing a surrogate key."""
    is_unresolved = ~all_not_null(spec.surrogate_keys)
    incoming, observation = observe_metrics(
        incoming, unresolved=sum_counts("source_rows", where=is_unresolved)
    )
    return store(incoming), observation.get["unresolved"]


def _build_merge_report(
    spec: Fact,
    inserted_at: Mapping[datetime, int],
    updated_count: int,
    unresolved_count: int,
) -> MergeReport:
    report = MergeReport(spec.name, inserted_at, updated_count, unresolved_count)
    summary = f"{report.inserted} inserted, {updated_count} updated, {unresolved_count} unresolved"
    log.info("%s: %s", spec.name, summary)
    return report
