"""Jobs that deduplicate a stored star schema. Run them only while no load is writing to it.

Fact foreign keys are remapped before dimension rows are deleted, so facts are never orphaned and an
interrupted job can be rerun. Each row's merge result is written to ``checks/<dimension>_merges``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull

from starloom.functions.columns import sum_counts
from starloom.model import Dimension, Fact, HistoryDimension, Store
from starloom.operators import consolidate
from starloom.operators.checks import find_invalid_histories
from starloom.operators.facts import with_fact_counts
from starloom.plans.audit import IntegrityError
from starloom.session import write_counting
from starloom.sources.filesystem import scratch
from starloom.sources.lake import Lake

log = logging.getLogger(__name__)


def remove_redundant_versions(
    lake: Lake, spec: Fact, dimension: HistoryDimension
) -> int:
    """Remove versions with no attribute changes and return the number removed."""
    versions = lake.gold(dimension).read()
    if not find_invalid_histories(versions, dimension).isEmpty():
        raise IntegrityError(
            f"{dimension.name} has to be repaired before it can be squashed"
        )
    with scratch(lake.spark) as store:
        merges = consolidate.merge_unchanged_versions(versions, dimension)
        return _merge_rows(lake, spec, dimension, merges, store)


def merge_misspelt_members(lake: Lake, spec: Fact, dimension: Dimension) -> int:
    """Deduplicate members, keeping the most used spelling; return the number of variants merged."""
    members = lake.gold(dimension).read().distinct()
    with scratch(lake.spark) as store:
        member_usage = store(
            with_fact_counts(members, lake.gold(spec).read(), dimension)
        )
        return _merge_rows(
            lake,
            spec,
            dimension,
            consolidate.merge_duplicate_members(member_usage, dimension),
            store,
        )


def drop_reloaded_facts(lake: Lake, spec: Fact) -> int:
    """Keep the most recently loaded fact per grain key and return the number of rows removed."""
    deduplicated = consolidate.deduplicate_facts(lake.star(spec), spec)
    counts = write_counting(
        lake.gold(spec).replace, deduplicated, removed=sum_counts("removed_rows")
    )
    log.info("Removed %d reloaded rows from %s", counts["removed"], spec.name)
    return counts["removed"]


def _merge_rows(
    lake: Lake, spec: Fact, dimension: Dimension, merges: DataFrame, store: Store
) -> int:
    merges_table = lake.table("checks", f"{dimension.name}_merges")
    fact_table = lake.gold(spec)
    merged_count = write_counting(
        merges_table.replace, merges, merged=count("merged_into")
    )["merged"]
    merges = merges_table.read()
    # Materialize the retired keys so Spark knows they are small and broadcasts them (no shuffle).
    retired_keys = store(consolidate.get_retired_keys(merges, dimension))
    if not retired_keys.isEmpty():
        fact_table.replace(
            consolidate.remap_fact_keys(fact_table.read(), retired_keys, dimension)
        )
    lake.gold(dimension).replace(merges.where(isnull("merged_into")))
    log.info("Merged %d rows of %s into others", merged_count, dimension.name)
    return merged_count
