"""Maintenance jobs for a stored star schema. Run them only when no load is writing to it."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from starloom.functions.columns import all_not_null
from starloom.functions.times import moment
from starloom.model import Dimension, Fact, HistoryDimension
from starloom.operators import repair
from starloom.operators.changes import apply_type1_edits
from starloom.operators.conform import drop_null_keys
from starloom.operators.facts import with_fact_counts
from starloom.operators.history import current_rows
from starloom.operators.joins import lookup
from starloom.plans.audit import IntegrityError, audit_dimension
from starloom.plans.fact_undo import restore_facts
from starloom.plans.history_load import recover_interrupted_load
from starloom.session import run_concurrently, write_counting
from starloom.sources import filesystem
from starloom.sources.lake import AUXILIARY_ZONES, Lake
from starloom.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Compaction:
    """File statistics before and after compaction, and the ``obsolete`` folders left to delete."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int
    obsolete: list[str]


def repair_history(lake: Lake, spec: HistoryDimension) -> DataFrame:
    """Repair a Type 2 dimension so each key has contiguous versions and one current row.

    Removed versions are quarantined. Returns the retained versions with ``mended`` and
    ``removed_rows``. These are also saved to ``checks/<dimension>_repair`` with their original
    end times and flags.
    """
    table = lake.gold(spec)
    original_df = table.read()
    repaired_df = lake.table("checks", f"{spec.name}_repair").replace(
        repair.repair_intervals(original_df, spec)
    )
    with filesystem.scratch(lake.spark) as store:
        removed_df = repair.find_removed_versions(original_df, repaired_df, spec, store)
        lake.quarantine(f"{spec.name}_removed").append(removed_df)
    table.replace(repaired_df)
    # Surrogate key collisions between members cannot be fixed here: facts reference those keys.
    if audit_dimension(lake, spec).faults["not_one_current"]:
        raise IntegrityError(
            f"{spec.name} still has keys without exactly one current row"
        )
    return repaired_df.select(*spec.columns, "mended", "removed_rows")


def apply_type1_updates(
    lake: Lake, spec: HistoryDimension, snapshot_df: DataFrame
) -> int:
    """Update untracked columns of current rows from the snapshot; return the updated row count.

    No versions are created and no keys change, so facts are unaffected.
    """
    table = lake.gold(spec)
    current_df = apply_type1_edits(current_rows(table.read()), snapshot_df, spec)
    return write_counting(table.advance, current_df, edited=count_if("edited"))[
        "edited"
    ]


def roll_back(
    lake: Lake, spec: Fact, restore_point: datetime
) -> dict[HistoryDimension, DataFrame]:
    """Roll back loads after ``restore_point`` and mark their files as pending again.

    Rebuilt, corrected and restated facts are restored to their earlier state. Facts are rolled
    back first to avoid orphaned foreign keys; rerun the job if it is interrupted. Insert-only
    dimensions keep their members. Returns the remaining versions of each Type 2 dimension, with
    ``reopened`` and the number of ``fact_rows`` that reference them.
    """
    restore_ts = moment(restore_point)
    facts_df = restore_facts(lake, spec, restore_point)
    remaining_versions = {}
    for dimension in spec.dimensions:
        if isinstance(dimension, HistoryDimension):
            # Recover first, or the next load would record files whose versions are removed below.
            recover_interrupted_load(lake, dimension)
            table = lake.gold(dimension)
            versions_df = repair.roll_back_history(table.read(), restore_point)
            table.replace(versions_df)
            remaining_versions[dimension] = with_fact_counts(
                versions_df, facts_df, dimension
            )
    ledger = lake.ledger()
    if ledger.exists():
        ledger.replace(ledger.read().where(col("processed_at") <= restore_ts))
    return remaining_versions


def rebind_facts(lake: Lake, spec: Fact, dimension: HistoryDimension) -> DataFrame:
    """Remap fact foreign keys to current dimension versions; return each fact with its outcome.

    The key mapping is saved to ``checks/<fact>_rebinding``.
    """
    table = lake.gold(spec)
    key_map_df = repair.build_current_key_map(lake.gold(dimension).read(), dimension)
    key_map_df = lake.table("checks", f"{spec.name}_rebinding").replace(key_map_df)
    remapped_df = repair.rebind_to_current(table.read(), key_map_df, dimension)
    table.replace(remapped_df)
    return remapped_df


def compact_table(table: Table) -> Compaction:
    """Compact a table into fewer files, grouped by partition, and delete the superseded files.

    Only folders written by this process are deleted, once the new files are live. Stop readers of
    the old files first. A rebuild cannot be rolled back after its earlier files are deleted.
    """
    stats_before = _file_stats(table)
    table.compact()
    obsolete = [
        path
        for path in table.superseded()
        if not filesystem.remove_owned_folder(table.spark, path)
    ]
    compaction = Compaction(*stats_before, *_file_stats(table), obsolete)
    log.info("%s: %s", table.path, compaction)
    return compaction


def compact_lake(lake: Lake, spec: Fact) -> list[str]:
    """Compact the star schema tables, the ledger and all appended tables into one load each.

    Nothing is deleted. Returns the folders that are safe to delete once their readers have
    finished and any interrupted load or stream has been rerun.
    """
    ledger = lake.ledger()
    core_tables = [
        table for table in (*map(lake.gold, spec.tables), ledger) if table.exists()
    ]
    aux_tables = [
        table for table in lake.tables_in(*AUXILIARY_ZONES) if table.path != ledger.path
    ]
    appended_tables = [table for table in aux_tables if table.has_new_appends()]
    run_concurrently(
        lake.spark, *(table.compact for table in (*core_tables, *appended_tables))
    )
    stored_tables = lake.tables_in("gold", *AUXILIARY_ZONES)
    return [folder for table in stored_tables for folder in table.superseded()]


def rekey_star(source: Lake, target: Lake, spec: Fact) -> DataFrame:
    """Copy a star schema and its ledger to ``target`` with deterministic surrogate keys.

    ``source`` is not modified. The three tables cannot be rekeyed atomically, so readers switch
    lakes after the job completes. Old-to-new key mappings are saved to
    ``control/<dimension>_key_map``, and rows without a new key are quarantined. Returns every
    fact with its old keys and each ``new_<key>``.
    """
    facts_df = source.gold(spec).read()
    key_maps = run_concurrently(
        target.spark,
        *(partial(_rekey_dimension, source, target, dim) for dim in spec.dimensions),
    )
    mapped_df = facts_df
    for key, key_map_df in zip(spec.surrogate_keys, key_maps):
        mapped_df = lookup(mapped_df, key_map_df, [key], "left", keys_from=facts_df)
    new_keys = {key: f"new_{key}" for key in spec.surrogate_keys}
    mapped_df = mapped_df.select(*spec.columns, *new_keys.values())
    has_all_keys = all_not_null(new_keys.values())
    rekeyed_df = mapped_df.where(has_all_keys).withColumns(
        {key: col(new) for key, new in new_keys.items()}
    )
    run_concurrently(
        target.spark,
        partial(target.gold(spec).replace, rekeyed_df),
        partial(
            target.quarantine(f"{spec.name}_unkeyed").replace,
            mapped_df.where(~has_all_keys),
        ),
    )
    if source.ledger().exists():
        target.ledger().replace(source.ledger().read())
    return mapped_df


def _file_stats(table: Table) -> tuple[int, int]:
    """Return the number of data files in a table and their total size in bytes."""
    files = [filesystem.literal(unquote(path)) for path in table.read().inputFiles()]
    if not files:
        return 0, 0
    return (
        len(files),
        table.spark.read.load(files, "binaryFile").agg(F.sum("length")).first()[0],
    )


def _rekey_dimension(source: Lake, target: Lake, spec: Dimension) -> DataFrame:
    dimension_df = source.gold(spec).read()
    rekeyed_df = drop_null_keys(dimension_df, spec.keys).withColumn(
        spec.surrogate_key, repair.deterministic_key(spec)
    )
    null_key_df = dimension_df.where(~all_not_null(spec.keys))
    map_table = target.table("control", f"{spec.name}_key_map")
    key_map_df, *_ = run_concurrently(
        target.spark,
        partial(map_table.replace, repair.build_rekey_map(dimension_df, spec)),
        partial(target.gold(spec).replace, rekeyed_df),
        partial(target.quarantine(f"{spec.name}_unkeyed").replace, null_key_df),
    )
    return key_map_df
