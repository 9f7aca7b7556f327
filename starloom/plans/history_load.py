"""Incrementally load an SCD Type 2 dimension from its feed's files.

Merging the same files twice would create duplicate versions, so a load writes three tables in a
fixed order under one label: the journal (files and timestamps), the dimension, then the ledger.
After an interruption, a label in the dimension but not the ledger marks a load that only needs to
be recorded. A label found only in the journal means nothing changed and the files are still pending.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from starloom.model import HistoryDimension, Store
from starloom.operators import history
from starloom.operators.conform import deduplicate_by_key, drop_null_keys, union_all
from starloom.operators.skew import find_hot_keys, repartition_by_keys
from starloom.operators.timeline import Timeline
from starloom.plans import intake
from starloom.plans.audit import audit_dimension
from starloom.plans.intake import LedgerEntry, LoadOptions, LoadReport
from starloom.session import observe_metrics, write_counting
from starloom.sources.filesystem import scratch
from starloom.sources.lake import Lake
from starloom.sources.ledger import LEDGER_COLUMNS
from starloom.sources.tables import Table


def load_history(
    lake: Lake, spec: HistoryDimension, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Load pending files into the silver snapshot, merge them, audit and update the ledger."""
    resumed = recover_interrupted_load(lake, spec, options)
    return intake.run_loads(
        lake, spec.feed, options, partial(_load, lake, spec, options), resumed
    )


def merge_batch(
    lake: Lake,
    spec: HistoryDimension,
    batch: DataFrame,
    run_time: datetime,
    label: str | None = None,
) -> None:
    """Merge typed rows that did not come from the raw folder, as one batch at ``run_time``."""
    table = lake.gold(spec)
    with scratch(lake.spark) as store:
        versions = history.build_initial_versions(
            store(history.snapshot(batch, spec)), spec, run_time
        )
        current = history.current_rows(table.read(missing_ok=True))
        table.advance(history.merge_versions(current, versions, spec), label)


def recover_interrupted_load(
    lake: Lake, spec: HistoryDimension, options: LoadOptions = LoadOptions()
) -> LoadReport | None:
    """Finalize the last load if it wrote the dimension but did not update the ledger."""
    journal = _journal_table(lake, spec)
    journal_loads = journal.loads()
    if not journal_loads:
        return None
    label = journal_loads[-1].label
    written_rows = lake.gold(spec).written_as(label)
    if written_rows is None or lake.ledger().written_as(label) is not None:
        return None
    lake.gold(spec).refresh_views()
    files = [LedgerEntry(**row.asDict()) for row in journal.read().collect()]
    files.sort(key=lambda file: file.processed_at)
    metrics = written_rows.agg(
        *(metric.alias(name) for name, metric in _version_metrics(files).items())
    )
    return _finalize_load(lake, spec, options, files, metrics.first().asDict(), label)


def _load(
    lake: Lake, spec: HistoryDimension, options: LoadOptions, files: list[LedgerEntry]
) -> LoadReport:
    label = uuid.uuid4().hex
    lines = intake.read_typed_files(lake, spec.feed, files)
    table = lake.gold(spec)
    table.create_if_absent()
    with scratch(lake.spark) as store:
        ingest = _ingest_file if len(files) == 1 else _ingest_backlog
        versions, line_counts = ingest(lake, spec, files, lines, store)
        files = intake.with_counts(files, **line_counts.get)
        _journal_table(lake, spec).replace(intake.entries_to_df(lake, files), label)
        merged = history.merge_versions(
            history.current_rows(table.read()), versions, spec
        )
        metrics = write_counting(
            partial(table.advance, label=label), merged, **_version_metrics(files)
        )
    return _finalize_load(lake, spec, options, files, metrics, label)


def _ingest_file(
    lake: Lake,
    spec: HistoryDimension,
    files: Sequence[LedgerEntry],
    lines: DataFrame,
    store: Store,
) -> tuple[DataFrame, Observation]:
    """Write the snapshot of a single file; return its versions and observed ``line_metrics``."""
    deduplicated, line_counts = observe_metrics(
        deduplicate_by_key(
            lines, [*spec.keys, "landed_at"], spec.precedence, source_rows=count("*")
        ),
        **intake.line_metrics(files, spec.feed),
    )
    members = drop_null_keys(deduplicated, spec.keys).drop("source_rows")
    members = intake.store_snapshot(lake, spec.feed, files, members, store)
    return (
        history.build_initial_versions(members, spec, files[0].processed_at),
        line_counts,
    )


def _ingest_backlog(
    lake: Lake,
    spec: HistoryDimension,
    files: Sequence[LedgerEntry],
    lines: DataFrame,
    store: Store,
) -> tuple[DataFrame, Observation]:
    """Like ``_ingest_file``, for multiple files. Deduplication and versioning share one shuffle."""
    lines, line_counts = observe_metrics(
        lines.withColumn("source_rows", lit(1)), **intake.line_metrics(files, spec.feed)
    )
    valid_rows = store(drop_null_keys(lines, spec.keys).drop("source_rows"))
    # A key has at most one row per file, so no history is long enough to need slicing.
    timeline = Timeline(spec.keys, ["effective_from"])

    def mark_versions(rows: DataFrame) -> DataFrame:
        members = deduplicate_by_key(rows, [*spec.keys, "landed_at"], spec.precedence)
        candidate_versions = members.withColumn("effective_from", col("landed_at"))
        return history.derive_versions(
            candidate_versions, spec, timeline, keep_repeats=True
        )

    repartitioned_dfs = repartition_by_keys(
        valid_rows, spec.keys, find_hot_keys(valid_rows, spec.keys).heavy
    )
    marked_rows = union_all(map(mark_versions, repartitioned_dfs))
    marked_rows = intake.store_snapshot(lake, spec.feed, files, marked_rows, store)
    return marked_rows.where(isnotnull("is_first")), line_counts


def _version_metrics(files: Sequence[LedgerEntry]) -> dict[str, Column]:
    """Build aggregates over a load's output: versions opened and closed per file, and current rows."""
    closed_at = when(~col("is_current"), col("effective_to"))
    return {
        "opened": intake.sum_per_file(files, col("effective_from"), lit(1)),
        "closed": intake.sum_per_file(files, closed_at, lit(1)),
        "current": count_if("is_current"),
    }


def _finalize_load(
    lake: Lake,
    spec: HistoryDimension,
    options: LoadOptions,
    files: Sequence[LedgerEntry],
    metrics: Mapping[str, Any],
    label: str,
) -> LoadReport:
    files = intake.with_counts(
        files, added_rows=metrics["opened"], closed_rows=metrics["closed"]
    )
    files = intake.with_running_row_count(files, metrics["current"])
    report = LoadReport(spec.feed.name, files, audit_dimension(lake, spec))
    return intake.record(lake, report, options, label)


def _journal_table(lake: Lake, spec: HistoryDimension) -> Table:
    return lake.table("control", f"{spec.name}_journal", LEDGER_COLUMNS)
