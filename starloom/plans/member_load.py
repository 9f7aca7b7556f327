"""Load new members into an insert-only dimension from its feed's files.

The load is idempotent, so an interrupted run can simply be restarted.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql.functions import col, lit

from starloom.model import Dimension
from starloom.operators.conform import count_copies
from starloom.operators.members import find_new_members
from starloom.plans import intake
from starloom.plans.audit import audit_dimension
from starloom.plans.intake import LedgerEntry, LoadOptions, LoadReport
from starloom.session import observe_metrics, write_counting
from starloom.sources.filesystem import scratch
from starloom.sources.lake import Lake


def load_members(
    lake: Lake, spec: Dimension, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Load pending files into the silver snapshot, append new members, audit and record the load.

    Existing members are never updated, so late-arriving files are always accepted.
    """
    options = replace(options, allow_stale=True)
    return intake.run_loads(
        lake, spec.feed, options, partial(_load, lake, spec, options)
    )


def _load(
    lake: Lake, spec: Dimension, options: LoadOptions, files: list[LedgerEntry]
) -> LoadReport:
    typed_df = intake.read_typed_files(lake, spec.feed, files)
    table = lake.gold(spec)
    table.create_if_absent()
    distinct_df, observation = observe_metrics(
        count_copies(typed_df, "source_rows"), **intake.line_metrics(files, spec.feed)
    )
    with scratch(lake.spark) as store:
        distinct_df = intake.store_snapshot(lake, spec.feed, files, distinct_df, store)
        insert_metrics = write_counting(
            table.append,
            find_new_members(table.read(), distinct_df, spec),
            members=intake.sum_per_file(files, col("landed_at"), lit(1)),
        )
    audit = audit_dimension(lake, spec)
    files = intake.with_counts(
        files,
        **observation.get,
        added_rows=insert_metrics["members"],
        closed_rows=[0] * len(files),
    )
    files = intake.with_running_row_count(files, audit.sizes["rows"])
    return intake.record(lake, LoadReport(spec.feed.name, files, audit), options)
