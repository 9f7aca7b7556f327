"""Load a feed's files into a fact table by full rebuild or incremental merge.

Readers see the old facts until the write completes, and only then are the files recorded in the
ledger. An interrupted run can safely be restarted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql.functions import lit

from starloom.model import Fact
from starloom.operators.checks import key_counts
from starloom.operators.facts import loadable_keys
from starloom.operators.skew import fits_broadcast
from starloom.plans import fact_updates, intake
from starloom.plans.audit import audit_facts
from starloom.plans.intake import FactMode, LedgerEntry, LoadOptions, LoadReport
from starloom.session import observe_metrics
from starloom.sources.filesystem import scratch
from starloom.sources.lake import Lake


def load_facts(
    lake: Lake, spec: Fact, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Load pending files into the silver snapshot, resolve keys, then write and audit the facts.

    In rebuild mode, a backlog runs the full job once per file. A merge needs every file, so it
    always processes the backlog, including late files, which insert facts but never update them.
    Multiple files are merged in one write, with the same rows and timestamps as sequential merges.
    """
    if options.fact_mode is FactMode.REBUILD:
        options = replace(options, files_per_load=1)
    else:
        options = replace(options, backlog=True, allow_stale=True)
    is_backlog_rebuild = options.backlog and options.fact_mode is FactMode.REBUILD
    with _cache_dimension_keys(lake, spec) if is_backlog_rebuild else nullcontext():
        return intake.run_loads(
            lake, spec.feed, options, partial(_load, lake, spec, options)
        )


@contextmanager
def _cache_dimension_keys(lake: Lake, spec: Fact) -> Iterator[None]:
    """Cache the keys of large dimensions so that rebuilds and audits shuffle them only once.

    Spark matches a cached DataFrame by its logical plan, which includes the dimension's paths, so a
    dimension that is written to in the meantime is read again from storage.
    """
    with ExitStack() as stack:
        for dimension in spec.dimensions:
            dimension_df = lake.gold(dimension).read(missing_ok=True)
            for keys in (
                loadable_keys(dimension_df, dimension),
                key_counts(dimension_df, dimension),
            ):
                if not fits_broadcast(keys):
                    stack.callback(keys.persist().unpersist)
        yield


def _load(
    lake: Lake, spec: Fact, options: LoadOptions, files: list[LedgerEntry]
) -> LoadReport:
    lines, line_counts = observe_metrics(
        intake.read_typed_files(lake, spec.feed, files).withColumn(
            "source_rows", lit(1)
        ),
        **intake.line_metrics(files, spec.feed),
    )
    with scratch(lake.spark) as store:
        rows = intake.store_snapshot(
            lake, spec.feed, files, lines.drop("source_rows"), store
        )
        if options.fact_mode is FactMode.REBUILD:
            merge_report = fact_updates.rebuild_facts(
                lake, spec, rows, files[0].processed_at
            )
        elif options.fact_mode is FactMode.UPSERT and not files[0].is_late:
            merge_report = fact_updates.upsert_facts(lake, spec, rows, None)
        else:
            merge_report = fact_updates.append_new_facts(lake, spec, rows, None)
    audit = audit_facts(lake, spec)
    inserted_counts = [
        merge_report.inserted_at.get(file.processed_at, 0) for file in files
    ]
    files = intake.with_counts(files, **line_counts.get, added_rows=inserted_counts)
    files = intake.with_running_row_count(files, audit.sizes["fact_rows"])
    return intake.record(lake, LoadReport(spec.feed.name, files, audit), options)
