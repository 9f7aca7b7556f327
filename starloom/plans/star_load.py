"""Run all file-based loads of a star schema in dependency order."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from starloom.functions.times import utc_now
from starloom.model import Dimension, Fact, HistoryDimension
from starloom.plans.fact_load import load_facts
from starloom.plans.history_load import load_history
from starloom.plans.intake import LoadOptions, LoadReport, NothingToLoadError
from starloom.plans.member_load import load_members
from starloom.session import run_concurrently
from starloom.sources.lake import Lake

log = logging.getLogger(__name__)


def load_table(lake: Lake, spec: Dimension | Fact, options: LoadOptions) -> LoadReport:
    """Dispatch to the load job for this table type."""
    if isinstance(spec, Fact):
        return load_facts(lake, spec, options)
    if isinstance(spec, HistoryDimension):
        return load_history(lake, spec, options)
    return load_members(lake, spec, options)


def load_star(
    lake: Lake, spec: Fact, options: LoadOptions = LoadOptions()
) -> list[LoadReport]:
    """Load the dimensions concurrently, then load the facts if all dimension loads succeed.

    All loads share one run timestamp. Returns one report per dimension, then the fact report.
    """
    options = replace(options, run_time=options.run_time or utc_now())

    def load_or_skip(table: Dimension | Fact) -> LoadReport:
        try:
            return load_table(lake, table, options)
        except NothingToLoadError as exc:
            log.info("Skipped %s: %s", table.name, exc)
            return LoadReport(table.feed.name)

    reports = run_concurrently(
        lake.spark, *(partial(load_or_skip, dim) for dim in spec.dimensions)
    )
    return [*reports, load_or_skip(spec)]
