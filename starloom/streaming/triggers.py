"""Event-driven loading: a file landing in the raw folder triggers its feed's batch job.

The streams carry only file names and act as triggers. The ledger determines what to load, as in a
scheduled run, so repeated triggers are idempotent and event-driven and scheduled runs can
alternate on the same lake.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.model import Dimension, Fact
from starloom.plans.intake import LoadOptions
from starloom.plans.star_load import load_table
from starloom.sources.deliveries import stream_deliveries
from starloom.sources.lake import Lake
from starloom.streaming.runner import start_stream

log = logging.getLogger(__name__)


def watch_raw_folder(
    lake: Lake,
    spec: Fact,
    options: LoadOptions = LoadOptions(),
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start one stream per feed of a star schema. A failed feed does not stop the others.

    Files that land between triggers are processed as a backlog: each is read, counted and
    recorded, producing the same tables as running a separate job per file.
    """
    options = replace(options, backlog=True)
    dimension_queries = [
        _watch_feed(lake, dimension, options, every) for dimension in spec.dimensions
    ]
    return [
        *dimension_queries,
        _watch_feed(lake, spec, options, every, after=dimension_queries),
    ]


def _watch_feed(
    lake: Lake,
    spec: Dimension | Fact,
    options: LoadOptions,
    every: str | None,
    after: Sequence[StreamingQuery] = (),
) -> StreamingQuery:
    def run_job(batch_df: DataFrame, label: str) -> None:
        for query in after:
            _await_pending_files(query)
        load_table(lake, spec, options)

    arrivals_df = stream_deliveries(lake.spark, lake.raw_folder, spec.feed).files
    return start_stream(
        lake, f"{spec.feed.name}_arrivals", arrivals_df, run_job, every=every
    )


def _await_pending_files(query: StreamingQuery) -> None:
    """Wait for pending dimension files to load so that facts can resolve their surrogate keys."""
    try:
        query.processAllAvailable()
    except StreamingQueryException:
        log.exception(
            "A dimension feed has failed; facts are resolved against what is stored"
        )
