"""Streaming job that appends records to a fact table as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.columns import all_not_null
from starloom.functions.times import utc_now
from starloom.model import Fact
from starloom.operators.conform import conform, drop_null_keys
from starloom.operators.facts import to_fact_schema, loadable_rows, resolve_keys
from starloom.operators.joins import narrow_to, find_new_rows
from starloom.session import run_concurrently
from starloom.sources.filesystem import scratch
from starloom.sources.lake import Lake
from starloom.streaming.runner import Source, start_feed_stream


def stream_facts(
    lake: Lake, spec: Fact, source: Source, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated facts; quarantine those with unresolved keys in ``<fact>_unresolved``.

    Records are deduplicated against the fact table itself, so duplicates are caught however late
    they arrive, without keeping a copy of the table as streaming state. Each micro-batch reads
    only the partitions it references.
    """
    table = lake.gold(spec)
    table.create_if_absent()
    quarantine = lake.quarantine(f"{spec.name}_unresolved")
    record_cols = [*spec.surrogate_keys, *spec.details, *spec.values]

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        incoming_df = conform(batch_df, spec.feed)
        dimensions = {
            dimension: narrow_to(
                loadable_rows(dim_df, dimension), incoming_df, dimension.keys
            )
            for dimension, dim_df in lake.dimensions(spec).items()
        }
        with scratch(lake.spark) as materialize:
            resolved_df = materialize(resolve_keys(incoming_df, dimensions))
            unresolved_df = resolved_df.where(~all_not_null(spec.surrogate_keys))
            valid_df = drop_null_keys(resolved_df, spec.surrogate_keys).select(
                *record_cols
            )
            existing_df = table.read_for(valid_df).select(*record_cols)
            new_df = find_new_rows(
                valid_df, existing_df, spec.surrogate_keys, distinct=True
            )
            run_concurrently(
                lake.spark,
                partial(table.append, to_fact_schema(new_df, spec, utc_now()), label),
                partial(quarantine.append, unresolved_df, label),
            )

    return start_feed_stream(lake, spec.name, spec.feed, source, ingest_batch, every)
