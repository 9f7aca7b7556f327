"""Build gold tables from scratch in a fixed number of passes, regardless of batch count."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from starloom.functions.columns import all_not_null
from starloom.functions.file_names import written_at
from starloom.functions.keys import member_key
from starloom.functions.times import min_timestamp, reverse_time_key, moment
from starloom.model import Dimension, Fact, Feed, HistoryDimension, Store
from starloom.operators import history
from starloom.operators.as_of import join_as_of
from starloom.operators.conform import deduplicate_by_key, union_all
from starloom.operators.facts import build_facts
from starloom.operators.joins import lookup, sparse_lookup
from starloom.operators.members import build_members
from starloom.operators.skew import count_keys
from starloom.plans.audit import Audit, audit_dimension, audit_star
from starloom.session import run_concurrently, create_local_df
from starloom.sources.filesystem import scratch
from starloom.sources.lake import Lake
from starloom.sources.ledger import LEDGER_COLUMNS

FeedRows = Mapping[Feed, DataFrame]
"""Mapping from each feed of a star schema to its typed rows."""


def backfill_history(
    lake: Lake, spec: HistoryDimension, changes_df: DataFrame, valid_time: Column
) -> DataFrame:
    """Rebuild a Type 2 dimension from ``changes_df``, then audit and return it."""
    stored_df = lake.gold(spec).replace(
        history.build_history(changes_df, spec, valid_time)
    )
    audit_dimension(lake, spec).require_passed()
    return stored_df


def restate_by_modified_time(
    lake: Lake, spec: HistoryDimension, changes_df: DataFrame
) -> DataFrame:
    """Rebuild a Type 2 dimension with versions ordered by source file write time.

    Late or resent files produce historical versions instead of becoming current. Files without a
    timestamp in their name fall back to their arrival time. Returns the versions with ``known_at``
    and ``arrived_late``, and saves them to the ``<dimension>_arrivals`` mart.
    """
    with scratch(lake.spark) as store:
        file_names_df = changes_df.select("file_name").distinct()
        file_times_df = store(
            file_names_df.withColumn("written_at", written_at(col("file_name")))
        )
        timestamped_df = lookup(changes_df, file_times_df, ["file_name"], "left")
        valid_time = coalesce("written_at", "landed_at")
        versions_df = history.restate_history(
            timestamped_df, spec, valid_time, col("landed_at")
        )
        stored_df = lake.table("marts", f"{spec.name}_arrivals").replace(versions_df)
    lake.gold(spec).replace(stored_df)
    audit_dimension(lake, spec, intervals=True).require_passed()
    return stored_df


def build_star(
    lake: Lake, spec: Fact, batches: FeedRows, run_time: datetime
) -> list[Audit]:
    """Load one initial batch per feed into an empty lake and audit the star schema."""
    _require_empty(lake, spec)

    def build_initial_rows(dimension: Dimension) -> DataFrame:
        batch_df = batches[dimension.feed]
        if isinstance(dimension, HistoryDimension):
            return history.build_initial_versions(
                history.snapshot(batch_df, dimension), dimension, run_time
            )
        return build_members(batch_df, dimension)

    run_concurrently(
        lake.spark,
        *(
            partial(lake.gold(dim).replace, build_initial_rows(dim))
            for dim in spec.dimensions
        ),
    )
    lake.gold(spec).replace(
        build_facts(batches[spec.feed], spec, lake.dimensions(spec), run_time)
    )
    return audit_star(lake, spec)


def replay_star(lake: Lake, spec: Fact, feed_rows: FeedRows) -> list[Audit]:
    """Build the star schema in an empty lake as if every batch had been loaded on arrival.

    Dimensions load before facts with the same arrival time. Facts are insert-only: each comes from
    the first batch in which its dimension keys resolve, and references the versions in effect at
    that time.
    """
    _require_empty(lake, spec)
    replay_jobs = [
        partial(_replay_dimension, lake, dim, feed_rows) for dim in spec.dimensions
    ]
    run_concurrently(lake.spark, *replay_jobs)
    with scratch(lake.spark) as store:
        facts_df = store(_first_resolvable_facts(spec, feed_rows, store))
        for dimension in spec.dimensions:
            if isinstance(dimension, HistoryDimension):
                versions_df, key_cols = lake.gold(dimension).read(), [
                    dimension.surrogate_key
                ]
                facts_df = join_as_of(
                    facts_df, versions_df, dimension, col("load_ts"), key_cols, store
                )
                facts_df = facts_df.drop("effective_from")
            else:
                facts_df = facts_df.withColumn(
                    dimension.surrogate_key, member_key(dimension.keys)
                )
        lake.gold(spec).replace(facts_df)

    audits = [audit.require_passed() for audit in audit_star(lake, spec)]
    entries = [
        _build_ledger_entries(lake, feed, feed_df)
        for feed, feed_df in feed_rows.items()
    ]
    lake.ledger().append(
        union_all([create_local_df(lake.spark, LEDGER_COLUMNS), *entries])
    )
    return audits


def _require_empty(lake: Lake, spec: Fact) -> None:
    for table in map(lake.gold, spec.tables):
        if table.exists():
            raise FileExistsError(
                f"A new star needs an empty lake, but there is {table.path}"
            )


def _replay_dimension(lake: Lake, spec: Dimension, feed_rows: FeedRows) -> None:
    feed_df = feed_rows[spec.feed]
    if isinstance(spec, HistoryDimension):
        lake.gold(spec).replace(history.build_history(feed_df, spec, col("landed_at")))
    else:
        lake.gold(spec).replace(build_members(feed_df, spec))


def _first_resolvable_facts(spec: Fact, feed_rows: FeedRows, store: Store) -> DataFrame:
    """Return each fact's earliest resolvable record, with its arrival time as ``load_ts``."""
    facts_df = feed_rows[spec.feed]
    member_keys = [key for dimension in spec.dimensions for key in dimension.keys]
    fact_keys_df = store(
        count_keys(facts_df, member_keys, landed_at=F.min("landed_at"))
    )
    # Members that arrived no later than the earliest fact can be treated as always known.
    is_late = F.min("landed_at") > moment(
        fact_keys_df.agg(F.min("landed_at")).first()[0]
    )
    known_since = (
        when(is_late, F.min("landed_at"))
        .otherwise(min_timestamp())
        .alias("_known_since")
    )
    for dimension in spec.dimensions:
        members_df = feed_rows[dimension.feed].groupBy(*dimension.keys).agg(known_since)
        facts_df = sparse_lookup(
            facts_df,
            members_df,
            dimension.keys,
            min_timestamp(),
            store,
            keys_from=fact_keys_df,
        )
        facts_df = facts_df.where(col("_known_since") <= col("landed_at")).drop(
            "_known_since"
        )
    candidates_df = facts_df.select(
        *spec.natural_grain,
        reverse_time_key(col("landed_at")).alias("_priority"),
        *spec.values,
        col("landed_at").alias("load_ts"),
    )
    return deduplicate_by_key(candidates_df, spec.natural_grain).drop("_priority")


def _build_ledger_entries(lake: Lake, feed: Feed, feed_df: DataFrame) -> DataFrame:
    """Build one ledger entry per file, including listed files that have no rows."""
    flagged_df = feed_df.select(
        "file_name",
        col("landed_at").alias("modified_at"),
        all_not_null(feed.keys).alias("keyed"),
    )
    return (
        union_all([flagged_df, lake.listing(feed)])
        .groupBy("file_name")
        .agg(
            F.max("modified_at").alias("processed_at"),
            F.max("modified_at").alias("modified_at"),
            count("keyed").alias("raw_rows"),
            count_if(~col("keyed")).alias("rejected_rows"),
        )
    )
