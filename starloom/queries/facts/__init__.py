"""Fact queries: surrogate key lookups, merges into the fact table and load reconciliation."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, size, when

from starloom.functions.times import mid_year
from starloom.model import Dimension, Store
from starloom.operators import fact_merge
from starloom.operators.as_of import join_as_of
from starloom.operators.conform import drop_null_keys
from starloom.operators.facts import build_facts, join_dimensions, resolve_keys
from starloom.operators.star import Star
from starloom.plans import fact_updates, maintenance
from starloom.plans.history_load import merge_batch
from starloom.quality.lookups import reconcile_files
from starloom.queries import RUN_TIME
from starloom.sources.extract import Extract
from starloom.sources.filesystem import materialize
from starloom.sports import (
    ATHLETES,
    CONTEST,
    DIM_ATHLETE,
    DIM_GAMES,
    FACT_RESULTS,
    RESULTS,
)


def fact_incremental_append(
    spark: SparkSession, folder: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the fact table after appending only new results."""
    extract = Extract(spark, folder)
    lake = extract.new_lake(*FACT_RESULTS.tables)
    fact_updates.append_new_facts(lake, FACT_RESULTS, extract.typed(RESULTS), load_time)
    return lake.gold(FACT_RESULTS).read()


def fact_upsert_corrections(
    spark: SparkSession, folder: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the fact table after upserting results, using the latest source medal for each."""
    extract = Extract(spark, folder)
    lake = extract.new_lake(*FACT_RESULTS.tables)
    fact_updates.upsert_facts(lake, FACT_RESULTS, extract.typed(RESULTS), load_time)
    return lake.gold(FACT_RESULTS).read()


def fact_contest_restatement(
    spark: SparkSession, folder: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the fact table after restating each contest in the feed, deleting omitted results."""
    extract = Extract(spark, folder)
    lake = extract.new_lake(*FACT_RESULTS.tables)
    fact_updates.restate_scopes(
        lake, FACT_RESULTS, extract.typed(RESULTS), CONTEST, load_time
    )
    return lake.gold(FACT_RESULTS).read()


def fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the results that a load would drop and report which lookup failed."""
    extract = Extract(spark, folder)
    lake = extract.new_lake(*FACT_RESULTS.dimensions)
    results_df = extract.typed(RESULTS)
    return fact_updates.quarantine_orphans(lake, FACT_RESULTS, results_df).drop(
        "landed_at"
    )


def fact_orphan_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Stage early-arriving results and release them once their athlete and games have arrived."""
    extract = Extract(spark, folder)
    lake = extract.new_lake(*FACT_RESULTS.dimensions)
    dimension_sources = {
        spec: extract.typed(spec.feed) for spec in FACT_RESULTS.dimensions
    }
    released_df, pending_df = fact_updates.stage_early_arriving_facts(
        lake, FACT_RESULTS, extract.typed(RESULTS), dimension_sources
    )
    missing_dimensions = col("waited_for")
    label = when(size(missing_dimensions) > 1, "both").otherwise(missing_dimensions[0])
    return (
        released_df.unionByName(pending_df)
        .withColumn("waited_for", label)
        .drop("file_name")
    )


def facts_of_inferred_athletes(
    spark: SparkSession, folder: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Load results using inferred members for unknown athletes, then load athletes a day later.

    Returns the results that reference inferred members, with their final athlete attributes.
    """
    extract = Extract(spark, folder)
    lake = extract.new_lake(*FACT_RESULTS.tables)
    results_df = extract.typed(RESULTS)
    inferred_df = fact_updates.infer_members(lake, DIM_ATHLETE, results_df, load_time)
    fact_updates.append_new_facts(lake, FACT_RESULTS, results_df, load_time)
    merge_batch(
        lake, DIM_ATHLETE, extract.typed(ATHLETES), load_time + timedelta(days=1)
    )
    dimensions = dict(lake.dimensions(FACT_RESULTS))
    dimensions[DIM_ATHLETE] = dimensions[DIM_ATHLETE].join(
        inferred_df, "athlete_sk", "left_semi"
    )
    joined_df = Star(lake.gold(FACT_RESULTS).read(), dimensions).joined()
    return joined_df.select(*RESULTS.columns, "load_ts", *DIM_ATHLETE.attributes)


def fact_as_of_binding(
    spark: SparkSession, folder: str, store: Store = materialize
) -> DataFrame:
    """Join each result to the athlete version valid in the year of the games, not at load time."""
    extract = Extract(spark, folder)
    results_df = extract.typed(RESULTS).drop("landed_at")
    tie_break = ["athlete_sk", "weight", "height"]
    versions = extract.gold(DIM_ATHLETE)
    as_of_time = mid_year(col("year"))
    joined_df = join_as_of(
        results_df, versions, DIM_ATHLETE, as_of_time, tie_break, store
    )
    return joined_df.select(
        *results_df.columns, "athlete_sk", "effective_from", "height", "weight"
    )


def fact_rebind_current(spark: SparkSession, folder: str) -> DataFrame:
    """Remap stored facts to current athlete versions without reading the raw results."""
    lake = Extract(spark, folder).new_lake(DIM_ATHLETE, FACT_RESULTS)
    return maintenance.rebind_facts(lake, FACT_RESULTS, DIM_ATHLETE)


def fact_rebuild_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count results per games that the next rebuild would add, remove, correct or leave as is."""
    extract = Extract(spark, folder)
    dimensions = extract.dimensions(FACT_RESULTS)
    existing_df = fact_merge.with_business_keys(
        extract.gold(FACT_RESULTS), dimensions, "inner"
    )
    resolved_df = resolve_keys(extract.newest_waiting(RESULTS), dimensions)
    incoming_df = drop_null_keys(resolved_df, FACT_RESULTS.surrogate_keys)
    change_types = ("added", "removed", "corrected", "unchanged")
    counts = [
        count_if(col("change") == change).alias(change) for change in change_types
    ]
    return (
        fact_merge.compare_facts(existing_df, incoming_df, FACT_RESULTS)
        .groupBy("games_sk")
        .agg(*counts)
    )


def medal_correction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every change to a result's medal between successive batches, including reversals."""
    return fact_merge.build_correction_log(
        Extract(spark, folder).typed(RESULTS), FACT_RESULTS
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many rows of each results file would load and where the rest are dropped."""
    extract = Extract(spark, folder)
    return reconcile_files(
        extract.typed(RESULTS), FACT_RESULTS, extract.dimensions(FACT_RESULTS)
    )


def results_with_athlete_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return results that match a current athlete version, with its surrogate key."""
    return _resolve_dimension_key(Extract(spark, folder), DIM_ATHLETE)


def results_with_games_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return results that match a games dimension member, with its surrogate key."""
    return _resolve_dimension_key(Extract(spark, folder), DIM_GAMES)


def facts_from_feed(
    spark: SparkSession, folder: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Build facts from the entire results feed as a single batch."""
    extract = Extract(spark, folder)
    dimensions = extract.dimensions(FACT_RESULTS)
    return build_facts(extract.typed(RESULTS), FACT_RESULTS, dimensions, load_time)


def _resolve_dimension_key(extract: Extract, spec: Dimension) -> DataFrame:
    matched_df = join_dimensions(extract.typed(RESULTS), {spec: extract.gold(spec)})
    return matched_df.select("file_name", *RESULTS.columns, spec.surrogate_key)
