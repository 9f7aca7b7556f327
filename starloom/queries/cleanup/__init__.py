"""Cleanup jobs that fix issues found in a stored star schema by the checks and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.model import Dimension
from starloom.operators.facts import with_fact_counts
from starloom.operators.history import latest_snapshot
from starloom.plans import consolidation, maintenance
from starloom.sources.extract import Extract
from starloom.sources.lake import Lake
from starloom.sports import ATHLETES, DIM_ATHLETE, DIM_GAMES, FACT_RESULTS


def edited_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the athlete dimension after SCD Type 1 updates to name, sex and birth year."""
    extract = Extract(spark, folder)
    lake = extract.new_lake(DIM_ATHLETE)
    source_df = latest_snapshot(extract.typed(ATHLETES), DIM_ATHLETE)
    maintenance.apply_type1_updates(lake, DIM_ATHLETE, source_df)
    return lake.gold(DIM_ATHLETE).read()


def squashed_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the athlete history, drop redundant versions and return it with fact counts."""
    lake = Extract(spark, folder).new_lake(DIM_ATHLETE, FACT_RESULTS)
    maintenance.repair_history(lake, DIM_ATHLETE)
    consolidation.remove_redundant_versions(lake, FACT_RESULTS, DIM_ATHLETE)
    return _with_fact_counts(lake, DIM_ATHLETE)


def merged_games(spark: SparkSession, folder: str) -> DataFrame:
    """Merge misspelt games into the most used spelling and return all games with fact counts."""
    lake = Extract(spark, folder).new_lake(DIM_GAMES, FACT_RESULTS)
    consolidation.merge_misspelt_members(lake, FACT_RESULTS, DIM_GAMES)
    return _with_fact_counts(lake, DIM_GAMES)


def standing_results(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate reloaded results in the fact table, keeping the latest load of each."""
    lake = Extract(spark, folder).new_lake(*FACT_RESULTS.tables)
    consolidation.drop_reloaded_facts(lake, FACT_RESULTS)
    return lake.gold(FACT_RESULTS).read()


def _with_fact_counts(lake: Lake, spec: Dimension) -> DataFrame:
    return with_fact_counts(
        lake.gold(spec).read(), lake.gold(FACT_RESULTS).read(), spec
    )
