"""Job entry points for the sports warehouse. Each takes the base path of a lake.

Extra keyword arguments (``origins``, ``inventory``) are passed to ``Lake``.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starloom.model import Feed
from starloom.operators.conform import conform
from starloom.plans.audit import Audit
from starloom.plans.fact_load import load_facts
from starloom.plans.history_load import load_history
from starloom.plans.intake import LoadOptions, LoadReport
from starloom.plans.member_load import load_members
from starloom.plans.replay import replay_star
from starloom.plans.star_load import load_star
from starloom.sources.filesystem import scratch
from starloom.sources.lake import Lake
from starloom.sports import DIM_ATHLETE, DIM_GAMES, FACT_RESULTS, FEEDS


def load_athletes(
    spark: SparkSession,
    base_path: str,
    options: LoadOptions = LoadOptions(),
    **lake_options: Any,
) -> LoadReport:
    """Merge pending athlete files into the SCD Type 2 athlete dimension."""
    return load_history(Lake(spark, base_path, **lake_options), DIM_ATHLETE, options)


def load_games(
    spark: SparkSession,
    base_path: str,
    options: LoadOptions = LoadOptions(),
    **lake_options: Any,
) -> LoadReport:
    """Insert new editions from pending games files into the games dimension."""
    return load_members(Lake(spark, base_path, **lake_options), DIM_GAMES, options)


def load_results(
    spark: SparkSession,
    base_path: str,
    options: LoadOptions = LoadOptions(),
    **lake_options: Any,
) -> LoadReport:
    """Rebuild the fact table from a results file, or merge it in. Both dimensions must exist."""
    return load_facts(Lake(spark, base_path, **lake_options), FACT_RESULTS, options)


def load_warehouse(
    spark: SparkSession,
    base_path: str,
    options: LoadOptions = LoadOptions(),
    **lake_options: Any,
) -> list[LoadReport]:
    """Run a scheduled load of athletes and games, then results. Skip feeds with no new files."""
    return load_star(Lake(spark, base_path, **lake_options), FACT_RESULTS, options)


def rebuild_warehouse(
    spark: SparkSession, base_path: str, archive: Mapping[Feed, DataFrame] | None = None
) -> list[Audit]:
    """Rebuild the star schema in a lake with no gold tables by replaying all historical batches.

    Batches come from ``archive`` (raw lines per feed) if provided, otherwise from the raw folder.
    """
    lake = Lake(spark, base_path)
    with scratch(spark) as store:
        # A replay scans each feed several times, so materialize it to parse the CSV only once.
        archive = archive or {feed: store(lake.raw(feed)) for feed in FEEDS}
        conformed_dfs = {
            feed: conform(raw_df, feed) for feed, raw_df in archive.items()
        }
        return replay_star(lake, FACT_RESULTS, conformed_dfs)
