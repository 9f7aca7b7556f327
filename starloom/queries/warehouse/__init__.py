"""Warehouse-wide queries: rebuilds, rollbacks, rekeying, storage and publishing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom import jobs
from starloom.operators.checks import row_counts
from starloom.operators.facts import build_facts
from starloom.operators.history import current_rows, latest_snapshot
from starloom.plans import maintenance, publish
from starloom.queries import RUN_TIME
from starloom.sources.extract import Extract
from starloom.sports import (
    ATHLETES,
    DIM_ATHLETE,
    FACT_RESULTS,
    FEEDS,
    RESULTS,
    WIDE_RESULT_COLUMNS,
)

RESTORE_POINT = datetime(2024, 1, 1)

MEDAL_TABLE_BY_SEX = """
SELECT g.year, g.season, g.city, a.sex,
       count(*) AS results,
       count(DISTINCT a.athlete_id) AS athletes,
       count(*) FILTER (WHERE f.medal IN ('Gold', 'Silver', 'Bronze')) AS medals
FROM fact_results AS f
JOIN dim_athlete AS a USING (athlete_sk)
JOIN dim_games AS g USING (games_sk)
GROUP BY ALL
"""


def warehouse_rebuild_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all batches into an empty lake in arrival order and return the rebuilt facts."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()
    jobs.rebuild_warehouse(
        spark, lake.base_path, {feed: extract.raw(feed) for feed in FEEDS}
    )
    joined_df = lake.star(FACT_RESULTS).joined()
    return joined_df.select(
        *RESULTS.columns, "load_ts", "effective_from", *DIM_ATHLETE.tracked
    )


def warehouse_rollback(
    spark: SparkSession, folder: str, restore_point: datetime = RESTORE_POINT
) -> DataFrame:
    """Roll the star schema back to ``restore_point`` and return the remaining athlete versions."""
    lake = Extract(spark, folder).new_lake(DIM_ATHLETE, FACT_RESULTS)
    restored_tables = maintenance.roll_back(lake, FACT_RESULTS, restore_point)
    return restored_tables[DIM_ATHLETE].drop(*DIM_ATHLETE.attributes)


def surrogate_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the star schema with deterministic keys and return each fact with old and new keys."""
    extract = Extract(spark, folder)
    source = extract.new_lake(*FACT_RESULTS.tables)
    target = extract.new_lake()
    return maintenance.rekey_star(source, target, FACT_RESULTS)


def star_results_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export a denormalized table partitioned by year, with athlete attributes as of load time."""
    lake = Extract(spark, folder).new_lake(*FACT_RESULTS.tables)
    return publish.export_wide_table(
        lake, FACT_RESULTS, WIDE_RESULT_COLUMNS, partition_by="year"
    )


def gold_sql_access(
    spark: SparkSession, folder: str, statement: str = MEDAL_TABLE_BY_SEX
) -> DataFrame:
    """Run ad hoc SQL against the gold tables, defaulting to a medal table by games and sex."""
    lake = Extract(spark, folder).new_lake(*FACT_RESULTS.tables)
    return publish.query_gold(lake, FACT_RESULTS, statement)


def stored_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Register the gold tables as views and read the fact view."""
    publish.open_gold_tables(
        Extract(spark, folder).new_lake(*FACT_RESULTS.tables), FACT_RESULTS
    )
    return spark.table(FACT_RESULTS.name)


def refreshed_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the silver snapshot of stored athletes with each athlete's latest source record."""
    extract = Extract(spark, folder)
    snapshot = extract.new_lake().snapshot(ATHLETES)
    snapshot.replace(current_rows(extract.gold(DIM_ATHLETE)))
    snapshot.replace(latest_snapshot(extract.typed(ATHLETES), DIM_ATHLETE))
    return snapshot.read()


def bootstrapped_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the missing gold tables in a lake containing only athletes and return row counts."""
    lake = Extract(spark, folder).new_lake(DIM_ATHLETE)
    tables = {spec.name: lake.gold(spec) for spec in FACT_RESULTS.tables}
    for table in tables.values():
        table.create_if_absent()
    return row_counts({name: table.read() for name, table in tables.items()})


def appended_facts(
    spark: SparkSession, folder: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the fact table after appending every resolvable result without deduplication."""
    extract = Extract(spark, folder)
    table = extract.new_lake(FACT_RESULTS).gold(FACT_RESULTS)
    dimensions = extract.dimensions(FACT_RESULTS)
    table.append(
        build_facts(extract.typed(RESULTS), FACT_RESULTS, dimensions, load_time)
    )
    return table.read()


def deduplicated_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Atomically replace the fact table with its distinct rows."""
    table = Extract(spark, folder).new_lake(FACT_RESULTS).gold(FACT_RESULTS)
    table.replace(table.read().distinct())
    return table.read()
