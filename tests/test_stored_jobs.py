"""Tests for the tables and reports produced by the merge, validation and maintenance jobs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from starloom.operators import checks
from starloom.plans import fact_updates, maintenance, publish, silver
from starloom.queries import RUN_TIME
from starloom.queries.statements import with_common_tables
from starloom.sources.extract import Extract
from starloom.sports import ATHLETES, CONTEST, DIM_ATHLETE, FACT_RESULTS, RESULTS
from tests.support.duck import assert_same_rows, connect
from tests.support.rows import row_multiset


@pytest.fixture
def extract(spark, messy_extract):
    return Extract(spark, messy_extract)


@pytest.fixture
def loaded_lake(extract):
    return extract.new_lake(*FACT_RESULTS.tables)


def restate_contests(lake, spec, rows, load_time):
    return fact_updates.restate_scopes(lake, spec, rows, CONTEST, load_time)


def count(extract, table):
    with connect(extract.folder) as connection:
        return connection.sql(
            with_common_tables(f"SELECT count(*) FROM {table}")
        ).fetchall()[0][0]


@pytest.mark.parametrize(
    "merge",
    [fact_updates.append_new_facts, fact_updates.upsert_facts, restate_contests],
)
def test_merge_reports_row_counts_and_is_idempotent(spark, small_extract, merge):
    extract = Extract(spark, small_extract)
    lake = extract.new_lake(*FACT_RESULTS.tables)
    report = merge(lake, FACT_RESULTS, extract.typed(RESULTS), RUN_TIME)
    merged_rows = row_multiset(lake.gold(FACT_RESULTS).read())
    affected_count = sum(
        row_count for fact, row_count in merged_rows.items() if fact[-1] == RUN_TIME
    )
    assert report.inserted + report.updated == affected_count > 0
    assert report.unresolved == count(extract, "raw_results") - count(
        extract, "resolved_results"
    )

    merge(lake, FACT_RESULTS, extract.typed(RESULTS), RUN_TIME)
    assert row_multiset(lake.gold(FACT_RESULTS).read()) == merged_rows


def test_reprocessing_file_replaces_only_its_silver_rows(extract, lake):
    raw_df = extract.raw(ATHLETES)
    first_load = silver.store_member_batches(lake, DIM_ATHLETE, raw_df)
    assert (
        first_load.rows.agg(F.sum("source_rows")).first()[0] + first_load.rejected_rows
        == raw_df.count()
    )

    is_reprocessed = col("file_name") == "athletes_fixes.csv"
    corrected_df = raw_df.where(is_reprocessed).withColumn("athlete_id", lit("5"))
    second_load = silver.store_member_batches(lake, DIM_ATHLETE, corrected_df)
    assert row_multiset(
        second_load.rows.where(is_reprocessed), "athlete_id"
    ) == row_multiset([(5,)])
    assert_same_rows(
        *(
            load.rows.where(~is_reprocessed).collect()
            for load in (first_load, second_load)
        )
    )


def test_feed_validation_accounts_for_every_row(extract, lake):
    quarantined_df = silver.validate_feed(lake, RESULTS, extract.raw(RESULTS))
    valid_df = lake.table("silver", "results_screened").read()
    invalid_count = quarantined_df.where(size("problems") > 0).count()
    assert invalid_count + valid_df.dropna(subset=RESULTS.keys).count() == count(
        extract, "raw_results"
    )


def test_repair_history_accounts_for_every_row_and_is_idempotent(extract, loaded_lake):
    maintenance.repair_history(loaded_lake, DIM_ATHLETE)
    repaired_df = loaded_lake.gold(DIM_ATHLETE).read()
    removed_count = (
        loaded_lake.quarantine("dim_athlete_removed")
        .read()
        .agg(F.sum("copies"))
        .first()[0]
    )
    assert repaired_df.count() + removed_count == count(extract, "dim_athlete")
    assert checks.find_invalid_histories(repaired_df, DIM_ATHLETE).isEmpty()

    rerun_report_df = maintenance.repair_history(loaded_lake, DIM_ATHLETE)
    assert set(row_multiset(rerun_report_df, "mended", "removed_rows")) == {(False, 0)}


def test_rollback_is_idempotent(loaded_lake):
    restore_point = min(row_multiset(loaded_lake.gold(FACT_RESULTS).read(), "load_ts"))[
        0
    ]
    maintenance.roll_back(loaded_lake, FACT_RESULTS, restore_point)
    restored = {
        spec: loaded_lake.gold(spec).read().collect() for spec in FACT_RESULTS.tables
    }
    assert {fact.load_ts for fact in restored[FACT_RESULTS]} == {restore_point}
    maintenance.roll_back(loaded_lake, FACT_RESULTS, restore_point)
    for spec, rows in restored.items():
        assert_same_rows(loaded_lake.gold(spec).read().collect(), rows)


def test_rekey_star_leaves_no_orphans_and_accounts_for_every_fact(
    extract, loaded_lake, lake
):
    maintenance.rekey_star(loaded_lake, lake, FACT_RESULTS)
    metrics = checks.referential_integrity(lake.star(FACT_RESULTS)).first()
    unkeyed_count = lake.quarantine("fact_results_unkeyed").read().count()
    assert metrics.orphans == 0 < metrics.fact_rows
    assert metrics.fact_rows + unkeyed_count == count(extract, "fact_results")


def test_rebind_facts_persists_returned_rows(loaded_lake):
    rebound_df = maintenance.rebind_facts(loaded_lake, FACT_RESULTS, DIM_ATHLETE)
    assert row_multiset(loaded_lake.gold(FACT_RESULTS).read()) == row_multiset(
        rebound_df, *FACT_RESULTS.columns
    )


def test_export_overwrites_previous_export(extract, loaded_lake):
    for _ in range(2):
        wide_df = publish.export_wide_table(
            loaded_lake, FACT_RESULTS, ["year", "medal"], "year"
        )
    assert all("/year=20" in file for file in wide_df.inputFiles())
    assert loaded_lake.table("marts", "fact_results_wide").read().count() == count(
        extract, "star"
    )


def test_view_reflects_latest_export_even_when_empty(spark, loaded_lake):
    fact_table = loaded_lake.gold(FACT_RESULTS)
    for condition in ("medal = 'Gold'", "false"):
        fact_table.replace(fact_table.read().where(condition))
        wide_df = publish.export_wide_table(
            loaded_lake, FACT_RESULTS, ["year", "medal"], "year", "bi"
        )
        assert (spark.table("bi").dtypes, row_multiset(spark.table("bi"))) == (
            wide_df.dtypes,
            row_multiset(wide_df),
        )


def test_query_gold_supports_named_parameters(extract, loaded_lake):
    statement = "SELECT count(*) FROM fact_results WHERE medal = :medal"
    medal_count_df = publish.query_gold(
        loaded_lake, FACT_RESULTS, statement, {"medal": "Gold"}
    )
    assert medal_count_df.first()[0] == count(
        extract, "fact_results WHERE medal = 'Gold'"
    )
