"""Tests for querying published views with plain SQL from other sessions. All rows are synthetic."""

from functools import partial

from starloom.operators import history
from starloom.plans.history_load import merge_batch
from starloom.plans.publish import publish_gold_tables
from starloom.sources.extract import Extract
from starloom.sports import ATHLETES, DIM_ATHLETE, DIM_GAMES, FACT_RESULTS
from tests.support.crashes import crash_after_writing, crash_while_writing
from tests.support.duck import assert_same_rows
from tests.support.rows import day, create_df


def assert_view_is_live(lake, database, spec):
    session = lake.spark.newSession()
    table = lake.gold(spec)
    session.sql("DECLARE live STRING")
    session.sql(
        f"SET VAR live = (SELECT max_by(query, version) FROM json.`{table.path}.live`)"
    )
    expected_df = table.read(missing_ok=True)
    for statement in (
        f"SELECT * FROM {database}.{spec.name}",
        "EXECUTE IMMEDIATE live",
    ):
        actual_df = session.sql(statement)
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df.collect(), expected_df.collect())


def test_fact_view_reflects_only_committed_writes_in_every_mode(spark, lake):
    def make_facts(*games_keys):
        rows = [(1, key, "Luge", None, None, day(1)) for key in games_keys]
        return create_df(spark, FACT_RESULTS.columns, rows)

    table = lake.gold(FACT_RESULTS)
    check_view = partial(assert_view_is_live, lake, "live", FACT_RESULTS)
    publish_gold_tables(lake, FACT_RESULTS, "live")
    check_view()
    table.append(make_facts(1, -(2**63), 3))
    with crash_while_writing("gold/fact_results"):
        table.replace(make_facts(9))
    check_view()
    with crash_after_writing("gold/fact_results"):
        table.append(make_facts(3, 4), "again")
    table.append(make_facts(3, 4), "again")
    check_view()
    table.replace_partitions(make_facts(1, 1), [1, 3])
    check_view()
    assert spark.table("live.fact_results").count() == 4
    table.replace(make_facts(5))
    check_view()


def test_dimension_views_exclude_superseded_current_rows(spark, messy_extract):
    def make_batch(weight):
        return create_df(
            spark,
            ATHLETES.columns,
            [(n, "a", "F", 1990, 1.0, weight) for n in (1, 999)],
        )

    lake = Extract(spark, messy_extract).new_lake(*FACT_RESULTS.tables)
    publish_gold_tables(lake, FACT_RESULTS, "taken_over")
    assert_view_is_live(lake, "taken_over", DIM_GAMES)
    merge_batch(lake, DIM_ATHLETE, make_batch(1.0), day(1))
    for day_number in (2, 3):
        assert_view_is_live(lake, "taken_over", DIM_ATHLETE)
        versions_df = history.build_initial_versions(
            make_batch(float(day_number)), DIM_ATHLETE, day(day_number)
        )
        merge_fn = partial(
            history.merge_versions, versions=versions_df, spec=DIM_ATHLETE
        )
        lake.gold(DIM_ATHLETE).advance_for(versions_df, merge_fn)
    assert_view_is_live(lake, "taken_over", DIM_ATHLETE)
