"""Tests for merging small batches into stored tables that are too large to broadcast."""

import pytest
from pyspark.sql.functions import col, lit, nvl

from starloom.operators import fact_merge, history
from starloom.operators.facts import prune_dimensions
from starloom.operators.joins import can_narrow, narrow_to
from starloom.operators.orphans import find_orphans
from starloom.plans import fact_updates
from starloom.queries import RUN_TIME
from starloom.sources.extract import Extract
from starloom.sources.filesystem import materialize
from starloom.sports import ATHLETES, DIM_ATHLETE, FACT_RESULTS, RESULTS
from tests.support.duck import assert_same_rows
from tests.support.plans import get_physical_plan
from tests.support.rows import row_multiset, create_df


@pytest.fixture(scope="module")
def plain(spark, data_folder):
    """Return an extract whose tables can all be broadcast, so no pruning is applied."""
    return Extract(spark, str(data_folder / "sf0.01"))


@pytest.fixture(scope="module")
def large(spark, plain):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    return Extract(session, plain.folder)


def create_small_batch(extract, feed):
    return materialize(extract.typed(feed).where(nvl("athlete_id", lit(0)) % 25 == 0))


def test_small_batch_fact_upsert_uses_only_broadcast_joins(large):
    batch_df = create_small_batch(large, RESULTS)
    facts_df = large.gold(FACT_RESULTS)
    assert can_narrow(large.gold(DIM_ATHLETE), batch_df, DIM_ATHLETE.keys)
    dimensions = prune_dimensions(large.dimensions(FACT_RESULTS), batch_df, materialize)
    incoming_df = fact_merge.collect_states_per_grain(
        batch_df, FACT_RESULTS, dimensions, RUN_TIME
    )
    existing_df = fact_merge.with_business_keys(facts_df, dimensions, "inner")
    upserts_df = fact_merge.compute_fact_upserts(
        existing_df, materialize(incoming_df), FACT_RESULTS
    )
    merged_df = fact_merge.apply_changes(
        facts_df, materialize(upserts_df), FACT_RESULTS
    )
    assert "SortMergeJoin" not in get_physical_plan(incoming_df) + get_physical_plan(
        existing_df
    ) + get_physical_plan(merged_df)
    assert "LeftSemi, BuildRight" in get_physical_plan(upserts_df)


@pytest.mark.parametrize(
    "merge", [fact_updates.append_new_facts, fact_updates.upsert_facts]
)
def test_pruning_preserves_fact_merge_result(plain, large, merge):
    def run_merge(extract):
        lake = extract.new_lake(*FACT_RESULTS.tables)
        report = merge(
            lake, FACT_RESULTS, create_small_batch(extract, RESULTS), RUN_TIME
        )
        assert report.inserted > 0
        return report, row_multiset(lake.gold(FACT_RESULTS).read())

    assert run_merge(large) == run_merge(plain)


def test_pruning_preserves_scd2_merge_result(plain, large):
    def run_merge(extract):
        dimension_df = extract.gold(DIM_ATHLETE)
        batch_df = create_small_batch(extract, ATHLETES)
        return history.apply_batch(dimension_df, batch_df, DIM_ATHLETE, RUN_TIME)

    merged_df = run_merge(large)
    assert "LeftSemi" in get_physical_plan(merged_df)
    assert_same_rows(merged_df.collect(), run_merge(plain).collect())


def test_find_orphans_avoids_sort_merge_join(large):
    orphans_df = find_orphans(
        large.typed(RESULTS), large.dimensions(FACT_RESULTS), materialize
    )
    assert "SortMergeJoin" not in get_physical_plan(orphans_df)


def test_pruning_keeps_all_rows_sharing_a_surrogate_key(large):
    dimension_df = materialize(
        large.gold(DIM_ATHLETE).withColumn("athlete_sk", col("birth_year"))
    )
    athlete = dimension_df.dropna().first()
    batch_df = large.spark.range(1).select(lit(athlete.athlete_id).alias("athlete_id"))
    pruned_df = prune_dimensions({DIM_ATHLETE: dimension_df}, batch_df, materialize)[
        DIM_ATHLETE
    ]
    has_key = col("athlete_sk") == athlete.athlete_sk
    assert 1 < dimension_df.where(has_key).count() == pruned_df.where(has_key).count()
    assert pruned_df.count() < dimension_df.count()


@pytest.mark.parametrize("wanted", [[], [None], [7, None, 9]])
def test_pruning_keeps_exactly_the_batch_keys(large, wanted):
    table_df = materialize(large.spark.range(50_000).selectExpr("nullif(id, 0) AS id"))
    batch_df = create_df(large.spark, {"id": "bigint"}, zip(wanted))
    assert row_multiset(narrow_to(table_df, batch_df, ["id"])) == row_multiset(
        zip(wanted)
    )


def test_pruning_enables_predicate_pushdown(large):
    pruned_df = narrow_to(
        materialize(large.spark.range(50_000)), large.spark.range(7, 9), ["id"]
    )
    assert (
        "GreaterThanOrEqual(id,7)"
        in get_physical_plan(pruned_df).partition("PushedFilters")[2]
    )
