"""Test the star schema cleanup jobs. All data is synthetic."""

import pytest

from starloom import jobs
from starloom.operators.checks import referential_integrity
from starloom.plans import consolidation, fact_updates, maintenance
from starloom.plans.audit import IntegrityError
from starloom.plans.intake import LoadOptions
from starloom.sports import ATHLETES, DIM_ATHLETE, DIM_GAMES, FACT_RESULTS, RESULTS
from tests.support.crashes import crash_while_writing
from tests.support.rows import row_multiset, day, land_csv, create_df

VERSIONS = [
    (10, 1, "Ada", "F", 1990, None, 60.0, day(1), day(2), False),
    (11, 1, "Ada", "F", 1990, -1.0, 60.0, day(2), day(3), False),
    (12, 1, "Ada Vale", "F", 1990, None, 60.0, day(3), day(4), False),
    (13, 1, "Ada Vale", "F", 1990, None, 60.0, day(4), None, True),
    (14, None, "Nobody", None, None, None, None, day(1), None, True),
]
EDITIONS = [
    (1, 2020, "Winter", "Oslo"),
    (2, 2020, "winter", "OSLO\t"),
    (3, 2021, "Winter", "Oslo"),
]
FACTS = [
    (10, 1, "Luge", None, "Silver", day(1)),
    (11, 1, "Luge", None, "Gold", day(2)),
    (13, 2, "Luge", "Relay", None, day(4)),
]


@pytest.fixture(autouse=True)
def stored_star(spark, lake):
    for spec, rows in zip(FACT_RESULTS.tables, (VERSIONS, EDITIONS, FACTS)):
        lake.gold(spec).replace(create_df(spark, spec.columns, rows))


def test_interrupted_version_cleanup_preserves_referential_integrity_and_can_resume(
    lake,
):
    with crash_while_writing("gold/dim_athlete"):
        consolidation.remove_redundant_versions(lake, FACT_RESULTS, DIM_ATHLETE)
    assert referential_integrity(lake.star(FACT_RESULTS)).first().passed

    assert consolidation.remove_redundant_versions(lake, FACT_RESULTS, DIM_ATHLETE) == 2
    versions = row_multiset(
        lake.gold(DIM_ATHLETE).read(), "athlete_sk", "effective_to", "is_current"
    )
    assert versions == row_multiset(
        [(10, day(3), False), (12, None, True), (14, None, True)]
    )
    assert row_multiset(lake.gold(FACT_RESULTS).read(), "athlete_sk") == row_multiset(
        [(10,), (10,), (12,)]
    )


def test_version_cleanup_rejects_corrupt_history(spark, lake):
    lake.gold(DIM_ATHLETE).append(create_df(spark, DIM_ATHLETE.columns, VERSIONS[:1]))
    with pytest.raises(IntegrityError, match="repaired"):
        consolidation.remove_redundant_versions(lake, FACT_RESULTS, DIM_ATHLETE)


def test_duplicate_members_merge_into_most_referenced_spelling(lake):
    assert consolidation.merge_misspelt_members(lake, FACT_RESULTS, DIM_GAMES) == 1
    assert row_multiset(lake.gold(DIM_GAMES).read()) == row_multiset(
        [EDITIONS[0], EDITIONS[2]]
    )
    assert row_multiset(lake.gold(FACT_RESULTS).read(), "games_sk") == row_multiset(
        [(1,)] * 3
    )


def test_fact_reloaded_under_later_version_replaces_earlier_fact(lake):
    assert consolidation.drop_reloaded_facts(lake, FACT_RESULTS) == 1
    assert row_multiset(lake.gold(FACT_RESULTS).read()) == row_multiset(FACTS[1:])


def test_type1_updates_change_only_current_row_and_ignore_nulls(spark, lake):
    updates_df = create_df(
        spark, ATHLETES.columns, [(1, "Ada Lind", None, 1991, -1.0, 60.0)]
    )
    assert [
        maintenance.apply_type1_updates(lake, DIM_ATHLETE, updates_df) for _ in range(2)
    ] == [1, 0]
    updated_row = (13, 1, "Ada Lind", "F", 1991, None, 60.0, day(4), None, True)
    assert row_multiset(lake.gold(DIM_ATHLETE).read()) == row_multiset(
        [*VERSIONS[:3], updated_row, VERSIONS[4]]
    )


@pytest.mark.parametrize("measures", ["182,80", ",-1"])
def test_inferred_member_retains_fact_for_late_arriving_athlete(spark, lake, measures):
    results = [
        (athlete_id, 2021, "Winter", "Oslo", "Judo", "Open", None)
        for athlete_id in (1, 2, None)
    ]
    results_df = create_df(spark, RESULTS.columns, results)
    inferred_df = fact_updates.infer_members(lake, DIM_ATHLETE, results_df, day(5))
    assert row_multiset(inferred_df, "athlete_id") == row_multiset([(2,)])
    assert (
        fact_updates.append_new_facts(lake, FACT_RESULTS, results_df, day(5)).inserted
        == 2
    )

    land_csv(lake, ATHLETES, day(6), f"2,Bo,M,1991,{measures}")
    land_csv(lake, ATHLETES, day(7), "2,Bo Lind,M,1991,182,85")
    assert jobs.load_athletes(
        spark, lake.base_path, LoadOptions(day(8), backlog=True)
    ).audit.passed
    versions_df = lake.gold(DIM_ATHLETE).read().where("athlete_id = 2")
    assert row_multiset(versions_df, "full_name", "effective_to") == row_multiset(
        [("Bo", day(8, 2)), ("Bo Lind", None)]
    )
    joined_df = lake.star(FACT_RESULTS).joined().where("athlete_id = 2")
    assert row_multiset(joined_df, "full_name", "sex") == row_multiset([("Bo", "M")])
