"""Tests for merging many deliveries when no dimension can be broadcast. All rows are synthetic."""

import pytest

from starloom.operators import fact_merge, history
from starloom.sports import ATHLETES, DIM_ATHLETE, DIM_GAMES, FACT_RESULTS, RESULTS
from tests.support.plans import count_shuffles
from tests.support.rows import row_multiset, day, create_df

EDITION = (2020, "Winter", "Oslo")


def compute_grain_states(session, deliveries):
    athletes_df = create_df(
        session, ATHLETES.columns, [(n, "A", "F", 2000, 170.0, 70.0) for n in (1, 2)]
    )
    dimensions = {
        DIM_ATHLETE: history.build_initial_versions(athletes_df, DIM_ATHLETE, day(1)),
        DIM_GAMES: create_df(session, DIM_GAMES.columns, [(7, *EDITION)]),
    }
    rows = [
        (athlete_id, *EDITION, "Ski", "Run", medal, day(day_number))
        for athlete_id, medal, day_number in deliveries
    ]
    results_df = create_df(
        session, {**RESULTS.columns, "landed_at": "timestamp_ntz"}, rows
    )
    return fact_merge.collect_states_per_grain(
        results_df, FACT_RESULTS, dimensions, None
    )


def test_state_aggregation_adds_no_shuffle_beyond_dimension_lookups(strained_spark):
    states_df = compute_grain_states(
        strained_spark, [(1, "Gold", 2), (1, "Silver", 3), (2, None, 2)]
    )
    assert count_shuffles(states_df) == 2 * len(FACT_RESULTS.dimensions)


@pytest.mark.parametrize("hot", [2, None])
def test_state_aggregation_handles_skewed_keys(strained_spark, hot):
    medal_updates = [("Gold", 2), ("Gold", 3), ("Silver", 4)]
    states_df = compute_grain_states(
        strained_spark,
        [
            (athlete_id, *update)
            for athlete_id in [1, *[hot] * 5]
            for update in medal_updates
        ],
    )
    actual_df = states_df.selectExpr(
        "athlete_id",
        "isnotnull(athlete_sk)",
        "array_join(states.medal, ' ')",
        "source_rows",
    )
    expected = [(1, True, "Gold Silver", 3), (hot, hot is not None, "Gold Silver", 15)]
    assert row_multiset(actual_df) == row_multiset(expected)
