"""Tests for feed, dimension and fact specs."""

import pytest

from starloom import Fact, Feed, HistoryDimension
from starloom.sports import ATHLETES, DIM_ATHLETE, FACT_RESULTS, GAMES


def test_table_schemas_are_derived_from_specs():
    validity_columns = ["effective_from", "effective_to", "is_current"]
    assert list(DIM_ATHLETE.columns) == [
        "athlete_sk",
        *ATHLETES.columns,
        *validity_columns,
    ]
    assert DIM_ATHLETE.untracked == ["full_name", "sex", "birth_year"]
    assert (
        " ".join(FACT_RESULTS.columns)
        == "athlete_sk games_sk sport event medal load_ts"
    )


def test_grain_uses_natural_key_for_scd2_dimension():
    assert FACT_RESULTS.grain == ["athlete_id", "games_sk", "sport", "event"]


@pytest.mark.parametrize(
    ("declare", "complaint"),
    [
        (lambda: Feed("shops", {"id": "int"}, keys=()), "needs a key"),
        (lambda: Feed("shops", {"id": "int"}, keys=("code",)), "no column code"),
        (
            lambda: HistoryDimension("d", "sk", ATHLETES, tracked=()),
            "needs a tracked column",
        ),
        (
            lambda: HistoryDimension("d", "sk", ATHLETES, tracked=("age",)),
            "no column age",
        ),
        (
            lambda: Fact("f", GAMES, (DIM_ATHLETE,), (), ("city",)),
            "no column athlete_id",
        ),
    ],
)
def test_invalid_specs_are_rejected(declare, complaint):
    with pytest.raises(ValueError, match=complaint):
        declare()
