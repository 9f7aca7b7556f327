"""Tests for data quality reports on a raw folder of synthetic files."""

import pytest

from starloom import Lake, jobs
from starloom.quality import inspections
from starloom.sports import GAMES, RESULTS
from tests.support.duck import xxh64
from tests.support.rows import row_multiset, day, land_csv
from tests.support.story import GAMES_FILES, land_daily_files


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Return a lake with the first athletes and games files loaded and later files pending."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    land_daily_files(lake, 1, 2)
    jobs.load_warehouse(spark, lake.base_path)
    land_daily_files(lake, 3, 4)
    land_csv(lake, GAMES, day(8), *reversed(GAMES_FILES[2]))
    land_csv(lake, RESULTS, day(9), "1,2020,winter,OSLO,Luge,Single,Gold")
    return lake


def test_columns_are_profiled_per_file(lake):
    weight_profile_df = inspections.column_profile(lake).where("column_name = 'weight'")
    assert row_multiset(
        weight_profile_df, "row_count", "null_count", "min_value"
    ) == row_multiset([(4, 1, 55.0), (3, 0, 62.0)])


def test_invalid_fields_are_reported_with_reason(lake):
    actual = row_multiset(
        inspections.bad_fields(lake), "column_name", "reason", "raw_value"
    )
    assert actual == row_multiset(
        [("athlete_id", "bad_number", "x"), *[("season", "missing_key", None)] * 2]
    )


def test_duplicate_file_references_original(lake):
    duplicates = row_multiset(
        inspections.resent_files(lake).dropna(), "landed_at", "copy_of"
    )
    assert duplicates == row_multiset([(day(8), "games_02-01-2026_00_00.csv")])


def test_pending_athlete_changes_are_classified(lake):
    change_kinds = row_multiset(
        inspections.athlete_changes(lake), "athlete_id", "change_kind"
    )
    assert change_kinds == row_multiset(
        [(1, "tracked"), (2, "untracked"), (3, "absent"), (4, "new")]
    )


def test_unmatched_and_resolved_results_are_counted(lake):
    counts_df = inspections.lost_results(lake)[
        "no_athlete_rows", "no_games_rows", "resolved_rows"
    ]
    assert row_multiset(counts_df) == row_multiset([(1, 0, 3), (0, 1, 0)])


def test_matches_are_suggested_for_misspelled_games(lake):
    suggestions = row_multiset(inspections.games_spellings(lake), "city", "games_sk")
    assert suggestions == row_multiset(
        [("OSLO", xxh64(["2020", "Winter", "Oslo"])), ("Graz", None)]
    )
