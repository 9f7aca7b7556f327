"""Tests for loads against dimensions too large to broadcast. All rows are synthetic."""

from contextlib import ExitStack

import pytest

from starloom import Lake
from starloom.operators import history
from starloom.plans import intake
from starloom.plans.fact_load import load_facts
from starloom.plans.history_load import merge_batch
from starloom.plans.intake import LoadOptions
from starloom.sources.filesystem import materialize
from starloom.sports import ATHLETES, DIM_ATHLETE, DIM_GAMES, FACT_RESULTS, RESULTS
from tests.support.plans import get_physical_plan
from tests.support.rows import day, land_csv, create_df
from tests.support.storage import spoil_files


def athletes(session, ids, weight=70.0):
    return create_df(
        session,
        ATHLETES.columns,
        [(n, f"A {n}", "F", 2000, 170.0, weight) for n in ids],
    )


@pytest.fixture
def waiting_lake(strained_spark, tmp_path):
    """Return a lake with athletes 1 and 2 loaded and two pending results files for athletes 1-3."""
    lake = Lake(strained_spark, str(tmp_path / "lake"))
    merge_batch(lake, DIM_ATHLETE, athletes(lake.spark, [1, 2]), day(1))
    lake.gold(DIM_GAMES).append(
        create_df(lake.spark, DIM_GAMES.columns, [(7, 2020, "Winter", "Oslo")])
    )
    for day_number in (2, 3):
        land_csv(
            lake,
            RESULTS,
            day(day_number),
            *(f"{n},2020,Winter,Oslo,Ski,Run," for n in (1, 2, 3)),
        )
    return lake


def get_added_rows_per_file(lake, monkeypatch, between_files_hook):
    original_record = intake.record
    pending_hooks = [between_files_hook]

    def record_with_hook(*args):
        while pending_hooks:
            pending_hooks.pop()()
        return original_record(*args)

    monkeypatch.setattr(intake, "record", record_with_hook)
    report = load_facts(lake, FACT_RESULTS, LoadOptions(run_time=day(5), backlog=True))
    assert report.audit.passed
    return [file.added_rows for file in report.files]


def test_backlog_rebuild_reads_dimension_only_for_first_file(waiting_lake, monkeypatch):
    corrupted_files = spoil_files(waiting_lake.gold(DIM_ATHLETE), "is_current=true")
    with ExitStack() as stack:
        added_rows = get_added_rows_per_file(
            waiting_lake, monkeypatch, lambda: stack.enter_context(corrupted_files)
        )
    assert added_rows == [2, 2]


def test_backlog_rebuild_resolves_members_added_between_files(
    waiting_lake, monkeypatch
):
    def add_member():
        merge_batch(
            waiting_lake, DIM_ATHLETE, athletes(waiting_lake.spark, [3]), day(4)
        )

    assert get_added_rows_per_file(waiting_lake, monkeypatch, add_member) == [2, 3]


def test_closing_and_opening_versions_reuses_batch_shuffle(strained_spark):
    def build_versions(ids, weight, effective_from):
        athletes_df = athletes(strained_spark, ids, weight)
        return materialize(
            history.build_initial_versions(athletes_df, DIM_ATHLETE, effective_from)
        )

    current_df = build_versions([1, 2], 70.0, day(1)).drop("is_first")
    merged_df = history.merge_versions(
        current_df, build_versions([2, 3], 71.0, day(2)), DIM_ATHLETE
    )
    actual = sorted(
        (row.athlete_id, row.weight, row.is_current) for row in merged_df.collect()
    )
    assert actual == [
        (1, 70.0, True),
        (2, 70.0, False),
        (2, 71.0, True),
        (3, 71.0, True),
    ]
    assert "ReusedExchange" in get_physical_plan(merged_df)
