"""End-to-end job tests from synthetic CSV files to gold tables, with and without write failures."""

import pytest

from starloom import Lake, jobs
from starloom.plans import maintenance
from starloom.plans.audit import IntegrityError
from starloom.plans.intake import (
    FactMode,
    LoadOptions,
    NothingToLoadError,
    StaleDeliveryError,
)
from starloom.sources.deliveries import BadHeaderError
from starloom.sources.tables import MissingTableError
from starloom.sports import (
    ATHLETES,
    DIM_ATHLETE,
    DIM_GAMES,
    FACT_RESULTS,
    GAMES,
    RESULTS,
)
from tests.support.crashes import crash_while_writing
from tests.support.duck import xxh64
from tests.support.rows import row_multiset, day, land_csv, create_df, write_file
from tests.support.story import VERSION_COLUMNS, land_daily_files, get_expected_versions

BACKLOG_OPTIONS = LoadOptions(run_time=day(20), backlog=True)
COUNT_COLUMNS = (
    "raw_rows",
    "rejected_rows",
    "added_rows",
    "closed_rows",
    "current_rows",
)


def run(job, lake, options=LoadOptions()):
    return job(lake.spark, lake.base_path, options)


def read_athlete_history(lake):
    return row_multiset(lake.gold(DIM_ATHLETE).read(), *VERSION_COLUMNS)


def read_results(lake):
    return row_multiset(
        lake.star(FACT_RESULTS).joined(), "athlete_id", "weight", "medal", "load_ts"
    )


def read_ledger_counts(lake):
    return list(
        map(
            tuple,
            lake.ledger().read().sort("processed_at").select(*COUNT_COLUMNS).collect(),
        )
    )


def test_three_scheduled_runs(lake):
    land_daily_files(lake, 1, 2, 3)
    reports = run(jobs.load_warehouse, lake, LoadOptions(day(11)))
    assert [report.audit.passed for report in reports] == [True, True, True]
    assert reports[2].audit.sizes == {"fact_rows": 3, "join_rows": 3}
    assert row_multiset(lake.snapshot(GAMES).read()) == row_multiset(
        [(2020, "Winter", "Oslo"), (2021, None, "Graz")]
    )
    assert lake.snapshot(RESULTS).read().count() == 4

    land_daily_files(lake, 4, 5, 6)
    run(jobs.load_warehouse, lake, LoadOptions(day(12)))
    land_daily_files(lake, 7)
    reports = run(jobs.load_warehouse, lake, LoadOptions(day(13)))

    assert [len(report.files) for report in reports] == [1, 0, 0]
    assert read_athlete_history(lake) == row_multiset(
        get_expected_versions(day(11), day(12), day(13))
    )
    assert row_multiset(lake.snapshot(ATHLETES).read(), "athlete_id") == row_multiset(
        [(1,), (2,), (3,)]
    )
    expected_keys = [
        (xxh64(["2020", "Winter", "Oslo"]),),
        (xxh64(["2021", "Summer", "Graz"]),),
    ]
    assert row_multiset(lake.gold(DIM_GAMES).read(), "games_sk") == row_multiset(
        expected_keys
    )
    # The omitted result is deleted, and the first still references a now-expired athlete version.
    expected_results = [(1, 62.0, "Gold"), (2, 80.0, "Gold"), (4, 70.0, "Bronze")]
    assert read_results(lake) == row_multiset(
        (*result, day(12)) for result in expected_results
    )
    assert lake.ledger().read().count() == 7


@pytest.mark.parametrize(
    "table",
    [
        "silver/athletes_snapshot",
        "control/dim_athlete_journal",
        "gold/dim_athlete",
        "control/processed_files",
    ],
)
def test_scd2_load_retried_after_crash_matches_clean_run(lake, table):
    land_daily_files(lake, 1, 4, 7)
    land_csv(lake, ATHLETES, day(5))
    lake.gold(DIM_ATHLETE).create_if_absent()
    expected_history = row_multiset(
        get_expected_versions(day(20, 1), day(20, 2), day(20, 4))
    )
    with crash_while_writing(table):
        run(jobs.load_athletes, lake, BACKLOG_OPTIONS)
    assert read_athlete_history(lake) in (row_multiset([]), expected_history)

    run(jobs.load_athletes, lake, BACKLOG_OPTIONS)
    assert not run(jobs.load_athletes, lake, BACKLOG_OPTIONS).files
    assert read_athlete_history(lake) == expected_history
    expected_counts = [
        (4, 1, 3, 0, 3),
        (3, 0, 2, 1, 4),
        (0, 0, 0, 0, 4),
        (4, 0, 2, 2, 4),
    ]
    assert read_ledger_counts(lake) == expected_counts


def test_rollback_after_crash_leaves_only_reverted_files_pending(lake):
    land_daily_files(lake, 1, 4, 7)
    lake.gold(FACT_RESULTS).create_if_absent()
    with crash_while_writing("control/processed_files"):
        run(jobs.load_athletes, lake, BACKLOG_OPTIONS)
    maintenance.roll_back(lake, FACT_RESULTS, day(20, 1))
    assert len(run(jobs.load_athletes, lake, BACKLOG_OPTIONS).files) == 2
    assert read_athlete_history(lake) == row_multiset(
        get_expected_versions(day(20, 1), day(20, 2), day(20, 3))
    )


def test_backlog_can_span_multiple_loads(lake):
    land_daily_files(lake, 1, 4, 7)
    report = run(
        jobs.load_athletes, lake, LoadOptions(day(20), backlog=True, files_per_load=2)
    )
    assert [file.current_rows for file in report.files] == [3, 4, 4]
    assert read_athlete_history(lake) == row_multiset(
        get_expected_versions(day(20, 1), day(20, 2), day(20, 3))
    )


@pytest.mark.parametrize(
    "mode, medal", [(FactMode.APPEND, "Silver"), (FactMode.UPSERT, "Gold")]
)
def test_fact_merge_retains_omitted_rows_and_recovers_from_crash(lake, mode, medal):
    land_daily_files(lake, 1, 2, 3)
    run(jobs.load_warehouse, lake, LoadOptions(day(11), fact_mode=mode))
    land_daily_files(lake, 6)
    with crash_while_writing("control/processed_files"):
        run(jobs.load_results, lake, LoadOptions(day(12), fact_mode=mode))
    assert (
        run(jobs.load_results, lake, LoadOptions(day(12), fact_mode=mode))
        .files[0]
        .raw_rows
        == 3
    )
    actual = row_multiset(lake.star(FACT_RESULTS).joined(), "athlete_id", "medal")
    assert actual == row_multiset([(1, "Gold"), (2, medal), (3, None)])


def test_fact_merge_processes_all_pending_files(lake):
    land_daily_files(lake, 1, 2, 3, 6)
    reports = run(
        jobs.load_warehouse, lake, LoadOptions(day(11), fact_mode=FactMode.UPSERT)
    )
    assert [file.raw_rows for file in reports[-1].files] == [4, 3]
    assert row_multiset(lake.gold(FACT_RESULTS).read(), "medal") == row_multiset(
        [("Gold",), ("Gold",), (None,)]
    )


def test_ledger_attributes_new_member_to_first_file_containing_it(lake):
    land_daily_files(lake, 2, 5)
    assert run(jobs.load_games, lake, BACKLOG_OPTIONS).audit.sizes == {"rows": 2}
    assert read_ledger_counts(lake) == [(3, 1, 1, 0, 1), (2, 0, 1, 0, 2)]


def test_insert_only_load_is_idempotent_after_crash(lake):
    land_daily_files(lake, 5)
    with crash_while_writing("control/processed_files"):
        run(jobs.load_games, lake)
    run(jobs.load_games, lake)
    assert (lake.gold(DIM_GAMES).read().count(), lake.ledger().read().count()) == (2, 1)


def test_stale_athlete_file_requires_allow_stale(lake):
    land_daily_files(lake, 1, 4)
    assert run(jobs.load_athletes, lake).files[0].modified_at == day(4)
    with pytest.raises(StaleDeliveryError):
        run(jobs.load_athletes, lake)
    assert run(jobs.load_athletes, lake, BACKLOG_OPTIONS).stale_files == 1
    report = run(jobs.load_athletes, lake, LoadOptions(allow_stale=True))
    assert report.files[0].modified_at == day(1)


def test_late_arriving_games_file_is_loaded(lake):
    land_daily_files(lake, 5)
    run(jobs.load_games, lake)
    land_csv(lake, GAMES, day(1), "2018,Winter,Lahti")
    assert run(jobs.load_games, lake).files[0].current_rows == 3


def test_load_matches_rebuild_for_multipart_delivery(spark, lake, tmp_path):
    rebuilt_lake = Lake(spark, str(tmp_path / "rebuilt"))
    header = ",".join(ATHLETES.columns)
    for target_lake in (lake, rebuilt_lake):
        write_file(
            target_lake,
            "athletes_1.csv/a.csv",
            day(1),
            f"{header}\n1,Ada,F,1990,170,70",
        )
        write_file(
            target_lake,
            "athletes_1.csv/b.csv",
            day(2),
            f"{header}\n1,Ada,F,1990,170,60",
        )
    run(jobs.load_athletes, lake, LoadOptions(day(2)))
    jobs.rebuild_warehouse(spark, rebuilt_lake.base_path)
    assert (
        read_athlete_history(lake)
        == read_athlete_history(rebuilt_lake)
        == row_multiset([(1, 70.0, day(2), None, True)])
    )


@pytest.mark.parametrize(
    "job", [jobs.load_athletes, jobs.load_games, jobs.load_results]
)
def test_job_fails_without_input_files(lake, job):
    with pytest.raises(NothingToLoadError):
        run(job, lake)


def test_fact_load_requires_dimensions(lake):
    land_daily_files(lake, 3)
    with pytest.raises(MissingTableError):
        run(jobs.load_results, lake)
    land_csv(lake, ATHLETES, day(1), "1,Ada", header="athlete_id,full_name")
    with pytest.raises(BadHeaderError, match="weight"):
        run(jobs.load_warehouse, lake)
    assert not lake.gold(FACT_RESULTS).exists() and not lake.ledger().exists()


@pytest.mark.parametrize("files_per_load", [1, 64])
def test_backlog_stops_at_file_with_bad_header(lake, files_per_load):
    options = LoadOptions(day(20), backlog=True, files_per_load=files_per_load)
    land_daily_files(lake, 1, 4, 7)
    land_csv(lake, ATHLETES, day(5), "1,Ada", header="athlete_id,full_name")
    with pytest.raises(BadHeaderError, match="weight"):
        run(jobs.load_athletes, lake, options)
    assert row_multiset(lake.ledger().read(), "modified_at") == row_multiset(
        [(day(1),), (day(4),)]
    )

    land_csv(lake, ATHLETES, day(5))
    run(jobs.load_athletes, lake, options)
    assert read_athlete_history(lake) == row_multiset(
        get_expected_versions(day(20, 1), day(20, 2), day(20, 4))
    )


def test_strict_load_does_not_mark_file_processed_when_checks_fail(spark, lake):
    duplicate_rows = [(1, 1999, "Winter", "Lahti")] * 2
    lake.gold(DIM_GAMES).replace(create_df(spark, DIM_GAMES.columns, duplicate_rows))
    land_daily_files(lake, 2)
    with pytest.raises(IntegrityError, match="repeated_keys"):
        run(jobs.load_games, lake, LoadOptions(strict=True))
    assert not lake.ledger().exists()
    assert row_multiset(
        lake.table("checks", "dim_games_repeated_keys").read()
    ) == row_multiset([(1, 2)])


def test_rebuilt_lake_retains_facts_until_next_load_completes(spark, lake):
    land_daily_files(lake, *range(1, 8))
    jobs.rebuild_warehouse(spark, lake.base_path)
    replayed_results = [
        (1, 60.0, "Gold", day(3)),
        (2, 80.0, "Silver", day(3)),
        (3, 55.0, None, day(3)),
    ]
    replayed_results.append((4, 70.0, "Bronze", day(6)))
    assert read_athlete_history(lake) == row_multiset(
        get_expected_versions(day(1), day(4), day(7))
    )
    assert read_results(lake) == row_multiset(replayed_results)
    with pytest.raises(FileExistsError):
        jobs.rebuild_warehouse(spark, lake.base_path)

    land_csv(lake, RESULTS, day(8), "3,2021,Summer,Graz,Judo,Open,Gold")
    with crash_while_writing("gold/fact_results"):
        run(jobs.load_warehouse, lake, LoadOptions(day(9)))
    assert read_results(lake) == row_multiset(replayed_results)
    run(jobs.load_warehouse, lake, LoadOptions(day(9)))
    assert read_results(lake) == row_multiset([(3, 56.0, "Gold", day(9))])
    assert lake.ledger().read().count() == 8
