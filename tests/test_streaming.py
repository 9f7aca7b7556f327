"""Streaming tests using synthetic CSV files that arrive over time, with crashes and restarts."""

import shutil
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from starloom.plans.intake import LoadOptions
from starloom.plans.maintenance import compact_lake
from starloom.sources.deliveries import stream_deliveries
from starloom.sports import (
    ATHLETES,
    DIM_ATHLETE,
    DIM_GAMES,
    FACT_RESULTS,
    FEEDS,
    GAMES,
    RESULTS,
)
from starloom.streaming.dimensions import stream_history, stream_members
from starloom.streaming.facts import stream_facts
from starloom.streaming.monitor import metrics_table, stream_feed_metrics
from starloom.streaming.runner import await_all
from starloom.streaming.standings import standings_table, stream_standings
from starloom.streaming.triggers import watch_raw_folder
from tests.support.crashes import crash_after_writing, crash_while_writing
from tests.support.duck import xxh64
from tests.support.rows import row_multiset, day, land_csv, create_df
from tests.support.storage import get_written_partitions, spoil_files
from tests.support.story import VERSION_COLUMNS, land_daily_files, get_expected_versions


def lines(lake, feed):
    return stream_deliveries(lake.spark, lake.raw_folder, feed)


def test_history_stream_matches_batch_load_and_quarantines_late_records(lake):
    def run_stream():
        await_all(stream_history(lake, DIM_ATHLETE, lines(lake, ATHLETES)))

    land_daily_files(lake, 1)
    run_stream()
    land_daily_files(lake, 4, 7)
    with crash_after_writing("gold/dim_athlete"):
        run_stream()
    land_csv(lake, ATHLETES, day(6), "1,Ada,F,1990,170,99")
    run_stream()
    history_df = lake.gold(DIM_ATHLETE).read()
    assert row_multiset(history_df, *VERSION_COLUMNS) == row_multiset(
        get_expected_versions(day(1), day(4), day(7))
    )
    assert row_multiset(
        lake.quarantine("dim_athlete_late").read(), "weight"
    ) == row_multiset([(99.0,)])


def test_member_stream_inserts_each_member_exactly_once(lake):
    def run_stream():
        await_all(stream_members(lake, DIM_GAMES, lines(lake, GAMES)))

    lake.gold(DIM_GAMES).create_if_absent()
    land_daily_files(lake, 2)
    with crash_after_writing("gold/dim_games"):
        run_stream()
    land_daily_files(lake, 5)
    run_stream()
    assert row_multiset(lake.gold(DIM_GAMES).read(), "city") == row_multiset(
        [("Oslo",), ("Graz",)]
    )


def test_stream_accepts_reordered_columns_and_quarantines_invalid_file(lake):
    land_csv(lake, GAMES, day(2), "2020,Oslo,Winter", header="year,CITY,season")
    invalid_file = land_csv(lake, GAMES, day(3), "2021,Summer", header="year,season")
    land_csv(lake, GAMES, day(4), "2022,Summer,Graz")
    await_all(stream_members(lake, DIM_GAMES, lines(lake, GAMES)))
    assert row_multiset(lake.gold(DIM_GAMES).read(), "city") == row_multiset(
        [("Oslo",), ("Graz",)]
    )
    rejected_df = lake.quarantine("dim_games_refused_files").read()
    assert row_multiset(rejected_df) == row_multiset(
        [(invalid_file, "lacks or repeats the column city")]
    )


def test_late_record_does_not_become_current_after_no_op_update(lake):
    for day_number, weight in ((1, 60), (7, 60), (6, 99)):
        land_csv(lake, ATHLETES, day(day_number), f"1,Ada,F,1990,170,{weight}")
        await_all(stream_history(lake, DIM_ATHLETE, lines(lake, ATHLETES)))
    assert row_multiset(
        lake.gold(DIM_ATHLETE).read(), "weight", "is_current"
    ) == row_multiset([(60.0, True)])
    assert row_multiset(
        lake.quarantine("dim_athlete_late").read(), "weight"
    ) == row_multiset([(99.0,)])
    assert sum(map(bool, get_written_partitions(lake.gold(DIM_ATHLETE)))) == 1


def test_large_micro_batch_is_merged_in_chunks_of_whole_files(spark, lake):
    land_daily_files(lake, 1, 4, 7)
    chunked_stream = stream_deliveries(
        spark, lake.raw_folder, ATHLETES, bytes_per_step=1
    )
    await_all(stream_history(lake, DIM_ATHLETE, chunked_stream))
    table = lake.gold(DIM_ATHLETE)
    assert row_multiset(table.read(), *VERSION_COLUMNS) == row_multiset(
        get_expected_versions(day(1), day(4), day(7))
    )
    assert sum(map(bool, get_written_partitions(table))) == 3


def test_small_micro_batch_reads_and_writes_only_affected_partitions(lake):
    def run_results_streams():
        fact_query = stream_facts(lake, FACT_RESULTS, lines(lake, RESULTS))
        await_all(fact_query, stream_standings(lake, lines(lake, RESULTS)))

    athlete_table = lake.gold(DIM_ATHLETE)
    fact_table = lake.gold(FACT_RESULTS)
    medal_moves_table = lake.table("control", "medal_moves")
    land_csv(lake, ATHLETES, day(1), *(f"{n},Ada,F,1990,170,60" for n in range(1, 100)))
    land_daily_files(lake, 5, 6)
    games_query = stream_members(lake, DIM_GAMES, lines(lake, GAMES))
    await_all(games_query, stream_history(lake, DIM_ATHLETE, lines(lake, ATHLETES)))
    run_results_streams()

    land_csv(lake, RESULTS, day(8), "5,2021,Summer,Graz,Judo,Open,Gold")
    oslo_partition = f"games_sk={xxh64(['2020', 'Winter', 'Oslo'])}"
    with spoil_files(fact_table, oslo_partition), spoil_files(
        medal_moves_table, "year=2020"
    ):
        run_results_streams()
    assert get_written_partitions(medal_moves_table)[-1] == {"year=2021"}
    assert (len(get_written_partitions(fact_table)[-1]), fact_table.read().count()) == (
        1,
        4,
    )

    target_file = (
        athlete_table.read()
        .where("athlete_id = 7")
        .select(input_file_name())
        .first()[0]
    )
    target_partition = target_file.split("/")[-2]
    land_csv(lake, ATHLETES, day(9), "7,Ada,F,1990,170,61")
    with spoil_files(
        athlete_table, *get_written_partitions(athlete_table)[-1] - {target_partition}
    ):
        await_all(stream_history(lake, DIM_ATHLETE, lines(lake, ATHLETES)))
    assert get_written_partitions(athlete_table)[-1] == {
        target_partition,
        "key_part=closed",
    }
    assert row_multiset(athlete_table.read(), "is_current") == {
        (True,): 99,
        (False,): 1,
    }


def test_fact_stream_restart_does_not_duplicate_facts_or_orphans(spark, lake):
    def run_stream():
        await_all(stream_facts(lake, FACT_RESULTS, lines(lake, RESULTS)))

    athletes = [
        (10 * n, n, "a", "F", 1990, 170.0, 60.0, day(1), None, True) for n in (1, 2, 3)
    ]
    lake.gold(DIM_ATHLETE).replace(create_df(spark, DIM_ATHLETE.columns, athletes))
    lake.gold(DIM_GAMES).replace(
        create_df(spark, DIM_GAMES.columns, [(7, 2020, "Winter", "Oslo")])
    )
    land_daily_files(lake, 3)
    with crash_while_writing("quarantine/fact_results_unresolved"):
        run_stream()
    land_daily_files(lake, 6)
    run_stream()
    facts = row_multiset(lake.gold(FACT_RESULTS).read(), "athlete_sk", "medal")
    assert facts == row_multiset(
        [(10, "Gold"), (20, "Silver"), (20, "Gold"), (30, None)]
    )
    orphans_df = lake.quarantine("fact_results_unresolved").read()
    assert row_multiset(orphans_df, "athlete_id", "landed_at") == row_multiset(
        [(4, day(3)), (4, day(6))]
    )


def test_standings_stream_applies_corrections_and_ignores_stale_records(lake):
    def run_stream():
        await_all(stream_standings(lake, lines(lake, RESULTS)))

    land_daily_files(lake, 3)
    run_stream()
    land_daily_files(lake, 6)
    with crash_while_writing("marts/medal_standings"):
        run_stream()
    land_csv(lake, RESULTS, day(5), "2,2020,Winter,Oslo,Luge,Double,Bronze")
    land_csv(lake, RESULTS, day(8), "4,2021,Summer,Graz,Judo,Open,")
    run_stream()
    assert row_multiset(standings_table(lake).read()) == row_multiset(
        [
            (2020, "Winter", "Oslo", "Luge", 3, 2, 0, 0, day(6)),
            (2021, "Summer", "Graz", "Judo", 1, 0, 0, 0, day(8)),
        ]
    )


def test_streams_resume_after_compaction_and_obsolete_folder_cleanup(lake):
    def run_streams(*days):
        land_daily_files(lake, *days)
        history_query = stream_history(lake, DIM_ATHLETE, lines(lake, ATHLETES))
        await_all(history_query, stream_standings(lake, lines(lake, RESULTS)))

    run_streams(1, 3)
    run_streams(4, 6)
    for folder in compact_lake(lake, FACT_RESULTS):
        shutil.rmtree(folder.removeprefix("file:"))
    assert len(lake.table("control", "medal_moves").loads()) == 1

    land_csv(lake, RESULTS, day(8), "2,2020,Winter,Oslo,Luge,Double,Bronze")
    run_streams(7)
    history_df = lake.gold(DIM_ATHLETE).read()
    assert row_multiset(history_df, *VERSION_COLUMNS) == row_multiset(
        get_expected_versions(day(1), day(4), day(7))
    )
    standings = row_multiset(
        standings_table(lake).read(), "sport", "results", "gold", "bronze"
    )
    assert standings == row_multiset([("Luge", 3, 1, 1), ("Judo", 1, 0, 1)])


def test_feed_metrics_count_each_record_once_including_late_arrivals(lake):
    def run_stream():
        await_all(
            stream_feed_metrics(lake, {feed: lines(lake, feed) for feed in FEEDS})
        )

    metrics_table(lake).create_if_absent()
    land_csv(lake, ATHLETES, day(30), "5,Eve,F,1990,170,60")
    with crash_after_writing("marts/daily_feed_figures"):
        run_stream()
    land_daily_files(lake, 1, 5)
    run_stream()
    assert row_multiset(metrics_table(lake).read()) == row_multiset(
        [
            ("athletes", date(2026, 1, 1), 4, 1, 0.25, day(1), day(1)),
            ("athletes", date(2026, 1, 30), 1, 0, 0.0, day(30), day(30)),
            ("games", date(2026, 1, 5), 2, 0, 0.0, day(5), day(5)),
        ]
    )


def test_file_arrival_triggers_load_jobs(lake):
    land_daily_files(lake, 1, 2, 3)
    await_all(*watch_raw_folder(lake, FACT_RESULTS, LoadOptions(day(20))))
    assert lake.gold(FACT_RESULTS).read().count() == 3

    queries = watch_raw_folder(
        lake, FACT_RESULTS, LoadOptions(day(20)), every="200 milliseconds"
    )
    try:
        land_daily_files(lake, 4, 5, 6)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    results = row_multiset(lake.star(FACT_RESULTS).joined(), "weight", "city")
    assert results == row_multiset([(62.0, "Oslo"), (80.0, "Oslo"), (70.0, "Graz")])
    assert lake.ledger().read().count() == 6


def test_failing_feed_does_not_stop_other_feeds(lake):
    land_csv(lake, ATHLETES, day(1), "1", header="athlete_id")
    land_daily_files(lake, 5)
    with pytest.raises(StreamingQueryException, match="lacks or repeats"):
        await_all(*watch_raw_folder(lake, FACT_RESULTS))
    assert row_multiset(
        lake.ledger().read(), "modified_at", "added_rows"
    ) == row_multiset([(day(5), 2)])
