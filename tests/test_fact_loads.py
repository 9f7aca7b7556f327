"""Test fact table backlogs, late files, rollbacks and partitioning. All data is synthetic."""

from dataclasses import replace

import pytest

from starloom import Lake, jobs
from starloom.plans import fact_updates, maintenance
from starloom.plans.intake import FactMode, LoadOptions
from starloom.sources.deliveries import BadHeaderError
from starloom.sources.tables import MissingTableError, Table
from starloom.sports import CONTEST, DIM_ATHLETE, DIM_GAMES, FACT_RESULTS, RESULTS
from tests.support.crashes import crash_while_writing
from tests.support.rows import row_multiset, day, land_csv, create_df, write_file
from tests.support.storage import get_written_partitions, spoil_files

ATHLETE_ROWS = [
    (10 * n, n, "a", "F", 1990, 170.0, 60.0, day(1), None, True) for n in (1, 2, 3, 4)
]
GAMES_ROWS = [(7, 2020, "Winter", "Oslo"), (8, 2021, "Summer", "Graz")]
STORED_FACTS = [
    (10, 7, "Luge", "Single", "Gold", day(1)),
    (20, 8, "Judo", "Open", None, day(1)),
]


@pytest.fixture(scope="module")
def origins(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("origins")
    for spec, rows in zip(
        FACT_RESULTS.tables, (ATHLETE_ROWS, GAMES_ROWS, STORED_FACTS)
    ):
        create_df(spark, spec.columns, rows).write.parquet(str(folder / spec.name))
    return {spec.name: str(folder / spec.name) for spec in FACT_RESULTS.tables}


@pytest.fixture
def lake(spark, tmp_path, origins):
    dimension_paths = {
        spec.name: origins[spec.name] for spec in (DIM_ATHLETE, DIM_GAMES)
    }
    return Lake(spark, str(tmp_path / "lake"), dimension_paths)


def make_luge_line(athlete_id, medal):
    return f"{athlete_id},2020,Winter,Oslo,Luge,Single,{medal}"


def load(lake, run_time, mode, **options):
    options = LoadOptions(run_time, backlog=True, fact_mode=mode, **options)
    return jobs.load_results(lake.spark, lake.base_path, options, origins=lake.origins)


def read_medals(lake):
    return row_multiset(
        lake.gold(FACT_RESULTS).read(), "athlete_sk", "medal", "load_ts"
    )


def test_rebuild_backlog_records_only_files_loaded_before_failure(lake):
    land_csv(lake, RESULTS, day(2), make_luge_line(1, "Gold"), make_luge_line(9, ""))
    land_csv(lake, RESULTS, day(3), make_luge_line(2, "Gold"))
    land_csv(lake, RESULTS, day(4), "3", header="athlete_id")
    land_csv(lake, RESULTS, day(5), make_luge_line(4, "Gold"))
    with pytest.raises(BadHeaderError, match="results_04"):
        load(lake, day(9), FactMode.REBUILD)
    ledger_rows = row_multiset(
        lake.ledger().read(), "modified_at", "raw_rows", "added_rows"
    )
    assert ledger_rows == row_multiset([(day(2), 2, 1), (day(3), 1, 1)])


@pytest.mark.parametrize("files_per_load", [1, 2, 64])
@pytest.mark.parametrize("mode", [FactMode.APPEND, FactMode.UPSERT])
def test_backlog_merge_is_independent_of_batch_size(lake, mode, files_per_load):
    land_csv(
        lake,
        RESULTS,
        day(2),
        make_luge_line(1, "Gold"),
        make_luge_line(2, "Silver"),
        make_luge_line(4, ""),
    )
    land_csv(
        lake,
        RESULTS,
        day(3),
        make_luge_line(1, "Bronze"),
        make_luge_line(2, "Gold"),
        make_luge_line(3, ""),
    )
    land_csv(
        lake,
        RESULTS,
        day(4),
        make_luge_line(1, "Gold"),
        make_luge_line(2, "Gold"),
        make_luge_line(4, ""),
    )
    report = load(lake, day(9), mode, files_per_load=files_per_load)
    expected_by_mode = {
        FactMode.APPEND: [(10, "Gold", day(9, 1)), (20, "Silver", day(9, 1))],
        FactMode.UPSERT: [(10, "Gold", day(9, 3)), (20, "Gold", day(9, 2))],
    }
    assert read_medals(lake) == row_multiset(
        [*expected_by_mode[mode], (30, None, day(9, 2)), (40, None, day(9, 1))]
    )
    assert [(f.added_rows, f.current_rows) for f in report.files] == [
        (3, 3),
        (1, 4),
        (0, 4),
    ]


@pytest.mark.parametrize("mode", [FactMode.APPEND, FactMode.UPSERT])
def test_late_files_insert_new_facts_without_overwriting_existing(lake, mode):
    header = ",".join(RESULTS.columns)
    write_file(lake, "results_b.csv", day(5), f"{header}\n{make_luge_line(1, 'Gold')}")
    load(lake, day(8), mode)
    write_file(
        lake,
        "results_a.csv",
        day(5),
        f"{header}\n{make_luge_line(1, 'Silver')}\n{make_luge_line(2, '')}",
    )
    land_csv(lake, RESULTS, day(3), make_luge_line(1, "Bronze"), make_luge_line(3, ""))
    assert len(load(lake, day(9), mode).files) == 2
    expected = [(10, "Gold", day(8, 1)), (30, None, day(9, 1)), (20, None, day(9, 2))]
    assert read_medals(lake) == row_multiset(expected)


@pytest.mark.parametrize("mode", FactMode)
def test_rollback_restores_facts_from_previous_load(lake, mode):
    land_csv(
        lake,
        RESULTS,
        day(2),
        make_luge_line(1, "Silver"),
        make_luge_line(2, ""),
        make_luge_line(2, ""),
    )
    load(lake, day(7), mode)
    baseline_rows = read_medals(lake)
    bad_file = land_csv(
        lake, RESULTS, day(3), make_luge_line(1, "Gold"), make_luge_line(3, "")
    )
    with crash_while_writing("gold/fact_results"):
        load(lake, day(9), mode)
    load(lake, day(10), mode)
    assert read_medals(lake) != baseline_rows
    maintenance.roll_back(lake, FACT_RESULTS, day(8))
    assert read_medals(lake) == baseline_rows
    assert (bad_file,) not in row_multiset(lake.ledger().read(), "file_name")


def test_rollback_can_target_file_within_merged_batch(lake):
    for day_of_month, medal in enumerate(["Bronze", "Silver", "Gold"], 2):
        land_csv(lake, RESULTS, day(day_of_month), make_luge_line(1, medal))
    load(lake, day(9), FactMode.UPSERT)
    maintenance.roll_back(lake, FACT_RESULTS, day(9, 2))
    assert read_medals(lake) == row_multiset([(10, "Silver", day(9, 2))])


def test_rebuild_rollback_fails_after_compaction_removes_earlier_files(lake):
    land_csv(lake, RESULTS, day(2), make_luge_line(1, "Silver"))
    land_csv(lake, RESULTS, day(3), make_luge_line(1, "Gold"))
    load(lake, day(9), FactMode.REBUILD)
    maintenance.compact_table(lake.gold(FACT_RESULTS))
    with pytest.raises(MissingTableError, match="gone"):
        maintenance.roll_back(lake, FACT_RESULTS, day(9, 1))
    assert read_medals(lake) == row_multiset([(10, "Gold", day(9, 2))])


def test_single_contest_batch_reads_and_writes_one_partition(spark, lake, origins):
    def make_batch(athlete_id, medal):
        row = (athlete_id, 2020, "Winter", "Oslo", "Luge", "Single", medal)
        return create_df(spark, RESULTS.columns, [row])

    lake = replace(lake, origins=origins)
    table = lake.gold(FACT_RESULTS)
    fact_updates.upsert_facts(lake, FACT_RESULTS, make_batch(1, "Silver"), day(2))
    assert get_written_partitions(table) == [{"games_sk=7", "games_sk=8"}]

    with spoil_files(table, "games_sk=8"):
        assert (
            fact_updates.upsert_facts(
                lake, FACT_RESULTS, make_batch(1, None), day(3)
            ).updated
            == 1
        )
        fact_updates.append_new_facts(lake, FACT_RESULTS, make_batch(2, "Gold"), day(4))
        fact_updates.restate_scopes(
            lake, FACT_RESULTS, make_batch(9, "Gold"), CONTEST, day(5)
        )
    assert get_written_partitions(table)[1:] == [{"games_sk=7"}, {"games_sk=7"}, set()]
    assert row_multiset(table.read()) == row_multiset(STORED_FACTS[1:])

    maintenance.roll_back(lake, FACT_RESULTS, day(4))
    assert read_medals(lake) == row_multiset(
        [(10, None, day(3)), (20, "Gold", day(4)), (20, None, day(1))]
    )


def test_compaction_deletes_only_files_written_by_current_process(spark, lake):
    table = lake.gold(FACT_RESULTS)
    facts_df = create_df(spark, FACT_RESULTS.columns, STORED_FACTS)
    facts_df.coalesce(1).write.parquet(f"{table.path}/load=000001-append-elsewhere")
    Table(spark, table.path, table.columns).append(facts_df.coalesce(1))
    table.append(facts_df)
    with crash_while_writing("gold/fact_results"):
        maintenance.compact_table(table)
    report = maintenance.compact_table(table)
    assert row_multiset(table.read()) == row_multiset(STORED_FACTS * 3)
    assert (report.files_before, report.files_after) == (4, 2)
    assert report.bytes_before > report.bytes_after > 0
    assert [load.path for load in table.loads()[:-1]] == report.obsolete
    assert [folder.rpartition("-")[2] for folder in report.obsolete] == ["elsewhere"]
