"""End-to-end CLI test that follows a typical operator workflow."""

from starloom import Lake, cli
from starloom.sports import DIM_ATHLETE, FACT_RESULTS
from tests.support.rows import row_multiset
from tests.support.story import land_daily_files


def test_cli_loads_queries_and_repairs_lake(spark, lake, tmp_path, capsys):
    def run_cli(command, *args):
        return cli.main([command, lake.base_path, *args], spark)

    def capture_output(command, *args):
        assert run_cli(command, *args) == 0
        return capsys.readouterr().out

    assert run_cli("load", "--feed", "athletes") == cli.EXIT_NOTHING_TO_LOAD
    land_daily_files(lake, 1, 2, 3)
    assert "bad_number" in capture_output("inspect", "bad_fields")
    assert run_cli("load", "--run-time", "2026-01-11") == 0
    query = (
        "SELECT full_name, medal FROM fact_results JOIN dim_athlete USING (athlete_sk)"
    )
    assert "|Ada      |Gold  |" in capture_output("sql", query)
    assert "Luge" in capture_output("report", "top_medalists")
    assert run_cli("export", "--view", "wide_results") == 0
    assert row_multiset(spark.table("wide_results"), "year") == row_multiset(
        [(2020,)] * 3
    )
    assert run_cli("views", "sports") == run_cli("inbox") == 0
    assert "Ada" in capture_output("report", "master_records")
    assert run_cli("train", "weight") == 0
    assert lake.table("marts", "weight_predictions").read().count() == 3
    assert lake.table("marts", "fact_results_wide").read().count() == 3

    athlete_table = lake.gold(DIM_ATHLETE)
    baseline_rows = row_multiset(athlete_table.read())
    land_daily_files(lake, 4)
    assert run_cli("load", "--feed", "athletes", "--run-time", "2026-01-12") == 0
    assert "athletes_04" not in capture_output("queue")
    assert run_cli("rollback", "2026-01-11") == 0
    assert "athletes_04" in capture_output("queue")

    athlete_table.append(athlete_table.read())
    assert run_cli("check") == cli.EXIT_CHECK_FAILED
    assert run_cli("repair") == 0
    lake.gold(FACT_RESULTS).append(lake.gold(FACT_RESULTS).read())
    assert run_cli("clean", "reloaded_facts") == 0
    compact_output = capture_output("compact")
    assert "gold/dim_athlete/load=000001" in compact_output
    assert compact_output.count("silver/athletes_snapshot/") == 1
    assert run_cli("check") == 0
    assert row_multiset(athlete_table.read()) == baseline_rows
    assert (
        lake.gold(FACT_RESULTS).read().count()
        == spark.table("sports.fact_results").count()
        == 3
    )

    rekeyed_lake = Lake(spark, str(tmp_path / "rekeyed"))
    assert run_cli("rekey", rekeyed_lake.base_path) == 0
    assert row_multiset(rekeyed_lake.gold(DIM_ATHLETE).read()) == baseline_rows
    assert row_multiset(rekeyed_lake.ledger().read()) == row_multiset(
        lake.ledger().read()
    )
