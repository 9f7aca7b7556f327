"""Tests for incremental inbox loads, using small synthetic files (some deliberately malformed)."""

from dataclasses import astuple
from pathlib import Path

import pytest

from starloom.plans.inbox_load import inbox_folder, load_inbox
from starloom.sources.uploads import read_uploads
from starloom.sports import ATHLETES, DIM_ATHLETE, FACT_RESULTS, GAMES, RESULTS
from tests.support.crashes import crash_while_writing
from tests.support.rows import row_multiset, day
from tests.support.story import ATHLETE_FILES, GAMES_FILES, RESULT_FILES


def upload(lake, feed, suffix, lines, header=None):
    path = Path(inbox_folder(lake), feed.name, f"{feed.name}_{suffix}.csv")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([",".join(feed.columns) if header is None else header, *lines])
    )
    return path.name


def upload_days(lake, *days):
    for feed, files_by_day in (
        (ATHLETES, ATHLETE_FILES),
        (GAMES, GAMES_FILES),
        (RESULTS, RESULT_FILES),
    ):
        for day_number in files_by_day.keys() & set(days):
            upload(lake, feed, day_number, files_by_day[day_number])


def get_report_counts(reports):
    return [astuple(report)[2:] for report in reports]


def test_loads_only_new_files_and_resumes_after_crash(lake):
    upload_days(lake, 1, 2, 3)
    empty_file = upload(lake, GAMES, "[é+%20] empty", [], header="")
    missing_columns_file = upload(lake, GAMES, "short", ["2030"], header="year")
    Path(inbox_folder(lake), "games", "notes.txt").write_text(
        "year,season,city\n2031,a,b"
    )
    initial_reports = load_inbox(lake, FACT_RESULTS, day(10))
    assert get_report_counts(initial_reports) == [
        (1, 0, 4, 3),
        (4, 3, 3, 1),
        (1, 0, 4, 3),
    ]
    quarantined_files = row_multiset(
        lake.quarantine("games_inbox").read(), "file_name", "reason"
    )
    expected_reasons = {
        empty_file: "no header",
        missing_columns_file: "missing: season,city",
        "notes.txt": "misnamed",
    }
    assert quarantined_files == row_multiset(expected_reasons.items())

    upload_days(lake, 4, 5, 6)
    with pytest.raises(FileExistsError):
        load_inbox(lake, FACT_RESULTS, day(10))
    with crash_while_writing("gold/fact_results"):
        load_inbox(lake, FACT_RESULTS, day(11))
    assert lake.table("control", "results_inbox").read().count() == 1

    resumed_counts = [(1, 0, 3, 5), (1, 0, 2, 2), (1, 0, 3, 4)]
    noop_counts = [(0, 0, 0, row_count) for *_, row_count in resumed_counts]
    assert (
        get_report_counts(load_inbox(lake, FACT_RESULTS, day(12)))
        == resumed_counts + noop_counts
    )
    effective_from_counts = row_multiset(
        lake.gold(DIM_ATHLETE).read(), "effective_from"
    )
    assert effective_from_counts == {(day(10),): 3, (day(11),): 2}
    archived_files = {
        file.name: file for file in Path(lake.path("uploads", "archive")).rglob("*.csv")
    }
    assert (len(archived_files), archived_files[missing_columns_file].read_text()) == (
        8,
        "year\n2030",
    )


def test_reads_small_files_in_few_tasks_without_data_loss(spark, tmp_path):
    sc = spark.sparkContext
    session = spark.newSession()
    # With this setting, Spark creates one partition per file.
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    file_contents = {
        f"games_{n} +%é.csv": "x" * (n % 10) for n in range(20 * sc.defaultParallelism)
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)

    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        actual = row_multiset(
            read_uploads(session, str(tmp_path)), "file_name", "csv_text"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert actual == row_multiset(file_contents.items())
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < len(file_contents) // 2
