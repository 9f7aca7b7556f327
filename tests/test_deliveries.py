"""Test listing and reading raw files. All are synthetic, and some are intentionally malformed."""

from datetime import datetime

import pytest

from starloom.plans.upload_load import append_evolving_uploads, ingest_uploads
from starloom.sources import deliveries
from starloom.sources.uploads import read_uploads
from starloom.sports import GAMES, RESULTS
from tests.support.rows import row_multiset, day, land_csv, write_file


def read(lake, file_name):
    return deliveries.read_delivery(lake.spark, lake.path("raw", file_name), GAMES)


def test_columns_resolve_by_name_and_rows_are_padded_or_truncated(lake):
    lines = ['"Oslo, \\"N\\"",x, 2020 ,NA', "Graz,x", ',x,"",Winter,surplus']
    file_name = land_csv(lake, GAMES, day(1), *lines, header="﻿CITY,note,year,Season")
    expected = [
        (" 2020 ", "NA", 'Oslo, "N"'),
        (None, None, "Graz"),
        (None, "Winter", None),
    ]
    assert row_multiset(read(lake, file_name)) == row_multiset(expected)


@pytest.mark.parametrize(
    "header", ["year,season", "year,season,city,City", "year;season;city"]
)
def test_rejects_header_with_missing_or_duplicate_columns(lake, header):
    with pytest.raises(deliveries.BadHeaderError, match="city"):
        read(lake, land_csv(lake, GAMES, day(1), header=header))


def test_lists_and_reads_single_file_and_multipart_deliveries(lake):
    assert lake.listing().isEmpty()
    special_name = "games_[é+%20] copy.csv"
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    write_file(lake, special_name, dst_gap_time, "year,season,city\n1,a,b\n")
    write_file(lake, "games_large.csv/part-0.csv", day(2), "year,season,city\n2,a,b\n")
    write_file(lake, "games_large.csv/part-1.csv", day(2), "year,season,city\n3,a,b\n")
    assert row_multiset(lake.listing()) == row_multiset(
        [(special_name, dst_gap_time), ("games_large.csv", day(2))]
    )
    assert row_multiset(read(lake, special_name)) == row_multiset([("1", "a", "b")])

    raw_df = deliveries.read_deliveries(lake.spark, lake.raw_folder, GAMES)
    expected = [
        (special_name, dst_gap_time, "1"),
        *(("games_large.csv", day(2), year) for year in "23"),
    ]
    assert row_multiset(raw_df, "file_name", "landed_at", "year") == row_multiset(
        expected
    )
    assert deliveries.read_deliveries(lake.spark, lake.raw_folder, RESULTS).isEmpty()


def test_reads_each_feed_file_with_its_own_header(lake):
    land_csv(lake, GAMES, day(1), "2020,Winter,Oslo")
    land_csv(
        lake, GAMES, day(2), "x,2020,Oslo,Winter,y", header="note,year,CITY,season,note"
    )
    write_file(lake, "games_still_empty.csv", day(3), "")
    raw_df = deliveries.read_deliveries(lake.spark, lake.raw_folder, GAMES)
    assert row_multiset(raw_df, *GAMES.columns) == row_multiset(
        [("2020", "Winter", "Oslo")] * 2
    )


def test_part_file_with_reordered_columns_is_read_correctly_or_rejected(
    lake, monkeypatch
):
    write_file(lake, "games_large.csv/part-0.csv", day(2), "year,season,city\n2,a,b\n")
    write_file(lake, "games_large.csv/part-1.csv", day(2), "year,city,season\n3,b,a\n")
    assert row_multiset(read(lake, "games_large.csv")) == row_multiset(
        [("2", "a", "b"), ("3", "a", "b")]
    )
    monkeypatch.setattr(deliveries, "SMALL_FILE_BYTES", 0)
    with pytest.raises(Exception, match="games_large"):
        read(lake, "games_large.csv").collect()


def test_spark_job_count_is_independent_of_file_count(spark, lake):
    def count_jobs(file_count):
        for index in range(file_count):
            write_file(
                lake, f"games_{index}.csv", day(1), f"city,year,season\na,{index},b\n"
            )
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := f"reading {file_count} files"
        )
        try:
            assert len(lake.raw(GAMES).collect()) == file_count
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(20) == count_jobs(200) < 6


def test_feed_listing_excludes_other_feeds(lake):
    games_file = land_csv(lake, GAMES, day(1))
    land_csv(lake, RESULTS, day(1))
    assert [path.rpartition("/")[2] for path in lake.listing(GAMES).inputFiles()] == [
        games_file
    ]


def test_invalid_uploads_do_not_block_valid_uploads(lake):
    valid_file = land_csv(
        lake, GAMES, day(1), "Oslo,2020.0,Winter,1,2", header="city,year,season,x,x"
    )
    missing_column_file = land_csv(
        lake, GAMES, day(2), "2020,Winter", header="year,season"
    )
    duplicate_column_file = land_csv(
        lake, GAMES, day(3), header="year,season,city,year"
    )
    result = ingest_uploads(lake, GAMES, read_uploads(lake.spark, lake.raw_folder))
    assert row_multiset(result.rows) == row_multiset(
        [(valid_file, 2020, "Winter", "Oslo")]
    )
    expected_rejections = [
        (missing_column_file, "missing: city"),
        (duplicate_column_file, "repeated: year"),
    ]
    assert row_multiset(result.refused, "file_name", "reason") == row_multiset(
        expected_rejections
    )


def test_uploads_evolve_schema_and_load_exactly_once(lake):
    first_file = land_csv(lake, GAMES, day(1), "2020,Winter,Oslo")
    append_evolving_uploads(lake, GAMES, read_uploads(lake.spark, lake.raw_folder))
    second_file = land_csv(
        lake, GAMES, day(2), "2021,Winter,Graz, AT", header="year,season,city,Land.ID"
    )
    loaded_df = append_evolving_uploads(
        lake, GAMES, read_uploads(lake.spark, lake.raw_folder)
    ).rows
    assert loaded_df.columns == ["file_name", *GAMES.columns, "land.id"]
    expected = [
        (first_file, 2020, "Winter", "Oslo", None),
        (second_file, 2021, "Winter", "Graz", "AT"),
    ]
    assert row_multiset(loaded_df) == row_multiset(expected)
