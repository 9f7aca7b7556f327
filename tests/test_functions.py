"""Tests for column expressions. The malformed inputs are synthetic."""

import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from starloom.functions import csv_text, file_names, keys, times
from starloom.functions.casts import lenient_cast
from starloom.functions.text import fold_spelling
from starloom.sports import FEEDS
from tests.support.duck import assert_same_rows, xxh64
from tests.support.rows import create_df


def assert_maps(spark, column_fn, cases, input_type="string"):
    input_df = create_df(spark, {"input": input_type}, [(value,) for value in cases])
    assert_same_rows(
        input_df.select("input", column_fn(col("input"))).collect(), cases.items()
    )


PARSE_CASES = {
    "int": {
        **dict.fromkeys(["7", " 7 ", "7\t", "007", "+7", "7.9", "7."], 7),
        **{"-7.9": -7, ".5": 0, "-.5": 0, "2147483647.9": 2**31 - 1},
        **dict.fromkeys(
            ["2147483648", "1e2", "NA", " ", "", ".", "-", "٧", "7\xa0", None]
        ),
    },
    "bigint": {
        "9007199254740993": 2**53 + 1,
        "0" * 30 + "1": 1,
        "9" * 19: None,
        "1.2.3": None,
    },
    "double": {
        **dict.fromkeys(["72", "72.0", " 72\t", "+7.2e1", "720E-1"], 72.0),
        **{"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")},
        **dict.fromkeys(["72,5", "180cm", "180d", "0x1p3", "inf", "NA", "", None]),
    },
    "string": {
        " a b ": "a b",
        "\ta\xa0": "\ta\xa0",
        "  ": "",
        "NA": "NA",
        "": None,
        None: None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("sql_type", PARSE_CASES)
def test_lenient_cast_parses_value_or_returns_null(spark, sql_type, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert_maps(
        session, lambda text: lenient_cast(text, sql_type), PARSE_CASES[sql_type]
    )


def test_lenient_cast_matches_reference_parser_on_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("017.:-edx \0", repeat=length)
    ]
    decimal_pattern = r" *-?([0-9]+\.?[0-9]*|\.[0-9]+)"
    expected_ints = {
        text: int(float(text))
        for text in texts
        if re.fullmatch(rf"{decimal_pattern} *", text)
    }
    expected_doubles = {
        text: float(text)
        for text in texts
        if re.fullmatch(rf"{decimal_pattern}(e-?\d+)? *", text)
    }
    assert_maps(
        spark,
        lambda text: lenient_cast(text, "int"),
        dict.fromkeys(texts) | expected_ints,
    )
    assert_maps(
        spark,
        lambda text: lenient_cast(text, "double"),
        dict.fromkeys(texts) | expected_doubles,
    )


def test_member_key_chains_hashes_of_key_columns(spark):
    members_df = create_df(
        spark, {"year": "int", "city": "string"}, [(2020, "Évora"), (2020, None)]
    )
    key_rows = members_df.select(keys.member_key(["year", "city"])).collect()
    assert [row[0] for row in key_rows] == [xxh64(["2020", "Évora"]), None]


def test_version_keys_differ_within_a_second(spark):
    start_times = ["2026-03-08 02:30:00", "2026-03-08 02:30:00.5"]
    key_exprs = [keys.version_key(["id"], times.moment(start)) for start in start_times]
    assert spark.range(7, 8).select(*key_exprs).first() == tuple(
        xxh64(["7", start]) for start in start_times
    )


def test_whole_seconds_rounds_down(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 5, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    cases = {ts: ts.replace(microsecond=0) for ts in timestamps}
    assert_maps(spark, times.whole_seconds, cases, "timestamp_ntz")


def test_mid_year_returns_null_for_invalid_years(spark):
    cases = {1: datetime(1, 7, 1), 9999: datetime(9999, 7, 1)}
    cases |= dict.fromkeys([0, 10_000, 2**31 - 1, None])
    assert_maps(spark, times.mid_year, cases, "int")


def test_parses_timestamp_from_file_name(spark):
    cases = {
        "games_08-03-2026_02_30.csv": datetime(2026, 3, 8, 2, 30),
        "games_01-01-2020_00_00_v2_29-02-2024_23_59.csv": datetime(2024, 2, 29, 23, 59),
        "games_31-02-2026_10_00.csv": None,
        "games_01-01-2026_24_00.csv": None,
        "games_01-01-2026_10_00_copy.csv": None,
    }
    assert_maps(spark, file_names.written_at, cases)


def test_parses_feed_from_file_name(spark):
    cases = {"games_.csv": "games", "results_games_1.csv": "results"}
    cases |= dict.fromkeys(
        ["games.csv", "Games_1.csv", "games_1.CSV", "games_1.csv.tmp"]
    )
    assert_maps(spark, lambda name: file_names.feed_name(name, FEEDS), cases)


def test_lines_split_on_commas_outside_quoted_fields(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b",""': ["a,b", ""],
        r'"say \"hi\", twice",c': ['say "hi", twice', "c"],
        '5 ft 11", "a,b"': ['5 ft 11"', ' "a', 'b"'],
        f'"{"x," * 50_000}"': ["x," * 50_000],
    }
    assert_maps(
        spark,
        lambda line: transform(csv_text.split_fields(line), csv_text.unquote),
        cases,
    )


def test_byte_order_marks_and_blank_lines_are_ignored(spark):
    texts = ["﻿\r\nA, b\r\n\r\n1,2\r\n3", "A, b\n1,2\n\n3\n"]
    assert_maps(
        spark, csv_text.header_names, {**dict.fromkeys(texts, ["a", " b"]), "\n": []}
    )

    def extract_data_lines(text):
        return F.filter(csv_text.lines_after_header(text), csv_text.has_content)

    assert_maps(
        spark, extract_data_lines, {**dict.fromkeys(texts, ["1,2", "3"]), "a,b": []}
    )


def test_spelling_normalization_preserves_accents(spark):
    cases = {"\tÉVORA\xa0": "évora", "Évora": "évora", "Evora": "evora", None: None}
    assert_maps(spark, fold_spelling, cases)
