"""Test the point-in-time join on corrupt SCD2 histories against a brute-force lookup."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, lit

from starloom.operators.as_of import join_as_of
from starloom.sources.filesystem import materialize
from starloom.sports import DIM_ATHLETE
from tests.support.rows import row_multiset, create_df

VERSION_COLUMNS = {
    "athlete_id": "bigint",
    "effective_from": "timestamp_ntz",
    "athlete_sk": "bigint",
    "effective_to": "timestamp_ntz",
}
TIMES = [
    datetime(year, 1, 1) + timedelta(microseconds=offset)
    for year in (1896, 1969, 1970, 2024, 9999)
    for offset in range(-9, 9)
]


def join_athlete_as_of(df, dimension_df):
    return join_as_of(
        df, dimension_df, DIM_ATHLETE, col("at"), ["athlete_sk"], materialize
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_overlapping_versions_resolve_to_latest_valid_version(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    athlete_ids = [1] * 10 + [2, 3, 4, 5, None]
    versions = [
        (
            rng.choice(athlete_ids),
            rng.choice(TIMES),
            key,
            rng.choice([*TIMES, *[None] * 9]),
        )
        for key in range(300)
    ]
    lookups = [
        (athlete_id, as_of)
        for athlete_id in (1, 2, 3, 4, 6, None)
        for as_of in (*TIMES, None)
    ]

    def get_expected_row(athlete_id, as_of):
        valid_versions = [
            (start, key)
            for dim_athlete_id, start, key, end in versions
            if athlete_id
            and as_of
            and dim_athlete_id == athlete_id
            and start <= as_of < (end or datetime.max)
        ]
        return (athlete_id, as_of, *max(valid_versions, default=(None, None)))

    lookups_df = create_df(
        spark, {"athlete_id": "bigint", "at": "timestamp_ntz"}, lookups
    )
    joined_df = join_athlete_as_of(
        lookups_df, create_df(spark, VERSION_COLUMNS, versions)
    )
    assert row_multiset(joined_df) == row_multiset(
        get_expected_row(*lookup) for lookup in lookups
    )


def test_nested_versions_do_not_cause_join_explosion(spark):
    """Version n is valid from second n to 2 * size - n. A cross join would yield 10 billion rows."""
    size = 100_000

    def timestamp_at(offset_expr):
        return expr(f"TIMESTAMP_NTZ '2026-01-01' + ({offset_expr}) * INTERVAL 1 SECOND")

    athlete_df = spark.range(size).withColumn("athlete_id", lit(1).cast("bigint"))
    validity_columns = {
        "effective_from": timestamp_at("id"),
        "effective_to": timestamp_at(f"{2 * size} - id"),
    }
    dimension_df = athlete_df.withColumns({**validity_columns, "athlete_sk": col("id")})
    joined_df = join_athlete_as_of(
        athlete_df.withColumn("at", timestamp_at(f"{2 * size} - id - 1")), dimension_df
    )
    assert joined_df.where("athlete_sk = id").count() == size
