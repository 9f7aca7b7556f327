"""Tests for SCD Type 2 and insert-only dimension logic. All records are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from starloom import Dimension, Feed, HistoryDimension
from starloom.functions.times import moment
from starloom.operators import as_of, checks, history, members
from starloom.sources.extract import Extract
from starloom.sources.filesystem import materialize
from starloom.sports import ATHLETES, DIM_ATHLETE
from tests.support.duck import assert_same_rows, xxh64
from tests.support.rows import row_multiset, day, create_df

ADA = (1, "Ada", "F", 1990, None, 60.0)
STORED_VERSION = (77, *ADA, day(1), None, True)
CLOSED_VERSION = (77, *ADA, day(1), day(2), False)


def make_current_version(member):
    return (xxh64([str(member[0]), str(day(2))]), *member, day(2), None, True)


def load(spark, batch, spec=DIM_ATHLETE):
    dimension_df = create_df(spark, spec.columns, [STORED_VERSION])
    return row_multiset(
        history.apply_batch(
            dimension_df, create_df(spark, ATHLETES.columns, batch), spec, day(2)
        )
    )


@pytest.mark.parametrize(
    "batch",
    [
        pytest.param([], id="absent"),
        pytest.param([ADA, ADA], id="unchanged"),
        pytest.param([(1, "Ada Vale", "F", 1991, None, 60.0)], id="untracked edit"),
        pytest.param([(1, "Ada", "F", 1990, -1.0, 60.0)], id="placeholder for null"),
        pytest.param([(None, "Bo", "M", 1990, 180.0, 80.0)], id="no key"),
    ],
)
def test_noop_batch_leaves_dimension_unchanged(spark, batch):
    assert load(spark, batch) == row_multiset([STORED_VERSION])


def test_tracked_change_creates_version_with_all_source_values(spark):
    changed_row = (1, "Ada Vale", "F", 1990, None, 62.0)
    lower_weight_row = (1, "Zoe", "F", 1990, None, 61.0)
    new_row = (2, "Bo", "M", 1990, 180.0, 80.0)
    assert load(spark, [lower_weight_row, changed_row, new_row]) == row_multiset(
        [
            CLOSED_VERSION,
            make_current_version(changed_row),
            make_current_version(new_row),
        ]
    )


def test_null_equals_only_null_without_placeholder(spark):
    changed_row = (1, "Ada", "F", 1990, -1.0, 60.0)
    spec = replace(DIM_ATHLETE, null_as=None)
    assert load(spark, [changed_row], spec) == row_multiset(
        [CLOSED_VERSION, make_current_version(changed_row)]
    )


def test_backlog_merge_matches_sequential_batches(spark, messy_extract):
    extract = Extract(spark, messy_extract)
    messy_dimension_df = extract.gold(DIM_ATHLETE)
    source_df = materialize(extract.typed(ATHLETES))
    sequential_df = messy_dimension_df
    for (landed_at,) in sorted(row_multiset(source_df, "landed_at")):
        batch_df = source_df.where(col("landed_at") == moment(landed_at))
        sequential_df = materialize(
            history.apply_batch(sequential_df, batch_df, DIM_ATHLETE, landed_at)
        )

    versions_df = history.versions_from_changes(
        source_df, DIM_ATHLETE, col("landed_at")
    )
    merged_df = history.merge_versions(
        history.current_rows(messy_dimension_df), versions_df, DIM_ATHLETE
    )
    single_pass_df = merged_df.unionByName(messy_dimension_df.where("NOT is_current"))
    assert_same_rows(single_pass_df.collect(), sequential_df.collect())


PRICES = Feed(
    "prices", {"shop": "string", "item": "int", "price": "double"}, ("shop", "item")
)
PRICE_LINES = [
    ("north", 1, 2.0, day(1)),
    ("north", 1, 3.0, day(3)),
    ("north", 1, 3.0, day(4)),
    ("north", 1, 2.0, day(5)),
    ("south", 1, 9.0, day(2)),
    (None, 1, 5.0, day(2)),
]


def test_as_of_join_supports_composite_key_history(spark):
    spec = HistoryDimension("dim_price", "price_sk", PRICES, tracked=("price",))
    source_df = create_df(spark, {**PRICES.columns, "at": "timestamp_ntz"}, PRICE_LINES)
    dimension_df = materialize(history.build_history(source_df, spec, col("at")))
    assert dimension_df.count() == 4
    assert checks.find_invalid_histories(dimension_df, spec).isEmpty()

    expected_prices = {
        ("north", 1, day(2)): 2.0,
        ("north", 1, day(3)): 3.0,
        ("north", 1, day(9)): 2.0,
        ("north", 1, None): None,
        ("south", 1, day(1)): None,
        ("south", 2, day(9)): None,
    }
    sales_df = create_df(
        spark, {"shop": "string", "item": "int", "at": "timestamp_ntz"}, expected_prices
    )
    joined_df = as_of.join_as_of(
        sales_df, dimension_df, spec, col("at"), ["price"], materialize
    )
    assert row_multiset(joined_df.drop("effective_from")) == row_multiset(
        (*sale, expected_prices[sale]) for sale in expected_prices
    )


def test_insert_only_dimension_retains_first_values(spark):
    spec = Dimension("dim_list_price", "price_sk", PRICES)
    existing_row = (5, "south", 1, 1.0)
    source_df = create_df(
        spark, {**PRICES.columns, "landed_at": "timestamp_ntz"}, PRICE_LINES
    )
    dimension_df = members.add_members(
        create_df(spark, spec.columns, [existing_row]), source_df, spec
    )
    assert row_multiset(dimension_df) == row_multiset(
        [existing_row, (xxh64(["north", "1"]), "north", 1, 2.0)]
    )
    assert row_multiset(
        members.add_members(dimension_df, source_df, spec)
    ) == row_multiset(dimension_df)
