"""Tests for the file-driven jobs on a retail star schema. All shops and sales are synthetic."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from starloom import Dimension, Fact, Feed, HistoryDimension
from starloom.plans.intake import FactMode, LoadOptions
from starloom.plans.star_load import load_star, load_table
from tests.support.rows import row_multiset, day, land_csv

SHOPS = Feed("shops", {"shop_id": "bigint", "region": "string"}, keys=("shop_id",))
DAYS = Feed("days", {"sold_on": "date"}, keys=("sold_on",))
SALES = Feed(
    "sales",
    {
        "shop_id": "bigint",
        "sold_on": "date",
        "receipt": "string",
        "amount": "decimal(9,2)",
    },
    keys=("shop_id", "sold_on"),
)
DIM_SHOP = HistoryDimension("dim_shop", "shop_sk", SHOPS, tracked=("region",))
DIM_DAY = Dimension("dim_day", "day_sk", DAYS)
FACT_SALES = Fact(
    "fact_sales",
    SALES,
    (DIM_SHOP, DIM_DAY),
    ("receipt",),
    ("amount",),
    partition_by="day_sk",
)


@pytest.mark.parametrize("details", [("receipt",), ()])
def test_upsert_rewrites_only_affected_partition(lake, details):
    spec = replace(FACT_SALES, details=details)
    land_csv(lake, SHOPS, day(1), "1,north", "2,south")
    land_csv(lake, DAYS, day(1), "2026-01-01", "2026-01-02", "someday")
    land_csv(
        lake,
        SALES,
        day(2),
        "1,2026-01-01,a,1.50",
        "1,2026-01-02,b,2.50",
        "2,2026-01-02,c,3",
    )
    load_star(lake, spec, LoadOptions(day(2), fact_mode=FactMode.UPSERT))
    land_csv(lake, SHOPS, day(3), "1,east")
    land_csv(lake, SALES, day(3), "1,2026-01-02,b,2.75")
    reports = load_star(lake, spec, LoadOptions(day(3), fact_mode=FactMode.UPSERT))

    assert reports[-1].audit.passed
    assert row_multiset(
        lake.star(spec).joined(), "region", "sold_on", "amount"
    ) == row_multiset(
        [
            ("north", date(2026, 1, 1), Decimal("1.50")),
            ("north", date(2026, 1, 2), Decimal("2.75")),
            ("south", date(2026, 1, 2), Decimal("3.00")),
        ]
    )
    assert lake.spark.read.parquet(lake.gold(spec).loads()[-1].path).count() == 2


def test_added_column_is_null_in_older_versions(lake):
    land_csv(lake, SHOPS, day(1), "1,north")
    load_table(lake, DIM_SHOP, LoadOptions(day(1)))
    evolved_spec = replace(
        DIM_SHOP, feed=replace(SHOPS, columns={**SHOPS.columns, "tills": "int"})
    )
    land_csv(lake, evolved_spec.feed, day(2), "1,east,4")
    load_table(lake, evolved_spec, LoadOptions(day(2)))
    assert row_multiset(
        lake.gold(evolved_spec).read(), "region", "tills"
    ) == row_multiset([("north", None), ("east", 4)])


def test_facts_cannot_be_partitioned_by_scd2_surrogate_key():
    with pytest.raises(ValueError, match="shop_sk"):
        replace(FACT_SALES, partition_by="shop_sk")
