"""A star schema for customers and orders, declared and loaded like the sports schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim, year

from starloom.model import Dimension, Fact, Feed, HistoryDimension
from starloom.plans.replay import build_star
from starloom.queries import RUN_TIME
from starloom.sources.extract import Extract

CUSTOMERS = Feed(
    name="customer",
    columns={
        "c_custkey": "bigint",
        "c_name": "string",
        "c_nationkey": "int",
        "c_acctbal": "double",
        "c_mktsegment": "string",
    },
    keys=("c_custkey",),
)
ORDER_KINDS = Feed(
    name="order_kinds",
    columns={
        "order_year": "int",
        "o_orderstatus": "string",
        "o_orderpriority": "string",
    },
    keys=("order_year", "o_orderstatus", "o_orderpriority"),
)
ORDERS = Feed(
    name="orders",
    columns={
        "o_orderkey": "bigint",
        "c_custkey": "bigint",
        **ORDER_KINDS.columns,
        "o_totalprice": "double",
    },
    keys=(*CUSTOMERS.keys, *ORDER_KINDS.keys),
)
FACT_ORDERS = Fact(
    name="fact_orders",
    feed=ORDERS,
    dimensions=(
        HistoryDimension(
            "dim_customer", "customer_sk", CUSTOMERS, tracked=("c_mktsegment",)
        ),
        Dimension("dim_order_kind", "order_kind_sk", ORDER_KINDS),
    ),
    details=("o_orderkey",),
    values=("o_totalprice",),
)

ORDER_COLUMNS = {
    "o_orderkey": "bigint",
    "o_custkey": "bigint",
    "o_orderdate": "timestamp_ntz",
    "o_orderstatus": "string",
    "o_orderpriority": "string",
    "o_totalprice": "double",
}


def revenue_by_segment(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the orders star schema and report orders and revenue by customer segment and year."""
    extract = Extract(spark, folder)
    orders = _trim_strings(extract.table("orders", ORDER_COLUMNS)).withColumns(
        {"c_custkey": col("o_custkey"), "order_year": year("o_orderdate")}
    )
    batches = {
        CUSTOMERS: _trim_strings(extract.table("customer", CUSTOMERS.columns)),
        ORDER_KINDS: orders.select(*ORDER_KINDS.columns),
        ORDERS: orders,
    }
    lake = extract.new_lake()
    build_star(lake, FACT_ORDERS, batches, run_time)
    revenue = lake.star(FACT_ORDERS).aggregate(
        ["c_mktsegment", "order_year"],
        order_count=count("*"),
        revenue=F.sum("o_totalprice"),
    )
    return revenue.withColumnRenamed("c_mktsegment", "segment")


def _trim_strings(df: DataFrame) -> DataFrame:
    """Trim all string columns. The source tables are already typed, so no casts are needed."""
    return df.withColumns(
        {name: trim(name) for name, dtype in df.dtypes if dtype == "string"}
    )
