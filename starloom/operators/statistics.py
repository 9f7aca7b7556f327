"""Grouping sets and approximate statistics based on fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    expr,
    getbit,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    when,
)

# A summary with this many points has a quantile rank error of at most 0.2% within its group.
_SUMMARY_POINTS = 500
_SKETCH_ACCURACY = 2_000
# 2 ** 14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14
# Per-task sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def weighted_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Estimate weighted ``quantiles`` per group, returning the total weight as ``value_count``.

    Spark's quantile sketch does not support weights, so each integer weight is decomposed into
    powers of two. The rows for each power are sketched separately, and the resulting fixed-size
    summaries are merged. Every estimate is a value that occurs in the group.
    """
    bit_positions = sequence(lit(0), length(F.bin(weight_col)) - 1)
    percentiles_sql = ", ".join(
        f"{(i + 0.5) / _SUMMARY_POINTS}D" for i in range(_SUMMARY_POINTS)
    )
    midpoints = expr(f"array({percentiles_sql})")
    summaries = (
        df.select(
            *group_cols, value_col, weight_col, explode(bit_positions).alias("_power")
        )
        .where(getbit(weight_col, col("_power")) == 1)
        .groupBy(*group_cols, "_power")
        .agg(
            expr("shiftleft(count(*), _power)").alias("_mass"),
            percentile_approx(value_col, midpoints, _SKETCH_ACCURACY).alias("_points"),
        )
    )
    window = Window.partitionBy(*group_cols)
    cumulative_share = F.sum("_mass").over(window.orderBy("_point")) / F.sum(
        "_mass"
    ).over(window)
    estimates = [
        F.min(when(col("_share") >= quantile, col("_point"))).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        summaries.select(*group_cols, "_mass", explode("_points").alias("_point"))
        .groupBy(*group_cols, "_point")
        .agg(F.sum("_mass").alias("_mass"))
        .withColumn("_share", cumulative_share)
        .groupBy(*group_cols)
        .agg(expr(f"sum(_mass) div {_SUMMARY_POINTS}").alias("value_count"), *estimates)
    )


def expand_grouping_sets(
    df: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate each row per named ``level``, nulling the grouping columns outside that level."""
    group_cols = dict.fromkeys(name for columns in levels.values() for name in columns)

    def null_outside_level(name: str) -> Column:
        matching_levels = [
            level for level, columns in levels.items() if name in columns
        ]
        return when(col("level").isin(*matching_levels), col(name))

    expanded_df = df.withColumn("level", explode(lit(list(levels))))
    return expanded_df.withColumns(
        {name: null_outside_level(name) for name in group_cols}
    )


def build_hll_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``row_count`` and a HyperLogLog ``sketch`` (max 16 KB) of ``value_col`` per group."""
    sketch = hll_sketch_agg(value_col, _SKETCH_BITS)
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_distinct_by_level(
    sketches: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute a distinct count ``estimate`` per level using only ``build_hll_sketches`` output."""
    group_cols = [
        name for name in sketches.columns if name not in ("row_count", "sketch")
    ]
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        expand_grouping_sets(sketches, levels)
        .groupBy("level", *group_cols)
        .agg(F.sum("row_count").alias("row_count"), estimate.alias("estimate"))
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find each column's values with a frequency of roughly ``share`` or more, in a single pass.

    Values are returned as strings. Every value that reaches ``share`` is included, and none below
    half of it. The count error is at most ``share / 10`` of the total rows. Each task emits one
    fixed-size sketch per column.
    """
    top_k = lit(math.ceil(2 / share))
    max_items_tracked = lit(math.ceil(40 / share))

    def build_sketch(name: str) -> Column:
        values = col(name).cast("string")
        return call_function(
            "approx_top_k_accumulate", values, max_items_tracked
        ).alias(name)

    def estimate_top_values(name: str) -> Column:
        merged_sketch = call_function(
            "approx_top_k_combine", col(name), max_items_tracked
        )
        top_values = call_function("approx_top_k_estimate", merged_sketch, top_k)
        return struct(lit(name).alias("column_name"), top_values.alias("top"))

    top_values_by_column = array(*map(estimate_top_values, columns))
    return (
        df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(count("*").alias("_rows"), *map(build_sketch, columns))
        # Group by a constant so that empty input yields no rows instead of merging zero sketches.
        .groupBy(lit("all"))
        .agg(F.sum("_rows").alias("total_rows"), top_values_by_column.alias("tops"))
        .select("total_rows", inline("tops"))
        .select(
            "column_name",
            inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .where(isnotnull("key_value"))
        .where(col("estimated_rows") >= 0.75 * share * col("total_rows"))
    )
