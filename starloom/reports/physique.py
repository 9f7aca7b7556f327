"""Height and weight reports, by sport and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from starloom.functions.columns import sum_counts
from starloom.functions.times import month_number, month_start
from starloom.operators.conform import count_copies, drop_null_keys, union_all
from starloom.operators.history import current_rows
from starloom.operators.joins import lookup
from starloom.operators.star import Star
from starloom.operators.statistics import weighted_quantiles
from starloom.reports.measures import valid_measure_or_null
from starloom.sports import DIM_ATHLETE

_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def by_sport(star: Star) -> DataFrame:
    """Summarize height and weight as of each result, and weight change since, per sport and sex."""
    dimension_df = star.dimensions[DIM_ATHLETE]
    height = valid_measure_or_null(col("height"))
    weight = valid_measure_or_null(col("weight"))
    current_weights_df = (
        current_rows(dimension_df).groupBy("athlete_id").agg(F.max(weight).alias("now"))
    )
    versions_df = lookup(
        dimension_df, current_weights_df, ["athlete_id"], "left"
    ).select(
        "athlete_sk",
        "sex",
        height.alias("height"),
        weight.alias("weight"),
        (col("now") - weight).alias("change"),
    )
    measure_cols = ("height", "weight", "change")
    # Weight duplicate versions by their count to avoid join fan-out. Spark's numerically stable
    # variance is unweighted, so compute it per duplicate count and pool the results afterwards.
    partial_stats_df = (
        lookup(star.facts, count_copies(versions_df), ["athlete_sk"])
        .groupBy("sport", "sex", "copies")
        .agg(
            (F.count("*") * col("copies")).alias("results"),
            *(
                (F.count(name) * col("copies")).alias(f"{name}_count")
                for name in measure_cols
            ),
            *(avg(name).alias(f"{name}_mean") for name in measure_cols),
            var_pop("weight").alias("variance"),
        )
    )

    def pooled_mean(name: str) -> Column:
        count = col(f"{name}_count")
        return try_divide(F.sum(count * col(f"{name}_mean")), F.sum(count))

    count = col("weight_count")
    mean = col("weight_mean")
    group_window = Window.partitionBy("sport", "sex")
    mean_diff = mean - try_divide(
        F.sum(count * mean).over(group_window), F.sum(count).over(group_window)
    )
    stddev = when(F.sum(count) > 1, sqrt(F.sum("squares") / (F.sum(count) - 1)))
    return (
        partial_stats_df.withColumn(
            "squares", count * (col("variance") + mean_diff * mean_diff)
        )
        .groupBy("sport", "sex")
        .agg(
            sum_counts("results").alias("results"),
            pooled_mean("height").alias("avg_height"),
            pooled_mean("weight").alias("avg_weight"),
            stddev.alias("sd_weight"),
            pooled_mean("change").alias("avg_weight_change"),
        )
    )


def percentiles(star: Star) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of height and weight per sport and sex."""
    measures_df = (
        star.only(DIM_ATHLETE)
        .weighted("sex", "height", "weight")
        .unpivot(["sport", "sex", "matches"], ["height", "weight"], "measure", "value")
        .where(valid_measure_or_null(col("value")).isNotNull())
    )
    group_cols = ["sport", "sex", "measure"]
    # Measures have low cardinality, and counting a value is far cheaper than adding it to a sketch.
    histogram_df = measures_df.groupBy(*group_cols, "value").agg(
        sum_counts("matches").alias("matches")
    )
    return weighted_quantiles(
        histogram_df, group_cols, "value", "matches", _PERCENTILES
    )


def monthly_roster(dimension_df: DataFrame) -> DataFrame:
    """Report active athletes and mean weight at month start, and versions opened and closed per month.

    To avoid exploding every version into months, versions are reduced to month ranges and aggregated
    per range. Only those aggregates, whose number is bounded by the calendar, are exploded.
    """
    versions_df = drop_null_keys(dimension_df, ["athlete_id"])
    opened_month = month_number(col("effective_from"))
    closed_month = month_number(col("effective_to"))
    first_month, last_month = (
        lit(month).cast("int")
        for month in versions_df.agg(F.min(opened_month), F.max(opened_month)).first()
    )
    active_df = (
        _weight_spans(versions_df, last_month)
        .groupBy("first", "last")
        .agg(
            F.count("*").alias("athletes"),
            F.count("weight").alias("weighed"),
            F.sum("weight").alias("kilograms"),
        )
        .withColumn("month", explode(sequence("first", "last")))
    )
    calendar_df = dimension_df.sparkSession.range(1).select(
        explode(sequence(first_month, last_month)).alias("month")
    )
    opened_df = versions_df.select(opened_month.alias("month"), lit(1).alias("opened"))
    closed_df = versions_df.select(closed_month.alias("month"), lit(1).alias("closed"))
    return (
        union_all([active_df, opened_df, closed_df, calendar_df])
        .where(col("month").between(first_month, last_month))
        .groupBy("month")
        .agg(
            month_start(col("month")).alias("month_start"),
            sum_counts("athletes").alias("athletes"),
            try_divide(F.sum("kilograms"), F.sum("weighed")).alias("avg_weight"),
            sum_counts("opened").alias("opened"),
            sum_counts("closed").alias("closed"),
        )
        .drop("month")
    )


def _weight_spans(versions: DataFrame, last_month: Column) -> DataFrame:
    """Return each athlete's weight over non-overlapping month ranges, ``first`` to ``last``."""
    one_microsecond = expr("INTERVAL 1 MICROSECOND")
    span_start = month_number(col("effective_from") - one_microsecond) + 1
    span_end = least(month_number(col("effective_to") - one_microsecond), last_month)
    spans_df = (
        versions.where(span_start <= span_end)
        .groupBy("athlete_id", span_start.alias("first"), span_end.alias("last"))
        .agg(F.max(struct("effective_from", "weight")).alias("version"))
    )
    # Explode only overlapping spans into single months, then keep the latest version per month.
    span_start = col("first")
    span_end = col("last")
    athlete_window = Window.partitionBy("athlete_id").orderBy(span_start, span_end)
    max_previous_end = F.max(span_end).over(
        athlete_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (span_start <= max_previous_end) | (
        span_end >= lead(span_start).over(athlete_window)
    )
    return (
        spans_df.withColumn("overlaps", overlaps)
        .withColumn(
            "month",
            explode_outer(when(col("overlaps"), sequence(span_start, span_end))),
        )
        .groupBy(
            "athlete_id",
            coalesce("month", span_start).alias("first"),
            coalesce("month", span_end).alias("last"),
        )
        .agg(valid_measure_or_null(F.max("version")["weight"]).alias("weight"))
    )
