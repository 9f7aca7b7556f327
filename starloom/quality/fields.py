"""Field-level quality checks on raw feeds: errors hidden by lenient casts, and column profiles."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.casts import FLOATING_POINT_TYPES, INTEGRAL_TYPES, lenient_cast
from starloom.functions.columns import finite_or_null, sum_counts
from starloom.model import Feed
from starloom.operators.conform import conform, count_copies


def has_problem(feed: Feed) -> Column:
    """Return a predicate that is true for raw rows with any ``field_problems``."""
    return reduce(or_, (condition for condition, _ in _validation_rules(feed)))


def field_problems(feed: Feed) -> Column:
    """Return the ``column_name``, ``reason`` and ``raw_value`` of each invalid field in a raw row.

    The reason is ``missing_key`` for a null or empty key field, and ``bad_number`` for a
    non-empty numeric field that cannot be parsed.
    """
    rules = _validation_rules(feed)
    return array_compact(
        array(*(when(condition, problem) for condition, problem in rules))
    )


def find_invalid_lines(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid raw rows with their original values and a ``problems`` column."""
    return raw_df.where(has_problem(feed)).withColumn("problems", field_problems(feed))


def summarize_problems(invalid_df: DataFrame, feed: Feed) -> DataFrame:
    """Count occurrences of each invalid value per file in the output of ``find_invalid_lines``."""
    problems_df = invalid_df.select(
        lit(feed.name).alias("feed"), "file_name", inline("problems")
    )
    return count_copies(problems_df, "row_count")


def profile_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Profile the completeness, exact cardinality and numeric range of each typed column per file.

    Values are pre-aggregated per task and then shuffled by value, so neither a huge file nor a
    constant column skews the work onto a single task.
    """

    def build_value_struct(name: str, sql_type: str) -> Column:
        # Integers get their own field, since large IDs would lose precision and collide as doubles.
        field_types = {"whole": "bigint", "real": "double", "text": "string"}
        target_field = (
            "whole"
            if sql_type in INTEGRAL_TYPES
            else "real" if sql_type in FLOATING_POINT_TYPES else "text"
        )
        values = [
            (col(name) if field == target_field else lit(None))
            .cast(field_type)
            .alias(field)
            for field, field_type in field_types.items()
        ]
        return struct(lit(name).alias("column_name"), *values)

    unpivoted_df = conform(raw_df, feed).select(
        "file_name",
        inline(
            array(*(build_value_struct(*column) for column in feed.columns.items()))
        ),
    )
    numeric_value = coalesce(col("whole").cast("double"), "real")
    is_null = numeric_value.isNull() & isnull("text")
    return (
        count_copies(unpivoted_df)
        .groupBy(lit(feed.name).alias("feed"), "file_name", "column_name")
        .agg(
            sum_counts("copies").alias("row_count"),
            sum_counts("copies", where=is_null).alias("null_count"),
            sum_counts("copies", where=col("text") == "").alias("empty_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(finite_or_null(numeric_value)).alias("min_value"),
            F.max(finite_or_null(numeric_value)).alias("max_value"),
        )
    )


def _validation_rules(feed: Feed) -> list[tuple[Column, Column]]:
    """Return (failure condition, problem struct) pairs for raw rows. Conditions are never null."""

    def build_problem_struct(name: str, reason: str, raw_value: Column) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(reason).alias("reason"),
            raw_value.cast("string").alias("raw_value"),
        )

    rules = []
    for name, sql_type in feed.columns.items():
        raw_col = col(name)
        has_value = coalesce(raw_col, lit("")) != ""
        if name in feed.keys:
            rules.append(
                (~has_value, build_problem_struct(name, "missing_key", lit(None)))
            )
        if sql_type in INTEGRAL_TYPES | FLOATING_POINT_TYPES:
            cast_failed = has_value & lenient_cast(raw_col, sql_type).isNull()
            rules.append(
                (cast_failed, build_problem_struct(name, "bad_number", raw_col))
            )
    return rules
