"""Career and participation reports across athlete versions and years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    array_position,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    nullif,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from starloom.functions.columns import sum_counts
from starloom.operators.conform import drop_null_keys
from starloom.operators.joins import lookup
from starloom.operators.star import Star
from starloom.sports import DIM_ATHLETE, DIM_GAMES, MEDALS


def career_summaries(star: Star) -> DataFrame:
    """Summarize each athlete's span, games, sports, contests, medals and longest medal streak."""
    medals = lit(list(MEDALS))
    medal_rank = nullif(array_position(medals, col("medal")), lit(0)).cast("int")
    entries = drop_null_keys(
        star.only(DIM_ATHLETE).weighted("athlete_id"), ["athlete_id"]
    )
    # Aggregate editions that share a key before joining to avoid double-counting contests.
    years = collect_set("year").alias("years")
    editions = star.dimensions[DIM_GAMES].groupBy("games_sk").agg(years)
    appearances = (
        entries.groupBy("athlete_id", "games_sk", "sport", "event")
        .agg(F.min(medal_rank).alias("rank"))
        .groupBy("athlete_id", "games_sk", "sport")
        .agg(
            count("*").alias("contests"),
            count("rank").alias("medal_contests"),
            F.min("rank").alias("rank"),
        )
    )
    medal_years = flatten(collect_set(when(isnotnull("rank"), col("years"))))
    sport_window = Window.partitionBy("athlete_id", "sport").orderBy("games_sk")
    return (
        lookup(appearances, editions, ["games_sk"], keys_from=star.facts)
        # Skew is bounded: at most one row per athlete, games and sport, regardless of result count.
        .repartition("athlete_id")
        .withColumn(
            "is_new_sport", (row_number().over(sport_window) == 1) & isnotnull("sport")
        )
        .groupBy("athlete_id")
        .agg(
            F.min(array_min("years")).alias("first_year"),
            F.max(array_max("years")).alias("last_year"),
            size(collect_set("games_sk")).cast("bigint").alias("games_count"),
            count_if("is_new_sport").alias("sports"),
            sum_counts("contests").alias("contests"),
            sum_counts("medal_contests").alias("medal_contests"),
            get(medals, F.min("rank") - 1).alias("best_medal"),
            _longest_streak(medal_years).alias("longest_streak"),
        )
    )


def participation(star: Star) -> DataFrame:
    """Count athletes, women, newcomers and returners from the previous games by season and year."""
    entries = drop_null_keys(
        star.weighted("athlete_id", "sex", "season", "year"), ["athlete_id"]
    )
    career_window = Window.partitionBy("season", "athlete_id").orderBy("year")
    cohorts = (
        entries.groupBy("season", "year", "athlete_id")
        .agg(bool_or(col("sex") == "F").alias("is_woman"))
        .withColumn("last_seen", lag("year").over(career_window))
        .groupBy("season", "year", "last_seen")
        .agg(count("*").alias("athletes"), count_if("is_woman").alias("women"))
    )
    prior_years_window = (
        Window.partitionBy("season")
        .orderBy(col("year").cast("bigint"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        cohorts.withColumn("previous_year", F.max("year").over(prior_years_window))
        .groupBy("season", "year")
        .agg(
            sum_counts("athletes").alias("athletes"),
            sum_counts("women").alias("women"),
            (sum_counts("women") / sum_counts("athletes")).alias("women_share"),
            sum_counts("athletes", isnull("last_seen")).alias("newcomers"),
            F.max("previous_year").alias("previous_year"),
            sum_counts("athletes", col("last_seen") == col("previous_year")).alias(
                "returned"
            ),
        )
    )


def _longest_streak(years: Column) -> Column:
    """Return the length of the longest run of consecutive years in an array, or 0 if empty."""

    def build_state(last_year: Column, streak: Column, longest: Column) -> Column:
        return struct(
            last_year.cast("bigint").alias("last"),
            streak.alias("run"),
            longest.alias("longest"),
        )

    def update_state(acc: Column, year: Column) -> Column:
        streak = when(year == acc["last"] + 1, acc["run"] + 1).otherwise(1)
        return build_state(year, streak, greatest(acc["longest"], streak))

    initial = build_state(lit(None), lit(0), lit(0))
    return aggregate(sort_array(array_distinct(years)), initial, update_state)[
        "longest"
    ]
