"""Medal reports built on the star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
    size,
    sort_array,
    when,
)

from starloom.functions.columns import sum_counts
from starloom.functions.times import moment
from starloom.operators.conform import deduplicate_by_key, drop_null_keys
from starloom.operators.star import Star
from starloom.operators.statistics import expand_grouping_sets
from starloom.reports.measures import is_medal
from starloom.sports import DIM_ATHLETE, GAMES, MEDALS

_MEDAL_COUNT_COLUMNS = [medal.lower() for medal in MEDALS]
_ROLLUP_LEVELS = {
    "games_sport": (*GAMES.keys, "sport"),
    "games": GAMES.keys,
    "sport": ("sport",),
    "total": (),
}
_AGE_BAND_YEARS = 5
_MAX_AGE = 119


def rollup(star: Star) -> DataFrame:
    """Count results, athletes and medals per games and sport, per games, per sport and in total."""
    group_cols = [*GAMES.keys, "sport"]
    count_cols = ["results", *_MEDAL_COUNT_COLUMNS]
    athlete_counts_df = (
        star.weighted("athlete_id", *GAMES.keys)
        .groupBy("athlete_id", *group_cols)
        .agg(
            sum_counts("matches").alias("results"),
            *(
                sum_counts("matches", col("medal") == medal).alias(medal.lower())
                for medal in MEDALS
            ),
        )
        # Each athlete now has at most one row per games and sport. Repartitioning by athlete lets
        # the four grouping sets be expanded and aggregated without another shuffle.
        .repartition("athlete_id")
    )
    level_counts_df = (
        expand_grouping_sets(athlete_counts_df, _ROLLUP_LEVELS)
        .groupBy("athlete_id", "level", *group_cols)
        .agg(*(sum_counts(name).alias(name) for name in count_cols))
    )
    total_placeholder_df = star.facts.sparkSession.sql("SELECT 'total' AS level")
    return (
        level_counts_df.unionByName(total_placeholder_df, allowMissingColumns=True)
        .groupBy("level", *group_cols)
        .agg(
            sum_counts("results").alias("results"),
            count("athlete_id").alias("athletes"),
            *(sum_counts(name).alias(name) for name in _MEDAL_COUNT_COLUMNS),
        )
    )


def by_host(star: Star) -> DataFrame:
    """Count results and medals per host city and sex, with each group's first and last year."""
    return star.aggregate(
        ["city", "sex"],
        results=count("*"),
        medals=count_if(is_medal()),
        first_year=F.min("year"),
        last_year=F.max("year"),
    )


def top_medalists(star: Star, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` athletes per sport, ranked by gold, then silver, then bronze medals.

    Medals loaded more than once are deduplicated. Names come from the latest athlete version.
    """
    medals_df = star.where(col("medal").isin(*MEDALS) & isnotnull("sport")).weighted(
        "athlete_id"
    )
    rank_window = Window.partitionBy("sport").orderBy(
        *map(desc, _MEDAL_COUNT_COLUMNS), "athlete_id"
    )
    top_athletes_df = (
        drop_null_keys(medals_df, ["athlete_id"])
        .select("sport", "athlete_id", "games_sk", "event", "medal")
        .distinct()
        .groupBy("sport", "athlete_id")
        .agg(
            *(count_if(col("medal") == medal).alias(medal.lower()) for medal in MEDALS)
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
    )
    versions_df = star.dimensions[DIM_ATHLETE].select(
        "athlete_id", "effective_from", "full_name"
    )
    return top_athletes_df.join(
        deduplicate_by_key(versions_df, ["athlete_id"]), "athlete_id"
    ).select("sport", "place", "athlete_id", "full_name", *_MEDAL_COUNT_COLUMNS)


def podiums(star: Star) -> DataFrame:
    """Return each event's medalists as of the latest load.

    ``regular`` is true when the event has exactly one winner of each medal.
    """
    event_keys = [*GAMES.keys, "sport", "event"]
    entries_df = drop_null_keys(
        star.weighted("athlete_id", *GAMES.keys), ["athlete_id"]
    )
    latest_entries_df = deduplicate_by_key(
        entries_df.select(*event_keys, "athlete_id", "load_ts", "medal"),
        [*event_keys, "athlete_id"],
    )

    def collect_medalist_ids(medal: str) -> Column:
        return sort_array(collect_list(when(col("medal") == medal, col("athlete_id"))))

    medalist_ids = {
        f"{medal.lower()}_ids": collect_medalist_ids(medal) for medal in MEDALS
    }
    return (
        latest_entries_df.groupBy(*event_keys)
        .agg(
            count("*").alias("entrants"),
            *(ids.alias(name) for name, ids in medalist_ids.items()),
        )
        .withColumn(
            "regular", array(*map(size, medalist_ids)) == lit([1] * len(medalist_ids))
        )
    )


def rate_by_age(star: Star) -> DataFrame:
    """Compute the share of results that won a medal, per sport and five-year age band."""
    age = col("year").cast("bigint") - col("birth_year")
    age_band = when(age.between(0, _MAX_AGE), (age - age % _AGE_BAND_YEARS).cast("int"))
    result_count = col("results")
    return (
        star.weighted("birth_year", "year")
        .groupBy("sport", age_band.alias("age_band"))
        .agg(
            sum_counts("matches").alias("results"),
            sum_counts("matches", is_medal()).alias("medals"),
        )
        .withColumn("medal_rate", col("medals") / result_count)
        .withColumn(
            "sport_share",
            result_count / F.sum(result_count).over(Window.partitionBy("sport")),
        )
    )


def load_summary(star: Star, run_time: datetime) -> DataFrame:
    """Count results, athletes and medals per games.

    ``on_new_versions`` counts the results that reference a version opened at ``run_time``.
    """
    is_new_version = col("effective_from") == moment(run_time)
    return (
        star.weighted("athlete_id", "effective_from", *GAMES.keys)
        .groupBy(*GAMES.keys)
        .agg(
            sum_counts("matches").alias("results"),
            count_distinct("athlete_id").alias("athletes"),
            sum_counts("matches", is_medal()).alias("medals"),
            sum_counts("matches", is_new_version).alias("on_new_versions"),
        )
    )


def facts_per_games(facts_df: DataFrame) -> DataFrame:
    """Compute a fact table's control totals per ``games_sk`` without joining any dimension."""
    return facts_df.groupBy("games_sk").agg(
        count("*").alias("fact_rows"),
        count_distinct("athlete_sk").alias("athlete_keys"),
        count_if(is_medal()).alias("medals"),
    )
