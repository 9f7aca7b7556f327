"""Reports, estimates and models over the stored star schema and the results feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.learning.medals import predict_medals
from starloom.learning.weights import impute_weights
from starloom.operators import statistics
from starloom.operators.conform import drop_null_keys
from starloom.reports import careers, identities, medals, physique
from starloom.sources.extract import Extract
from starloom.sports import DIM_ATHLETE, FACT_RESULTS, RESULTS

_ATHLETE_COUNT_LEVELS = {
    "year_sport": ("year", "sport"),
    "year": ("year",),
    "sport": ("sport",),
    "total": (),
}


def star_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every fact joined to all columns of the athlete version and games it references."""
    columns = dict.fromkeys(
        name for spec in FACT_RESULTS.tables for name in spec.columns
    )
    return Extract(spark, folder).star(FACT_RESULTS).joined().select(*columns)


def medals_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Count results and medals by host city and sex."""
    return medals.by_host(Extract(spark, folder).star(FACT_RESULTS))


def medal_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count results, athletes and medals by games and sport, with subtotals and a grand total."""
    return medals.rollup(Extract(spark, folder).star(FACT_RESULTS))


def top_medalists_by_sport(
    spark: SparkSession, folder: str, top_n: int = 10
) -> DataFrame:
    """Return the top medalists in each sport, aggregated across all athlete versions."""
    return medals.top_medalists(Extract(spark, folder).star(FACT_RESULTS), top_n)


def contest_podiums(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contest's podium after reloads and corrections, flagging irregular podiums."""
    return medals.podiums(Extract(spark, folder).star(FACT_RESULTS))


def medal_rate_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of results that win a medal, by sport and age."""
    return medals.rate_by_age(Extract(spark, folder).star(FACT_RESULTS))


def athlete_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one career summary per athlete, aggregated across all versions."""
    return careers.career_summaries(Extract(spark, folder).star(FACT_RESULTS))


def participation_by_games(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, female, first-time and returning athletes by season and year."""
    return careers.participation(Extract(spark, folder).star(FACT_RESULTS))


def athlete_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find people registered under multiple athlete IDs, linked transitively by name changes."""
    return identities.clusters(Extract(spark, folder).gold(DIM_ATHLETE))


def athlete_master_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one record per person across all their IDs, with each attribute's last known value."""
    return identities.master_records(Extract(spark, folder).gold(DIM_ATHLETE))


def physique_by_sport(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize height and weight as of each result, and the change since, by sport and sex."""
    return physique.by_sport(Extract(spark, folder).star(FACT_RESULTS, DIM_ATHLETE))


def athlete_roster_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return a monthly time series of athlete count, mean weight and version turnover."""
    return physique.monthly_roster(Extract(spark, folder).gold(DIM_ATHLETE))


def approx_physique_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate height and weight percentiles by sport and sex."""
    return physique.percentiles(Extract(spark, folder).star(FACT_RESULTS, DIM_ATHLETE))


def approx_distinct_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Store HyperLogLog sketches per year and sport, and use them to estimate distinct athletes."""
    extract = Extract(spark, folder)
    results_df = drop_null_keys(extract.typed(RESULTS), ["athlete_id"])
    sketches_df = statistics.build_hll_sketches(
        results_df, ["year", "sport"], "athlete_id"
    )
    stored_df = (
        extract.new_lake().table("marts", "athlete_sketches").replace(sketches_df)
    )
    estimates_df = statistics.estimate_distinct_by_level(
        stored_df, _ATHLETE_COUNT_LEVELS
    )
    return estimates_df.withColumnRenamed("estimate", "athletes")


def approx_hot_keys(
    spark: SparkSession, folder: str, min_share: float = 0.01
) -> DataFrame:
    """Find high-frequency key values in the results feed, such as a placeholder athlete ID."""
    results_df = Extract(spark, folder).typed(RESULTS)
    return statistics.find_frequent_values(
        results_df, ["athlete_id", "city", "sport", "event"], min_share
    )


def medal_prediction(
    spark: SparkSession, folder: str, first_scored_year: int = 2022
) -> DataFrame:
    """Train a medal probability model on years before ``first_scored_year`` and score the rest."""
    extract = Extract(spark, folder)
    star = extract.star(FACT_RESULTS)
    return predict_medals(extract.new_lake(), star, first_scored_year).predictions


def weight_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model to predict weight from the other attributes and score every current athlete."""
    extract = Extract(spark, folder)
    return impute_weights(extract.new_lake(), extract.gold(DIM_ATHLETE)).predictions
