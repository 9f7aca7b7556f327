"""Star schema integrity checks. All but the two count reports return no rows for valid data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starloom.operators import checks
from starloom.operators.conform import union_all
from starloom.quality.lookups import suggest_members
from starloom.sources.extract import Extract
from starloom.sports import DIM_ATHLETE, DIM_GAMES, FACT_RESULTS, RESULTS


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each gold table."""
    extract = Extract(spark, folder)
    return checks.row_counts(
        {spec.name: extract.gold(spec) for spec in FACT_RESULTS.tables}
    )


def check_one_current(spark: SparkSession, folder: str) -> DataFrame:
    """Find athletes that do not have exactly one current row."""
    return checks.find_current_row_violations(
        Extract(spark, folder).gold(DIM_ATHLETE), DIM_ATHLETE
    )


def repeated_athlete_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate athlete keys. Reads only the key, so it is cheap enough for every load."""
    return checks.repeated_keys(Extract(spark, folder).gold(DIM_ATHLETE), DIM_ATHLETE)


def check_unique_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find non-unique keys in both dimensions, distinguishing duplicate rows from collisions."""
    return union_all(
        checks.find_key_collisions(dimension, spec)
        .select(lit(spec.name).alias("table_name"), "*")
        .withColumnRenamed(spec.surrogate_key, "surrogate_key")
        for spec, dimension in Extract(spark, folder).dimensions(FACT_RESULTS).items()
    )


def check_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare fact and joined row counts, reporting orphaned facts and join fan-out separately."""
    star = Extract(spark, folder).star(FACT_RESULTS)
    dimension_counts = [
        dimension.agg(count("*")).scalar().alias(f"{spec.role}_rows")
        for spec, dimension in star.dimensions.items()
    ]
    return checks.referential_integrity(star).select(*dimension_counts, "*")


def check_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Find athletes whose history has gaps, overlaps, empty intervals or wrong current flags."""
    return checks.find_invalid_histories(
        Extract(spark, folder).gold(DIM_ATHLETE), DIM_ATHLETE
    )


def check_fact_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate results, including those that reference different versions of an athlete."""
    star = Extract(spark, folder).star(FACT_RESULTS, DIM_ATHLETE)
    duplicates_df = checks.find_duplicate_grains(star, FACT_RESULTS)
    return duplicates_df.withColumnRenamed("distinct_values", "medal_values")


def check_games_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Find games in the results feed that are missing from the dimension and suggest matches."""
    extract = Extract(spark, folder)
    suggestions = suggest_members(
        extract.typed(RESULTS), extract.gold(DIM_GAMES), DIM_GAMES
    )
    return suggestions.withColumnRenamed("row_count", "result_rows")
