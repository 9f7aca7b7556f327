"""Impute missing athlete weights from height, sex and birth year."""

from __future__ import annotations

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    isnotnull,
    isnull,
    lit,
    nvl,
    sqrt,
    when,
)

from starloom.learning.models import (
    TrainingResult,
    linear_score,
    write_metrics,
    store_model,
)
from starloom.operators.conform import deduplicate_by_key, drop_null_keys
from starloom.operators.history import current_rows
from starloom.session import run_concurrently
from starloom.sources.lake import Lake

# Values outside these ranges (cm and kg) are placeholders or decimal point errors.
PLAUSIBLE_HEIGHT = (100, 250)
PLAUSIBLE_WEIGHT = (25, 250)


def get_current_athletes(dimension_df: DataFrame) -> DataFrame:
    """Return one current row per athlete with a plausible height, nulling implausible weights."""
    current_df = drop_null_keys(current_rows(dimension_df), ["athlete_id"]).select(
        "athlete_id", "effective_from", "weight", "height", "birth_year", "sex"
    )
    known_weight = when(col("weight").between(*PLAUSIBLE_WEIGHT), col("weight"))
    return (
        deduplicate_by_key(current_df, ["athlete_id"])
        .where(col("height").between(*PLAUSIBLE_HEIGHT))
        .select(
            "athlete_id",
            "height",
            "sex",
            "birth_year",
            known_weight.alias("known_weight"),
        )
    )


def feature_columns() -> list[Column]:
    """Return the model features. A missing sex or birth year is encoded as its own category."""
    height = (col("height") - 175) / 10
    is_female, is_male = (
        col("sex").eqNullSafe(sex).cast("double") for sex in ("F", "M")
    )
    birth_year = when(
        col("birth_year").between(1850, 2100), (col("birth_year") - 1990) / 10
    )
    features = [height, height * height, is_female, is_male, is_female * height]
    return [*features, nvl(birth_year, lit(0.0)), birth_year.isNull().cast("double")]


def impute_weights(lake: Lake, dimension_df: DataFrame) -> TrainingResult:
    """Fit and save a linear regression on the known weights, then predict every athlete's weight.

    The normal equation solver needs only one pass over the data, regardless of its size.
    """
    athletes_df = lake.table("models", "weight_examples").replace(
        get_current_athletes(dimension_df)
    )
    train_df = athletes_df.where(isnotnull("known_weight"))
    if train_df.isEmpty():
        unscored_df = athletes_df.withColumn(
            "predicted_weight", lit(None).cast("double")
        )
        return TrainingResult(_predictions(unscored_df), None, {})

    features = feature_columns()
    features_df = train_df.select(
        "known_weight", array_to_vector(array(*features)).alias("features")
    )
    # Light regularization keeps the normal equations solvable when features are collinear.
    model = LinearRegression(
        labelCol="known_weight", solver="normal", regParam=1e-6
    ).fit(features_df)
    scored_df = athletes_df.withColumn(
        "predicted_weight", linear_score(model, features)
    )
    error = col("predicted_weight") - col("known_weight")
    metrics_df = scored_df.agg(
        sqrt(avg(error * error)).alias("root_mean_squared_error"),
        avg(F.abs(error)).alias("mean_absolute_error"),
    )
    model_path, metrics = run_concurrently(
        lake.spark, partial(store_model, lake, "weight", model), metrics_df.first
    )
    write_metrics(lake, model_path, metrics.asDict())
    return TrainingResult(_predictions(scored_df), model_path, metrics.asDict())


def _predictions(scored_df: DataFrame) -> DataFrame:
    is_imputed = isnull("known_weight").alias("imputed")
    return scored_df.select(
        "athlete_id", "height", "known_weight", "predicted_weight", is_imputed
    )
