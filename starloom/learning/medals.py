"""Predict the probability that a competing athlete wins a medal in a given year."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    nvl,
)

from starloom.learning.models import (
    TrainingResult,
    linear_score,
    write_metrics,
    store_model,
)
from starloom.operators.conform import count_copies, drop_null_keys
from starloom.operators.joins import lookup
from starloom.operators.star import Star
from starloom.reports.measures import is_medal
from starloom.session import run_concurrently
from starloom.sources.filesystem import scratch
from starloom.sources.lake import Lake
from starloom.sports import CONTEST, MEDALS

# Cap the baseline probability: a win is not certain even with enough medals for every entrant.
_MAX_MEDAL_PROBABILITY = 0.9
_OUTPUT_COLUMNS = [
    "athlete_id",
    "year",
    "won_medal",
    "prior_medal_years",
    "probability",
]


def build_contest_entries(star: Star) -> DataFrame:
    """Return one row per athlete and contest, with a ``won`` flag for medal winners."""
    results_df = drop_null_keys(
        star.weighted("athlete_id", "birth_year", "year"), ["athlete_id"]
    )
    return results_df.groupBy("athlete_id", "year", *CONTEST).agg(
        bool_or(is_medal()).alias("won"), F.max("birth_year").alias("birth_year")
    )


def build_yearly_examples(entries_df: DataFrame) -> DataFrame:
    """Return one row per athlete and year with the label, that year's entries and prior totals.

    ``expected`` is the medal count expected by chance, given the number of entrants per contest.
    """
    contest_keys = ["year", *CONTEST]
    entrant_counts_df = count_copies(entries_df.select(*contest_keys), "field")
    base_rate = least(len(MEDALS) / F.col("field"), lit(_MAX_MEDAL_PROBABILITY))
    yearly_df = (
        lookup(entries_df, entrant_counts_df, contest_keys, nulls_equal=True)
        .groupBy("athlete_id", "year")
        .agg(
            bool_or("won").alias("won_medal"),
            count_if("won").alias("medals"),
            count("*").alias("entries"),
            F.sum(base_rate).alias("expected"),
            log(expm1(least(-F.sum(log1p(-base_rate)), lit(10.0)))).alias(
                "chance_log_odds"
            ),
            F.max("birth_year").alias("birth_year"),
        )
    )
    prior_years = (
        Window.partitionBy("athlete_id")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    measures = {
        "prior_medal_years": F.col("won_medal").cast("bigint"),
        "prior_medals": F.col("medals"),
        "prior_entries": F.col("entries"),
        "prior_expected": F.col("expected"),
    }
    totals = {
        name: nvl(F.sum(col).over(prior_years), lit(0))
        for name, col in measures.items()
    }
    return yearly_df.withColumns(totals).drop("medals")


def feature_columns() -> list[Column]:
    """Return the model features. To avoid leakage, none uses same-year or later medals."""
    age = nvl(F.col("year").cast("double") - F.col("birth_year"), lit(26))
    scaled_age = (least(greatest(age, lit(10)), lit(60)) - 26) / 10
    return [
        log("entries"),
        F.col("chance_log_odds"),
        log1p("prior_medals") - log1p("prior_expected"),
        log1p("prior_medal_years"),
        log1p("prior_entries"),
        scaled_age,
        scaled_age * scaled_age,
    ]


def predict_medals(lake: Lake, star: Star, first_scored_year: int) -> TrainingResult:
    """Fit and save a logistic regression on years before ``first_scored_year``; score the rest."""
    with scratch(lake.spark) as store:
        examples_df = build_yearly_examples(store(build_contest_entries(star)))
        examples_df = lake.table("models", "medal_examples").replace(examples_df)
    examples_df = examples_df.withColumn("label", F.col("won_medal").cast("double"))
    train_df = examples_df.where(F.col("year") < first_scored_year)
    test_df = examples_df.where(F.col("year") >= first_scored_year)
    if train_df.isEmpty():
        return TrainingResult(
            test_df.withColumn("probability", lit(0.5)).select(*_OUTPUT_COLUMNS),
            None,
            {},
        )

    features = feature_columns()
    features_df = train_df.select(
        "label", array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(features_df)
    scored = test_df.withColumn(
        "probability", 1 / (1 + exp(-linear_score(model, features)))
    )
    model_path, metrics = run_concurrently(
        lake.spark,
        partial(store_model, lake, "medal", model),
        partial(_compute_metrics, scored),
    )
    write_metrics(lake, model_path, metrics)
    return TrainingResult(scored.select(*_OUTPUT_COLUMNS), model_path, metrics)


def _compute_metrics(scored: DataFrame) -> dict[str, float | None]:
    error = F.col("probability") - F.col("label")
    mse, medal_rate = scored.agg(avg(error * error), avg("label")).first()
    has_both_classes = medal_rate is not None and 0 < medal_rate < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return {
        "medal_rate": medal_rate,
        "mean_squared_error": mse,
        "area_under_roc": evaluator.evaluate(scored) if has_both_classes else None,
    }
