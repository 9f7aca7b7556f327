"""Tests for the medal and weight models against simple baselines and on degenerate data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, isnull, when

from starloom.learning.medals import predict_medals
from starloom.learning.weights import impute_weights
from starloom.operators.star import Star
from starloom.queries import analytics
from starloom.queries.statements import with_common_tables
from starloom.sources.extract import Extract
from starloom.sports import DIM_ATHLETE, DIM_GAMES, FACT_RESULTS
from tests.support.duck import assert_matches_sql, connect
from tests.support.rows import row_multiset, day, create_df

EXAMPLES_SQL = with_common_tables("""
    SELECT athlete_id, year, bool_or(is_medal) AS won_medal,
           count(*) FILTER (WHERE won_medal) OVER (
               PARTITION BY athlete_id ORDER BY year
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS prior_medal_years
    FROM star WHERE athlete_id IS NOT NULL GROUP BY athlete_id, year
""")
SCORED_EXAMPLES_SQL = f"{EXAMPLES_SQL} WHERE year >= 2022"
ATHLETE_MEASUREMENTS_SQL = """
    SELECT athlete_id, height, CASE WHEN weight BETWEEN 25 AND 250 THEN weight END AS known_weight,
           known_weight IS NULL AS imputed
    FROM (
        FROM dim_athlete WHERE is_current AND athlete_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY athlete_id
            ORDER BY effective_from DESC, weight DESC, height DESC, birth_year DESC, sex DESC
        ) = 1
    )
    WHERE height BETWEEN 100 AND 250
"""


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_roc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def root_mean_square(errors):
    return np.sqrt(np.mean(errors**2))


def test_medal_model_beats_baselines_on_holdout_years(spark, data_folder):
    folder = str(data_folder / "sf0.01")
    predictions_df = analytics.medal_prediction(spark, folder)
    assert_matches_sql(predictions_df.drop("probability"), SCORED_EXAMPLES_SQL, folder)
    with connect(folder) as connection:
        base_rate = (
            connection.sql(f"{EXAMPLES_SQL} WHERE year < 2022").df().won_medal.mean()
        )
    scored_pdf = to_pandas(predictions_df)
    labels = scored_pdf.won_medal
    assert area_under_roc(scored_pdf.probability, labels) > area_under_roc(
        scored_pdf.prior_medal_years, labels
    )
    assert root_mean_square(scored_pdf.probability - labels) < root_mean_square(
        base_rate - labels
    )


def test_medal_model_has_no_label_leakage(spark, lake, messy_extract):
    star = Extract(spark, messy_extract).star(FACT_RESULTS)
    games_df = star.dimensions[DIM_GAMES].withColumn(
        "year", (col("games_sk") + 2012).cast("int")
    )
    dimensions = {**star.dimensions, DIM_GAMES: games_df}
    full_result = predict_medals(lake, Star(star.facts, dimensions), 2022)
    masked_facts_df = star.facts.withColumn(
        "medal", when(col("games_sk") < 10, col("medal"))
    )
    masked_result = predict_medals(lake, Star(masked_facts_df, dimensions), 2022)

    full_pdf, masked_pdf = (
        to_pandas(result.predictions.sort("athlete_id"))
        for result in (full_result, masked_result)
    )
    assert full_pdf.won_medal.any() and not masked_pdf.won_medal.any()
    assert list(full_pdf.probability) == pytest.approx(
        list(masked_pdf.probability), abs=1e-4
    )
    assert LogisticRegressionModel.load(full_result.model_path).numClasses == 2
    mse = root_mean_square(full_pdf.probability - full_pdf.won_medal) ** 2
    assert full_result.quality["mean_squared_error"] == pytest.approx(mse)


@pytest.mark.parametrize("first_scored_year", [2022, 1900])
def test_medal_model_scores_every_entrant_in_messy_data(
    spark, messy_extract, first_scored_year
):
    predictions_df = analytics.medal_prediction(spark, messy_extract, first_scored_year)
    expected_sql = f"{EXAMPLES_SQL} WHERE year >= {first_scored_year}"
    assert_matches_sql(predictions_df.drop("probability"), expected_sql, messy_extract)
    assert to_pandas(predictions_df).probability.between(0, 1).all()


def test_medal_model_predicts_zero_without_positive_labels(spark, lake, messy_extract):
    star = Extract(spark, messy_extract).star(FACT_RESULTS).where(isnull("medal"))
    assert set(
        row_multiset(predict_medals(lake, star, 2022).predictions, "probability")
    ) == {(0.0,)}


def test_weight_model_is_no_worse_than_linear_baseline_on_holdout(
    spark, lake, data_folder
):
    dimension_df = Extract(spark, str(data_folder / "sf0.01")).gold(DIM_ATHLETE)
    masked_weight = when(col("athlete_id") % 4 > 0, col("weight"))
    result = impute_weights(lake, dimension_df.withColumn("weight", masked_weight))
    ground_truth_df = dimension_df.where("is_current AND weight BETWEEN 25 AND 250")[
        "athlete_id", "weight"
    ]
    athletes_pdf = to_pandas(result.predictions.join(ground_truth_df, "athlete_id"))
    train_pdf = athletes_pdf[~athletes_pdf.imputed]
    holdout_pdf = athletes_pdf[athletes_pdf.imputed]

    linear_baseline = np.polynomial.Polynomial.fit(
        train_pdf.height, train_pdf.weight, deg=1
    )
    rmse = root_mean_square(holdout_pdf.predicted_weight - holdout_pdf.weight)
    assert rmse <= root_mean_square(
        linear_baseline(holdout_pdf.height) - holdout_pdf.weight
    )
    assert LinearRegressionModel.load(result.model_path).coefficients[0] > 0
    metrics_df = lake.table("models", "quality").read()
    assert row_multiset(metrics_df, "metric", "value") == row_multiset(
        result.quality.items()
    )


def test_weight_model_scores_every_athlete_with_valid_height_in_messy_data(
    spark, messy_extract
):
    predictions_df = analytics.weight_imputation(spark, messy_extract)
    assert_matches_sql(
        predictions_df.drop("predicted_weight"), ATHLETE_MEASUREMENTS_SQL, messy_extract
    )
    assert np.isfinite(to_pandas(predictions_df).predicted_weight).all()


@pytest.mark.parametrize("weight", [70.0, None])
def test_weight_model_predicts_constant_with_at_most_one_known_weight(
    spark, lake, weight
):
    rows = [
        (1, 1, "a", "F", 1990, 170.0, weight, day(1), None, True),
        (2, 2, "b", None, None, 190.0, -1.0, day(1), None, True),
    ]
    result = impute_weights(lake, create_df(spark, DIM_ATHLETE.columns, rows))
    assert row_multiset(result.predictions, "predicted_weight") == row_multiset(
        [(weight,), (weight,)]
    )
