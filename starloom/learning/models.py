"""Score with trained linear models, and save models and their evaluation metrics to a lake."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from starloom.functions.times import utc_now
from starloom.model import Columns
from starloom.session import create_local_df
from starloom.sources.lake import Lake

log = logging.getLogger(__name__)

LinearModel = LinearRegressionModel | LogisticRegressionModel

METRIC_COLUMNS: Columns = {
    "model_path": "string",
    "trained_at": "timestamp_ntz",
    "metric": "string",
    "value": "double",
}


@dataclass(frozen=True, eq=False)
class TrainingResult:
    """The result of a training job. ``model_path`` is None if the training set was empty."""

    predictions: DataFrame
    model_path: str | None
    quality: Mapping[str, float | None]


def linear_score(model: LinearModel, features: Sequence[Column]) -> Column:
    """Build the linear predictor as a column expression, so scoring needs no vectors or UDF."""
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, lit(float(model.intercept)))


def store_model(lake: Lake, name: str, model: LinearModel) -> str:
    """Save a model to a new versioned path and return that path."""
    path = lake.path(
        "models", name, f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    model.save(path)
    return path


def write_metrics(
    lake: Lake, model_path: str, metrics: Mapping[str, float | None]
) -> None:
    """Append a model's evaluation metrics to the ``models/quality`` table."""
    metadata = {"model_path": model_path, "trained_at": utc_now()}
    records = [
        {**metadata, "metric": metric, "value": value}
        for metric, value in metrics.items()
    ]
    metrics_df = create_local_df(lake.spark, METRIC_COLUMNS, records).coalesce(1)
    lake.table("models", "quality", METRIC_COLUMNS).append(metrics_df)
    log.info("%s: %s", model_path, dict(metrics))
