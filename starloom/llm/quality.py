"""Quality classifier: a calibrated two-layer network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from starloom.llm import arrays
from starloom.llm.network import Network, fit_network
from starloom.llm.tasks import Arrays, annotate, select_id_and_text
from starloom.llm.word_vectors import WordVectors, train_word_vectors


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Trained word vectors and classifier network. About 8 MB regardless of corpus size."""

    vectors: WordVectors
    network: Network


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 20_000,
) -> QualityModel:
    """Train word vectors on all texts, and the network on at most ``max_examples`` of them.

    ``labels`` has ``doc_id`` and a ``label`` column of 0 or 1. Other values, conflicting labels and
    labels of unknown documents are ignored, and examples are deduplicated by id. The training sample
    is the labelled documents with the lowest id hashes; only their vectors are collected.
    """
    vectors = train_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool_vectors(texts: pa.Array) -> Arrays:
        return [[row.tobytes() for row in broadcast_vectors.value.pool(texts)]]

    sampled_labels = (
        labels.select("doc_id", col(label).cast("double").alias("label"))
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    examples = (
        annotate(labelled_docs, pool_vectors, "features binary")
        .groupBy(xxhash64("doc_id").alias("place"), "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("place")
    )
    features = arrays.byte_view(examples["features"].combine_chunks())[0].view(
        np.float32
    )
    network = fit_network(
        features.reshape(-1, vectors.pooled_size), examples["label"].to_numpy()
    )
    return QualityModel(vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1: the predicted probability of label 1.

    The score depends only on the full text, so duplicate rows score the same, as do all null and
    empty texts. A model trained on one class, or none, returns a constant score. Requires no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> Arrays:
        return [
            broadcast_model.value.network.probabilities(
                broadcast_model.value.vectors.pool(texts)
            )
        ]

    return annotate(docs, score_texts, "score double")
