"""Tests for the quality classifier, using synthetic prose and deliberately corrupted copies."""

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.network import fit_network, fit_temperature
from starloom.llm.quality import score_quality, train_quality_model
from starloom.llm.word_vectors import train_word_vectors
from tests.llm.corpus import ODD_TEXTS, create_documents_df, generate_text
from tests.support.rows import row_multiset, create_df

LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int"}


def generate_document_text(doc_id):
    text = generate_text(doc_id, 40 + doc_id % 50)
    corrupted_texts = {1: text.replace(" ", "### "), 3: f"{text.split()[0]} " * 60}
    return corrupted_texts.get(doc_id % 4, text)


def test_classifies_unlabelled_documents_and_scores_edge_cases(spark):
    long_text = f"{generate_text(0, 100)} {generate_document_text(1) * 5_000}"
    edge_cases = [
        *enumerate(ODD_TEXTS, 500),
        (None, generate_document_text(0)),
        (0, generate_document_text(0)),
        (601, long_text),
    ]
    docs = create_documents_df(
        spark, [*((n, generate_document_text(n)) for n in range(300)), *edge_cases]
    )
    ignored_labels = [
        (None, 1),
        (250, None),
        (251, 7),
        (252, 0),
        (252, 1),
        (999, 0),
        (0, 1),
    ]
    labels = create_df(
        spark, LABEL_COLUMNS, [*((n, 1 - n % 2) for n in range(200)), *ignored_labels]
    )
    scored_rows = score_quality(
        docs, train_quality_model(docs, labels, max_examples=150)
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == 300 + len(edge_cases)
    assert all(0 <= score <= 1 for score in scores.values())
    assert all((scores[n] >= 0.7) == (n % 2 == 0) for n in [*range(200, 300), 601])
    assert scores[500] == pytest.approx(scores[501])
    assert scores[None] == pytest.approx(scores[0])


def test_scores_default_to_one_half_without_training_data(spark):
    model = train_quality_model(
        create_documents_df(spark, []), create_df(spark, LABEL_COLUMNS, [])
    )
    assert score_quality(create_documents_df(spark, []), model).isEmpty()
    scored_df = score_quality(create_documents_df(spark, [(1, "a"), (2, None)]), model)
    assert row_multiset(scored_df, "score") == {(0.5,): 2}


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    rows = list(
        enumerate(["the old cat sleeps", "the old dog sleeps", "we must run now"] * 3)
    )
    vectors = train_word_vectors(create_documents_df(spark, rows, 1))
    assert np.array_equal(
        vectors.table, train_word_vectors(create_documents_df(spark, rows, 3)).table
    )
    cat, dog, run = vectors.pool(pa.array(["cat", "dog", "run"]))[
        :, : vectors.table.shape[1]
    ]
    assert cat @ dog == pytest.approx(1)
    assert abs(cat @ run) < 0.5


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1_500, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    predicted = (
        fit_network(points[:1_000], labels[:1_000]).probabilities(points[1_000:]) > 0.5
    )
    assert np.mean(predicted == labels[1_000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
