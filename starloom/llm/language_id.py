"""Language identification that treats each document as a mixture of languages.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (2014). Each word is drawn from one language, with a likelihood given by its character
n-grams. Expectation-maximisation (EM) estimates the mixture proportions, and languages are added
greedily to a document's set while the log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct

from starloom.llm import arrays
from starloom.llm.tasks import (
    Arrays,
    annotate,
    sum_tables,
    iter_text_slices,
    unique_column_name,
    sanitized_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_ORDERS = (1, 2, 3, 4)
_FEATURE_BITS = 16
# Weight of the uniform distribution mixed into each language, so unseen n-grams favour no language.
_SMOOTHING = 0.01
# Floor on a word's likelihood in any language, relative to its most likely language.
_MIN_LIKELIHOOD = 1e-4
_EM_STEPS = 10


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log-probabilities of hashed n-grams for each language (256 kB per language)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame, label: str = "lang") -> LanguageModel:
    """Train an n-gram model on the full text of every row with a non-null ``label``.

    Rows are not deduplicated. To bound the model size, raises ValueError if there are more than
    ``MAX_LANGUAGES`` distinct labels.
    """
    examples = docs.select(
        col(label).cast("string").alias("label"), sanitized_text().alias("text")
    )
    examples = examples.where(isnotnull("label"))
    labels = (
        examples.select("label").distinct().orderBy("label").take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    languages = tuple(row.label for row in labels)
    shape = (len(languages), 1 << _FEATURE_BITS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in iter_text_slices(batches):
            for language in batch["label"].unique().to_pylist():
                words = arrays.split_words(
                    batch["text"].filter(pc.equal(batch["label"], language))
                )
                word_counts = np.bincount(words.codes)
                ngram_counts = counts[languages.index(language)]
                for word_ids, feature_ids in _ngrams(words.vocabulary):
                    np.add.at(ngram_counts, feature_ids, word_counts[word_ids])
        return counts

    counts = sum_tables(examples, count_ngrams, shape)
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * probabilities + _SMOOTHING / shape[1]
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 0.05
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and a ``languages`` map of mixture proportions to every row.

    ``lang_pred`` is the language with the largest proportion, with ties broken alphabetically, and
    ``score`` is its proportion in the mixture over all languages. ``languages`` holds only the
    selected languages: each additional one must improve the log-likelihood by more than ``penalty``
    per word plus the logarithm of the word count.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model
    has no languages. Predictions depend only on the text, so duplicate rows get the same result.
    No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def infer_languages(texts: pa.Array) -> Arrays:
        return _infer_languages(broadcast_model.value, texts, penalty)

    schema = "lang_pred string, score double, languages map<string, double>"
    return annotate(docs, infer_languages, schema, slice_bytes=_slice_bytes(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows, unchanged, predicted as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts without letters are dropped. If
    the model has no languages, all other texts are kept.
    """
    if not model.languages:
        return docs.where(sanitized_text().rlike(r"\p{L}"))
    row_col = unique_column_name(docs)
    predictions = identify_languages(
        docs.select(struct("*").alias(row_col), "text"), model
    )
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.where(is_allowed & (col("score") >= min_score)).select(
        f"{row_col}.*"
    )


def _slice_bytes(model: LanguageModel) -> int:
    """Return a slice size that shrinks with more languages, as each word is scored in all."""
    return (1 << 23) // max(len(model.languages), 8)


def _ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per n-gram order, the word ids and feature ids of all n-grams containing a letter.

    Words are lowercased and padded with a space on both sides. Non-letters are treated as spaces.
    """
    padded = [
        f" {word} "
        for word in arrays.values_of(pc.utf8_lower(words.cast(pa.large_utf8())))
    ]
    code_points, offsets = arrays.code_points(padded)
    is_letter = arrays.character_table("isalpha")[code_points]
    code_points = np.where(is_letter, code_points, 0x20).astype(np.uint64)
    word_ids = arrays.segment_ids(offsets)
    letters_before = arrays.lengths_to_offsets(is_letter)
    for order in _NGRAM_ORDERS:
        hashes = arrays.window_hashes(code_points, order)
        has_letter = letters_before[order:] > letters_before[:-order]
        valid = np.flatnonzero(
            has_letter & (word_ids[: len(hashes)] == word_ids[order - 1 :])
        )
        yield word_ids[valid], (hashes[valid] >> np.uint64(64 - _FEATURE_BITS)).view(
            np.int64
        )


def _word_likelihoods(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (languages, words) likelihood matrix and the word count of each text.

    Likelihoods are relative to each word's most likely language. Words without letters are skipped.
    """
    words = arrays.split_words(texts)
    scores = np.zeros((len(model.languages), len(words.vocabulary)))
    has_letter = np.zeros(len(words.vocabulary), bool)
    for word_ids, feature_ids in _ngrams(words.vocabulary):
        has_letter[word_ids] = True
        for score, log_probabilities in zip(scores, model.log_probabilities):
            score += np.bincount(word_ids, log_probabilities[feature_ids], len(score))
    # Every n-gram order covers each character, so average their scores instead of summing them.
    relative = (
        np.exp((scores - scores.max(axis=0)) / len(_NGRAM_ORDERS)) + _MIN_LIKELIHOOD
    )
    is_valid = has_letter[words.codes]
    likelihoods = relative.astype(np.float32).take(words.codes[is_valid], axis=1)
    return likelihoods, arrays.segment_sums(is_valid, words.offsets)


def _infer_languages(model: LanguageModel, texts: pa.Array, penalty: float) -> Arrays:
    labels = pa.array([*model.languages, UNDETERMINED])
    predicted_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    selected = np.zeros((len(texts), len(model.languages)))
    if model.languages:
        likelihoods, word_counts = _word_likelihoods(model, texts)
        nonempty = np.flatnonzero(word_counts)
        uniform = np.ones((len(model.languages), len(nonempty)), np.float32)
        proportions = _run_em(likelihoods, word_counts[nonempty], uniform)
        selected[nonempty] = _select_languages(
            likelihoods, word_counts[nonempty], proportions, penalty
        ).T
        predicted_ids[nonempty] = selected[nonempty].argmax(axis=1)
        scores[nonempty] = proportions[
            predicted_ids[nonempty], np.arange(len(nonempty))
        ]
    text_ids, language_ids = np.nonzero(selected)
    offsets = pa.array(np.searchsorted(text_ids, np.arange(len(texts) + 1)), pa.int32())
    mixtures = pa.MapArray.from_arrays(
        offsets, labels.take(language_ids), selected[text_ids, language_ids]
    )
    return labels.take(predicted_ids), scores, mixtures


def _run_em(
    likelihoods: np.ndarray, word_counts: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    """Run EM from initial ``proportions`` of shape (languages, texts). Zero entries stay zero."""
    starts = arrays.lengths_to_offsets(word_counts)[:-1]
    for _ in range(_EM_STEPS):
        responsibilities = np.repeat(proportions, word_counts, axis=1)
        responsibilities *= likelihoods
        responsibilities /= responsibilities.sum(axis=0)
        proportions = np.add.reduceat(responsibilities, starts, axis=1)
        proportions /= proportions.sum(axis=0)
    return proportions


def _select_languages(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    proportions: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Greedily select each text's languages, largest first, and return the refitted proportions."""
    ranks = np.argsort(np.argsort(-proportions, axis=0, kind="stable"), axis=0)
    selected = (ranks == 0).astype(np.float32)
    best_loglik = _log_likelihood(likelihoods, word_counts, selected)
    active = np.arange(len(word_counts))
    for rank in range(1, len(proportions)):
        candidate = _run_em(
            likelihoods, word_counts, (proportions * (ranks <= rank))[:, active]
        )
        loglik = _log_likelihood(likelihoods, word_counts, candidate)
        improved = loglik - best_loglik > penalty * word_counts + np.log1p(word_counts)
        if not improved.any():
            break
        likelihoods = likelihoods.compress(np.repeat(improved, word_counts), axis=1)
        active = active[improved]
        word_counts = word_counts[improved]
        best_loglik = loglik[improved]
        selected[:, active] = candidate[:, improved]
    return selected


def _log_likelihood(
    likelihoods: np.ndarray, word_counts: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    mixture = (np.repeat(proportions, word_counts, axis=1) * likelihoods).sum(axis=0)
    return np.add.reduceat(
        np.log(mixture), arrays.lengths_to_offsets(word_counts)[:-1], dtype=np.float64
    )
