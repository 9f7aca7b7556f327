"""Train word vectors by random indexing and pool them into document embeddings.

Based on Sahlgren, "An Introduction to Random Indexing" (2005): each word has a sparse random index
vector, and its word vector is the sum of the index vectors of its context words across the corpus.
Words are hashed into a fixed-size table, so no vocabulary is collected. Each word also maps to a
row for its word shape, so rare and unseen words share the contexts of words with the same shape.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm import arrays
from starloom.llm.tasks import sum_tables, iter_text_slices, sanitized_text

_NONZEROS = 4


def _build_byte_classes() -> np.ndarray:
    """Map digits, uppercase letters and other letters to one class each; other bytes to themselves."""
    classes = np.arange(256, dtype=np.int64)
    for first, last in ("09", "AZ", "az"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[0x80:] = ord("a")
    return classes


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True, eq=False)
class WordVectors:
    """Unit vectors for hashed words and word shapes. Rows not seen in training are zero."""

    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        return 4 * self.table.shape[1] + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text with the mean and standard deviation of its word and shape vectors.

        Three summary features are appended: the log word count, the type-token ratio and the L2
        norm of the relative word frequencies. A text with no words produces a row of zeros.
        """
        words = arrays.split_words(texts)
        row_idx = _rows(
            words.vocabulary, arrays.fingerprints(words.vocabulary), len(self.table)
        ).T
        pooled = np.zeros((len(texts), self.pooled_size), np.float32)
        for features, (start, end) in zip(pooled, pairwise(words.offsets.tolist())):
            if num_words := end - start:
                codes, counts = np.unique(words.codes[start:end], return_counts=True)
                weights = (counts / num_words).astype(np.float32)
                vectors = self.table.take(row_idx[codes], axis=0).reshape(
                    len(codes), -1
                )
                mean = weights @ vectors
                variance = np.maximum(
                    weights @ np.square(vectors, out=vectors) - mean**2, 0
                )
                text_stats = [
                    np.log(num_words),
                    len(codes) / num_words,
                    np.sqrt(weights @ weights),
                ]
                features[:] = np.concatenate([mean, np.sqrt(variance), text_stats])
        return pooled


def train_word_vectors(
    docs: DataFrame, *, num_rows: int = 1 << 15, dimensions: int = 64, window: int = 2
) -> WordVectors:
    """Train on the full text of every document, using ``window`` context words on each side.

    The sums use integer arithmetic, so the result does not depend on the partitioning.
    """

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros((num_rows, dimensions), np.int64)
        for batch in iter_text_slices(batches):
            _add_contexts(table, arrays.split_words(batch["text"]), window)
        return table

    texts = docs.select(sanitized_text().alias("text"))
    contexts = sum_tables(texts, count_contexts, (num_rows, dimensions))
    # Square-root damping stops the most frequent context words from dominating every vector.
    damped = (np.sign(contexts) * np.sqrt(np.abs(contexts))).astype(np.float32)
    return WordVectors(
        damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1)
    )


def _rows(vocabulary: pa.Array, hashes: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the table row indices for each word and its shape (first and last byte classes)."""
    data, offsets = arrays.byte_view(vocabulary)
    shapes = (
        _BYTE_CLASSES[data[offsets[:-1]]] << 8 | _BYTE_CLASSES[data[offsets[1:] - 1]]
    )
    return np.stack(
        [
            arrays.hash_to_bucket(hashes[0], num_rows),
            arrays.hash_to_bucket(shapes, num_rows),
        ]
    )


def _add_contexts(table: np.ndarray, words: arrays.EncodedWords, window: int) -> None:
    num_rows, dimensions = table.shape
    hashes = arrays.fingerprints(words.vocabulary)
    random_bits = hashes[1].view(np.uint16).reshape(-1, _NONZEROS).astype(np.int64)
    indices = (random_bits >> 1) % dimensions
    signs = (random_bits & 1) * 2 - 1
    row_starts = _rows(words.vocabulary, hashes, num_rows) * dimensions
    text_idx = arrays.segment_ids(words.offsets)
    for distance in range(1, window + 1):
        in_same_text = text_idx[distance:] == text_idx[:-distance]
        left = words.codes[:-distance][in_same_text]
        right = words.codes[distance:][in_same_text]
        for word, context_word in ((left, right), (right, left)):
            columns = indices.take(context_word, axis=0)
            values = signs.take(context_word, axis=0)
            for starts in row_starts:
                np.add.at(
                    table.ravel(),
                    (starts[word, None] + columns).ravel(),
                    values.ravel(),
                )
