"""Compute exact token counts with a two-tier map-side lookup.

A text's token count is the sum of the token counts of its pre-tokens. Counts for frequent
pre-tokens are broadcast in a compact hash table. The rest are tokenized on the executors, using an
LRU cache that each Python worker reuses across tasks. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm import arrays
from starloom.llm.hash_table import MISSING, HashTable
from starloom.llm.pretokens import PreTokenizer, read_tokenizer_definition, to_symbols
from starloom.llm.tasks import Arrays, annotate, map_batches, sanitized_text

_WORKER_CACHE_SIZE = 1 << 17
_KEY_BYTES = 16
_SAMPLING_TASKS = 4


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    table_size: int = 1 << 18,
    sampled_docs: int = 10_000,
) -> DataFrame:
    """Add ``n_tokens`` to every row, matching the ``tokenizers`` library's count for the full text.

    Special tokens are not added, but one that appears literally in a text counts as one token. Null
    and empty texts have zero tokens. Ids are ignored, so rows with a null id and duplicate rows are
    counted like any other.

    The lookup table holds up to ``table_size`` pre-tokens (10 MB by default), the most frequent in
    a sample of about ``sampled_docs`` documents. Both settings affect only speed, never the counts.
    """
    sc = docs.sparkSession.sparkContext
    definition_bc = sc.broadcast(
        read_tokenizer_definition(docs.sparkSession, tokenizer_path)
    )

    def find_frequent_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        counter = _get_worker_counter(definition_bc.value)
        frequencies = Counter()
        for batch in batches:
            for text in arrays.values_of(batch["text"]):
                frequencies.update(counter.pretokenizer.split(text))
        words = [
            w
            for w, _ in frequencies.most_common(table_size)
            if len(w.encode()) < _KEY_BYTES
        ]
        yield words, [frequencies[word] for word in words], list(
            map(counter.length, words)
        )

    fraction = min(1.0, sampled_docs / max(docs.count(), 1))
    sample = docs.sample(fraction, seed=0).select(sanitized_text().alias("text"))
    schema = "word string, uses bigint, length int"
    pretoken_stats = map_batches(
        sample.repartition(_SAMPLING_TASKS), find_frequent_pretokens, schema
    )
    table_bc = sc.broadcast(_build_length_table(pretoken_stats.toArrow(), table_size))

    def count_batch_tokens(texts: pa.Array) -> Arrays:
        return [_get_worker_counter(definition_bc.value).count(texts, table_bc.value)]

    return annotate(docs, count_batch_tokens, "n_tokens bigint")


class _TokenCounter:
    def __init__(self, definition: str) -> None:
        self.pretokenizer = PreTokenizer(definition)
        self.length = lru_cache(_WORKER_CACHE_SIZE)(self._encoded_length)
        self._model = self.pretokenizer.library.model

    def count(self, texts: pa.Array, table: HashTable) -> np.ndarray:
        words, codes, offsets = self.pretokenizer.split_all(texts)
        lengths = table.get(_table_keys(words))
        misses = np.flatnonzero(lengths == MISSING)
        lengths[misses] = list(map(self.length, arrays.values_of(words.take(misses))))
        return arrays.segment_sums(lengths[codes], offsets)

    def _encoded_length(self, word: str) -> int:
        return (
            1
            if word in self.pretokenizer.added
            else len(self._model.tokenize(to_symbols(word)))
        )


@lru_cache(maxsize=2)
def _get_worker_counter(definition: str) -> _TokenCounter:
    return _TokenCounter(definition)


def _build_length_table(pretoken_stats: pa.Table, max_entries: int) -> HashTable:
    merged = pretoken_stats.group_by(["word", "length"]).aggregate([("uses", "sum")])
    frequent = merged.sort_by([("uses_sum", "descending")]).slice(0, max_entries)
    return HashTable(
        _table_keys(frequent["word"].combine_chunks()), frequent["length"].to_numpy()
    )


def _table_keys(words: pa.Array) -> np.ndarray:
    """Pack each word's bytes and size into a 16-byte key. Oversized words match no stored key."""
    data, offsets = arrays.byte_view(words)
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES)
    padded = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES
    )
    keys = padded[offsets[:-1]] * (np.arange(_KEY_BYTES) < sizes[:, None])
    keys[:, -1] = sizes
    return keys.view(np.uint64).T.copy()
