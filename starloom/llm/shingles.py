"""Represent documents as sets of word shingles, ordered by document frequency.

Each shingle is identified by its 64-bit hash. Shingles unique to one document cannot match, so they
are only counted; the rest are assigned token ids that sort rarer shingles first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from starloom.llm import arrays
from starloom.llm.crowding import find_hot_keys
from starloom.llm.parcels import PACKED_BLOCK_SCHEMA, RECORDS_PER_BATCH, Buckets
from starloom.llm.tasks import Arrays, TextSlice, scan_texts
from starloom.model import Store
from starloom.operators.joins import lookup

# Token bit layout, from high to low: shingle frequency class, bucket, index within the bucket.
_CLASS_SHIFT, _BUCKET_SHIFT = 56, 24
_CLASSES_PER_DOUBLING = 4
_HOT_TOKEN_CLASS = 127


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the per-text offsets."""
    words = arrays.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Zero-pad texts with too few words so that they produce a single shingle.
    offsets = arrays.lengths_to_offsets(np.maximum(word_counts, width))
    hashes = np.zeros(offsets[-1], np.uint64)
    word_hashes = arrays.fingerprints(words.vocabulary)[0]
    hashes[arrays.concat_ranges(offsets[:-1], word_counts)] = word_hashes[words.codes]
    counts = (np.diff(offsets) - width + 1) * (word_counts > 0)
    shingles = arrays.window_hashes(hashes, width)[
        arrays.concat_ranges(offsets[:-1], counts)
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    run_offsets = arrays.run_offsets(arrays.segment_ids(offsets), shingles)
    return shingles[run_offsets[:-1]].view(np.int64), np.searchsorted(
        run_offsets, offsets
    )


def estimate_token_frequencies(tokens: np.ndarray) -> np.ndarray:
    """Estimate each token's document frequency from its frequency class."""
    return np.exp2((tokens >> _CLASS_SHIFT) / _CLASSES_PER_DOUBLING)


def group_equal_sets(docs: DataFrame, width: int, store: Store) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``representative``.

    The representative is the smallest id with an identical shingle set. It is null for an empty set
    and for an id whose rows have conflicting sets.
    """

    def fingerprint_sets(batches: Iterator[TextSlice]) -> Iterator[Arrays]:
        for doc_ids, texts in batches:
            shingles, offsets = build_shingle_sets(texts, width)
            sets = arrays.binary_array(shingles, offsets * shingles.itemsize)
            yield doc_ids, np.diff(offsets), *arrays.fingerprints(sets).view(np.int64)

    schema = "doc_id bigint, n_shingles bigint, high bigint, low bigint"
    set_key = struct("n_shingles", "high", "low")
    fingerprints = store(
        scan_texts(docs, fingerprint_sets, schema)
        .groupBy("doc_id")
        .agg(
            F.max(set_key).alias("set"),
            (F.min(set_key) == F.max(set_key)).alias("clear"),
        )
        .select(
            "doc_id",
            "set.*",
            (col("clear") & (col("set.n_shingles") > 0)).alias("links"),
        )
    )
    groups = fingerprints.where("links").groupBy("high", "low")
    groups = groups.agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
    representative = when(col("links"), coalesce("first", "doc_id")).alias(
        "representative"
    )
    joined = lookup(
        fingerprints, store(groups.where("copies > 1")), ["high", "low"], "left"
    )
    return joined.select("doc_id", "n_shingles", representative)


def find_shared_tokens(
    docs: DataFrame, width: int, buckets: Buckets, hot_key_threshold: int
) -> DataFrame:
    """Return packed (token, doc id, set size) records for shared shingles, bucketed by document.

    Shingles are counted exactly within their buckets. The exception is hot keys, found in roughly
    ``hot_key_threshold`` documents or more, which are spread across all buckets and sort last.
    """

    def build_records(doc_ids: np.ndarray, texts: pa.Array) -> np.ndarray:
        shingles, offsets = build_shingle_sets(texts, width)
        sizes = np.diff(offsets)
        return np.stack([shingles, np.repeat(doc_ids, sizes), np.repeat(sizes, sizes)])

    hot_keys = find_hot_keys(
        docs, lambda *batch: build_records(*batch)[:2], hot_key_threshold
    )
    broadcast_hot_keys = docs.sparkSession.sparkContext.broadcast(hot_keys)

    def partition_shingles(batches: Iterator[TextSlice]) -> Iterator[Arrays]:
        for records in arrays.rebatch(
            (build_records(*batch) for batch in batches), RECORDS_PER_BATCH
        ):
            keys = np.where(
                broadcast_hot_keys.value.ranks(records[0]), records[1], records[0]
            )
            yield buckets.pack(buckets.of(keys), records)

    def count_shingles(bucket: int, records: np.ndarray) -> Iterator[Arrays]:
        order = arrays.argsort_by_hash(records[0])
        shingles = records[0].take(order)
        offsets = arrays.run_offsets(shingles)
        ranks = broadcast_hot_keys.value.ranks(shingles[offsets[:-1]]).astype(np.int64)
        shared = np.flatnonzero((np.diff(offsets) > 1) | (ranks > 0))
        doc_counts = np.diff(offsets)[shared]
        ranks = ranks[shared]
        classes = np.minimum(
            _CLASSES_PER_DOUBLING * np.log2(doc_counts), _HOT_TOKEN_CLASS - 1
        )
        shingle_ids = bucket << _BUCKET_SHIFT | np.arange(len(shared))
        tokens = classes.astype(np.int64) << _CLASS_SHIFT | shingle_ids
        tokens = np.where(ranks, _HOT_TOKEN_CLASS << _CLASS_SHIFT | ranks, tokens)
        # Update in place so that records stay grouped by document and pack efficiently.
        positions = order[arrays.concat_ranges(offsets[shared], doc_counts)]
        records[0, positions] = np.repeat(tokens, doc_counts)
        records = records.take(np.sort(positions), axis=1)
        yield buckets.pack(buckets.of(records[1]), records)

    packed_blocks = scan_texts(docs, partition_shingles, PACKED_BLOCK_SCHEMA)
    return buckets.reduce(packed_blocks, count_shingles, PACKED_BLOCK_SCHEMA)
