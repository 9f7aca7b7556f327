"""Deduplicate repeated passages across a corpus, using a count-min sketch as a prefilter.

The first pass builds a sketch per partition and merges the sketches. The second pass groups only
the candidate windows (those the sketch reports as repeated) by their 128-bit fingerprints. The
sketch is keyed by anchor, which adjacent windows share. This can only overestimate counts, so there
are no false negatives, and it makes the sketch about seven times smaller.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, collect_set

from starloom.functions.columns import quoted, sum_counts
from starloom.llm import arrays, spans
from starloom.llm.anchors import find_anchor_runs
from starloom.llm.count_min import CountMinSketch
from starloom.llm.findings import inner_join_findings, left_join_findings
from starloom.llm.parcels import PACKED_BLOCK_SCHEMA, RECORDS_PER_BATCH, Buckets
from starloom.llm.tasks import (
    Arrays,
    TextSlice,
    annotate,
    select_id_and_text,
    map_batches,
    scan_texts,
    total_text_bytes,
    iter_text_slices,
    unique_column_name,
    sanitized_text,
)
from starloom.model import Store
from starloom.sources.filesystem import materialize, scratch

# Estimate used only to size the sketch and the buckets.
_BYTES_PER_WORD = 6
# Estimated size of a document's removal spans in a broadcast table.
_BYTES_PER_DOCUMENT, _BYTES_PER_SPAN = 80, 32


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    *,
    anchor: int = 8,
    broadcast_bytes: int = 64 << 20,
    store: Store = materialize,
) -> DataFrame:
    """Return all rows with ``n_words``, ``n_removed``, ``kept_text`` and ``removed_words`` added.

    Text is split into words on ASCII whitespace. A word is removed, along with its trailing
    whitespace, if it belongs to a sequence of ``window`` words that also starts earlier in the
    input: in a document with a smaller id, or earlier in the same text. ``removed_words`` holds
    half-open ranges of word indices.

    Nothing is removed from null, empty or short texts, or from rows with a null id. Rows sharing an
    id count as one document: none precedes another, and the same word indices are removed from each.

    The sketch and the removal ranges are each broadcast if they fit in ``broadcast_bytes``, which
    avoids shuffling text; otherwise they are joined. Neither this threshold nor ``anchor`` (the
    anchor length in words) affects the result.
    """
    spec = _WindowSpec(window, min(anchor, window))
    estimated_words = total_text_bytes(docs) // _BYTES_PER_WORD
    sketch = CountMinSketch.for_keys(
        2 * estimated_words // (spec.size - spec.anchor + 2)
    )
    buckets = Buckets.for_records(estimated_words)

    def sketch_windows(slices: Iterator[TextSlice]) -> Iterator[Arrays]:
        slice_runs = (_HashedTexts(*text_slice, spec).runs for text_slice in slices)
        keys = (
            np.concatenate([runs.anchor, runs.anchor[runs.recurs]])
            for runs in slice_runs
        )
        return map(sketch.partial, arrays.rebatch(keys, RECORDS_PER_BATCH))

    def find_duplicate_windows(_: int, records: np.ndarray) -> Iterator[Arrays]:
        yield spans.pack_spans(buckets, _split_first_and_repeats(records, window)[1])

    spans_col = unique_column_name(docs)
    with scratch(docs.sparkSession) as temp_store:
        sketch_df = sketch.merge(scan_texts(docs, sketch_windows, PACKED_BLOCK_SCHEMA))
        if sketch.size_in_bytes <= broadcast_bytes:
            candidates = _candidates_by_broadcast(
                docs, spec, sketch, sketch_df, buckets
            )
        else:
            candidates = _candidates_by_join(
                docs, spec, sketch, sketch_df, buckets, temp_store
            )
        duplicates = buckets.reduce(
            candidates, find_duplicate_windows, PACKED_BLOCK_SCHEMA
        )
        removals = store(spans.collect_spans(buckets, duplicates, spans_col))
    schema = "n_words bigint, n_removed bigint, kept_text string"
    inputs = [sanitized_text(), col(spans_col)]
    joined = _with_removals(docs, removals, spans_col, broadcast_bytes)
    cleaned = annotate(joined, _cut_words, schema, inputs)
    return cleaned.withColumn("removed_words", coalesce(spans_col, array())).drop(
        spans_col
    )


@dataclass(frozen=True)
class _WindowSpec:
    size: int
    anchor: int


class _HashedTexts:
    """Word hashes for a slice of documents, with windows grouped into runs by anchor."""

    def __init__(self, doc_ids: np.ndarray, texts: pa.Array, spec: _WindowSpec) -> None:
        self.doc_ids, self._size = doc_ids, spec.size
        words = arrays.split_words(texts)
        self._offsets = words.offsets
        self._hashes = arrays.fingerprints(words.vocabulary).take(words.codes, axis=1)
        self.runs = find_anchor_runs(
            self._hashes[0], words.offsets, spec.size, spec.anchor
        )

    def records(self, is_candidate: np.ndarray) -> np.ndarray:
        """Return (fingerprint high, fingerprint low, doc id, start, 0) per candidate window."""
        runs = self.runs.take(is_candidate)
        starts = arrays.concat_ranges(runs.first, runs.count)
        text_idx = np.repeat(runs.text, runs.count)
        halves = [
            arrays.window_hashes(half, self._size)[starts] for half in self._hashes
        ]
        locations = [
            self.doc_ids[text_idx],
            starts - self._offsets[text_idx],
            np.zeros_like(starts),
        ]
        return np.vstack([np.array(halves).view(np.int64), locations])


def _candidates_by_broadcast(
    docs: DataFrame,
    spec: _WindowSpec,
    sketch: CountMinSketch,
    sketch_df: DataFrame,
    buckets: Buckets,
) -> DataFrame:
    counters_bc = docs.sparkSession.sparkContext.broadcast(sketch.collect(sketch_df))

    def find_candidate_windows(text_slice: TextSlice) -> np.ndarray:
        hashed = _HashedTexts(*text_slice, spec)
        return hashed.records(sketch.may_repeat(counters_bc.value, hashed.runs.anchor))

    def scan_candidates(slices: Iterator[TextSlice]) -> Iterator[Arrays]:
        return _emit_candidates(map(find_candidate_windows, slices), spec, buckets)

    return scan_texts(docs, scan_candidates, PACKED_BLOCK_SCHEMA)


def _candidates_by_join(
    docs: DataFrame,
    spec: _WindowSpec,
    sketch: CountMinSketch,
    sketch_df: DataFrame,
    buckets: Buckets,
    store: Store,
) -> DataFrame:
    def emit_anchor_probes(slices: Iterator[TextSlice]) -> Iterator[Arrays]:
        hashed_slices = (_HashedTexts(*text_slice, spec) for text_slice in slices)
        anchors = (
            np.stack([hashed.doc_ids[hashed.runs.text], hashed.runs.anchor])
            for hashed in hashed_slices
        )
        return (
            sketch.probes(*batch)
            for batch in arrays.rebatch(anchors, RECORDS_PER_BATCH)
        )

    def find_candidate_windows(batch: pa.RecordBatch) -> np.ndarray:
        hashed = _HashedTexts(batch["doc_id"].to_numpy(), batch["text"], spec)
        candidate_keys = batch["keys"].flatten().to_numpy()
        return hashed.records(
            np.isin(sketch.shortened(hashed.runs.anchor), candidate_keys)
        )

    def scan_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        return _emit_candidates(
            map(find_candidate_windows, iter_text_slices(batches)), spec, buckets
        )

    repeated = sketch.where_may_repeat(
        sketch_df, scan_texts(docs, emit_anchor_probes, PACKED_BLOCK_SCHEMA)
    )
    keys_by_doc = store(
        repeated.groupBy("doc_id").agg(collect_set("key").alias("keys"))
    )
    candidate_docs = inner_join_findings(select_id_and_text(docs), keys_by_doc)
    return map_batches(candidate_docs, scan_candidates, PACKED_BLOCK_SCHEMA)


def _emit_candidates(
    candidates: Iterable[np.ndarray], spec: _WindowSpec, buckets: Buckets
) -> Iterator[Arrays]:
    """Deduplicate candidate windows map-side to avoid skew, then pack them into buckets.

    Only the first occurrence in each batch is bucketed by fingerprint. The rest are known
    duplicates and are emitted as spans, with the span end replacing the record's trailing zero.
    """
    for records in arrays.rebatch(candidates, RECORDS_PER_BATCH):
        first, duplicates = _split_first_and_repeats(records, spec.size)
        duplicates = spans.merge(duplicates)
        span_records = np.vstack([np.zeros_like(duplicates[:2]), duplicates])
        yield buckets.pack(
            buckets.of(np.append(first[0], duplicates[0])),
            np.hstack([first, span_records]),
        )


def _split_first_and_repeats(
    records: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the record of each fingerprint's first occurrence, and the spans of all duplicates."""
    is_duplicate = records[4] > 0
    order = np.flatnonzero(~is_duplicate)
    order = order[arrays.argsort_by_hash(records[0, order], records[1, order])]
    high, low, doc_ids, starts = records[:4].take(order, axis=1)
    offsets = arrays.run_offsets(high, low)

    def min_per_group(values: np.ndarray) -> np.ndarray:
        return np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))

    starts[doc_ids > min_per_group(doc_ids)] = np.iinfo(np.int64).max
    is_duplicate[order[starts > min_per_group(starts)]] = True
    duplicates = records[2:].compress(is_duplicate, axis=1)
    np.maximum(duplicates[2], duplicates[1] + window, out=duplicates[2])
    return records.compress(~is_duplicate, axis=1), duplicates


def _with_removals(
    docs: DataFrame, removals: DataFrame, spans_col: str, broadcast_bytes: int
) -> DataFrame:
    estimated_bytes = removals.agg(
        sum_counts(_BYTES_PER_DOCUMENT + _BYTES_PER_SPAN * F.size(spans_col))
    ).first()[0]
    if estimated_bytes > broadcast_bytes:
        return left_join_findings(docs, removals)
    joined = docs.join(broadcast(removals), "doc_id", "left")
    return joined.select(*map(quoted, docs.columns), spans_col)


def _cut_words(texts: pa.Array, removed: pa.Array) -> Arrays:
    data, text_offsets = arrays.byte_view(texts)
    word_starts, _ = arrays.word_bounds(data, text_offsets)
    word_offsets = np.searchsorted(word_starts, text_offsets)
    text_idx, starts, ends = spans.flatten_spans(removed, word_offsets)
    byte_bounds = np.minimum(
        np.append(word_starts, len(data))[[starts, ends]], text_offsets[text_idx + 1]
    )
    removed_counts = np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64)
    return (
        np.diff(word_offsets),
        removed_counts,
        spans.remove_spans(texts, text_idx, *byte_bounds),
    )
