"""Aggregate spans marked for removal into one row per document, and remove them from the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm import arrays
from starloom.llm.parcels import Buckets
from starloom.llm.tasks import Arrays

SPANS_TYPE = "array<struct<start: int, end: int>>"


def pack_spans(buckets: Buckets, spans: np.ndarray) -> Arrays:
    """Merge (doc id, start, exclusive end) records and pack them into blocks for ``collect_spans``."""
    spans = merge(spans)
    return buckets.pack(buckets.of(spans[0]), spans)


def collect_spans(
    buckets: Buckets, packed_blocks: DataFrame, output_col: str
) -> DataFrame:
    """Return one row per ``doc_id`` with its merged, sorted spans in ``output_col``."""

    def merge_spans(_: int, spans: np.ndarray) -> Iterator[Arrays]:
        doc_ids, *bounds = merge(spans)
        offsets = arrays.run_offsets(doc_ids)
        merged_spans = pa.StructArray.from_arrays(
            np.array(bounds, np.int32), ["start", "end"]
        )
        yield doc_ids[offsets[:-1]], arrays.list_array(merged_spans, offsets)

    return buckets.reduce(
        packed_blocks, merge_spans, f"doc_id bigint, {output_col} {SPANS_TYPE}"
    )


def flatten_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index and its start and end offsets in the concatenated texts."""
    text_ids = arrays.segment_ids(
        arrays.lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        offsets[text_ids] + field.to_numpy() for field in spans.flatten().flatten()
    )
    return (
        text_ids,
        np.minimum(starts, offsets[text_ids + 1]),
        np.minimum(ends, offsets[text_ids + 1]),
    )


def remove_spans(
    texts: pa.Array, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts as bytes with the given sorted, disjoint byte ranges removed."""
    data, offsets = arrays.byte_view(texts)
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_removed = np.bincount(text_ids, ends - starts, len(texts)).astype(np.int64)
    return arrays.binary_array(
        data[keep_mask], offsets - arrays.lengths_to_offsets(n_removed)
    )


def merge(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    doc_ids, doc_indices = np.unique(spans[0], return_inverse=True)
    starts, ends = np.sort(doc_indices << 32 | spans[1:])
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return np.stack([doc_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])
