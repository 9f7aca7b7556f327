"""Remove every long substring that occurs more than once in a corpus, using suffix arrays.

Identical substrings must end up in the same suffix array, so texts are split into overlapping
pieces whose substrings share an anchor, and the pieces are sharded by anchor. A piece with a unique
anchor cannot contain a duplicate and is filtered out before sharding. Identical pieces are added to
a shard once, with a weight. Each shard's suffix array is built by external induced sorting, and
adjacent suffixes with a long enough common prefix identify the duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from starloom.llm import arrays, spans
from starloom.llm.anchors import AnchorRuns, find_anchor_runs
from starloom.llm.crowding import HotKeys, find_hot_keys
from starloom.llm.findings import inner_join_findings, left_join_findings
from starloom.llm.induced_sorting import sort_suffixes
from starloom.llm.parcels import PACKED_BLOCK_SCHEMA, RECORDS_PER_BATCH, Buckets
from starloom.llm.spill import SpillableLists, MemoryBudget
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

_STRINGS_PER_PIECE = 256
_HASH_BATCH_SIZE = 1 << 17
_EXTRACT_BATCH_SIZE = 4 << 20
_PIECE_SCHEMA = (
    "anchor bigint, piece binary, weight int, doc_id bigint, start int, end int"
)


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 200,
    *,
    anchor: int = 64,
    shard_bytes: int = 8 << 20,
    crowded_pieces: int = 100_000,
    space: MemoryBudget = MemoryBudget(),
    store: Store = materialize,
) -> DataFrame:
    """Return all rows with ``kept_bytes`` and ``removed_bytes`` (half-open ranges) added.

    A byte of the UTF-8 text is removed if it belongs to a substring of ``length`` bytes that also
    starts anywhere else in the input, including overlapping matches in the same text. All
    occurrences are removed, and substrings never span documents. A removal can split a multi-byte
    character, so ``kept_bytes`` is binary.

    Nothing is removed from null, empty or short texts, or from rows with a null id. A duplicate row
    counts as another occurrence, and rows sharing an id have the same ranges removed.

    The remaining arguments never affect the result. A shard ends at the first new anchor after
    ``shard_bytes``, and may far exceed the ``space`` memory budget. An anchor with about
    ``crowded_pieces`` distinct pieces is split as a hot key: each substring becomes its own anchor.
    """
    splitter = _PieceSplitter(length, min(anchor, length))
    buckets = Buckets.for_records(
        2 * total_text_bytes(docs) // (length - splitter.anchor + 2)
    )

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        repeats = _find_repeated_spans(batches, length, shard_bytes, space)
        for span_batch in arrays.rebatch(repeats, RECORDS_PER_BATCH):
            yield spans.pack_spans(buckets, span_batch)

    spans_col = unique_column_name(docs)
    with scratch(docs.sparkSession) as temp_store:
        hot_keys = find_hot_keys(docs, splitter.variants, crowded_pieces)
        candidates = temp_store(
            _pieces_with_shared_anchors(docs, splitter, hot_keys, buckets)
        )
        pieces = map_batches(
            inner_join_findings(select_id_and_text(docs), candidates),
            _cut,
            _PIECE_SCHEMA,
        )
        shards = pieces.repartition("anchor").sortWithinPartitions("anchor")
        repeats = map_batches(shards, sort_shards, PACKED_BLOCK_SCHEMA)
        removals = store(spans.collect_spans(buckets, repeats, spans_col))
    inputs = [sanitized_text(), col(spans_col)]
    cleaned = annotate(
        left_join_findings(docs, removals), _remove_bytes, "kept_bytes binary", inputs
    )
    return cleaned.withColumn("removed_bytes", coalesce(spans_col, array())).drop(
        spans_col
    )


@dataclass(frozen=True)
class _PieceSplitter:
    length: int
    anchor: int

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        return find_anchor_runs(data, offsets, self.length, self.anchor).cut(
            _STRINGS_PER_PIECE
        )

    def variants(self, _: np.ndarray, texts: pa.Array) -> Arrays:
        data, offsets = arrays.byte_view(texts)
        runs = self.runs(data, offsets)
        pieces = arrays.extract_substrings(
            data, runs.first, runs.count + self.length - 1
        )
        return runs.anchor, arrays.fingerprints(pieces)[0].view(np.int64)

    def records(
        self, doc_ids: np.ndarray, texts: pa.Array, hot_keys: HotKeys
    ) -> np.ndarray:
        """Return each piece's anchor, doc id, start, size and whether its anchor is known to repeat."""
        data, offsets = arrays.byte_view(texts)
        runs = self.runs(data, offsets)
        if (ranks := hot_keys.ranks(runs.anchor)).any():
            runs = runs.cut(np.where(ranks > 0, 1, _STRINGS_PER_PIECE))
            is_hot = hot_keys.ranks(runs.anchor) > 0
            substring_hashes = arrays.window_hashes(data, self.length).view(np.int64)
            runs.anchor[is_hot], runs.recurs[is_hot] = (
                substring_hashes[runs.first[is_hot]],
                False,
            )
        starts = runs.first - offsets[runs.text]
        sizes = runs.count + self.length - 1
        return np.stack([runs.anchor, doc_ids[runs.text], starts, sizes, runs.recurs])


def _pieces_with_shared_anchors(
    docs: DataFrame, splitter: _PieceSplitter, hot_keys: HotKeys, buckets: Buckets
) -> DataFrame:
    """Return the ``pieces`` with a shared anchor per ``doc_id``, as locations without the bytes."""
    hot_keys_bc = docs.sparkSession.sparkContext.broadcast(hot_keys)

    def emit_anchors(slices: Iterator[TextSlice]) -> Iterator[Arrays]:
        piece_records = (
            splitter.records(*text_slice, hot_keys_bc.value) for text_slice in slices
        )
        for records in arrays.rebatch(piece_records, RECORDS_PER_BATCH):
            # To avoid skew, bucket each anchor's first piece in the batch by anchor, the rest by doc id.
            is_first = _flag_shared_anchors(records)
            yield buckets.pack(
                buckets.of(np.where(is_first, records[0], records[1])), records
            )

    def filter_shared_anchors(_: int, records: np.ndarray) -> Iterator[Arrays]:
        _flag_shared_anchors(records)
        shared = records[:4].compress(records[4], axis=1)
        yield buckets.pack(buckets.of(shared[1]), shared)

    def group_by_doc(_: int, records: np.ndarray) -> Iterator[Arrays]:
        anchors, doc_ids, starts, sizes = records.take(
            arrays.stable_argsort(records[1]), axis=1
        )
        pieces = pa.StructArray.from_arrays(
            [anchors, starts, sizes], ["anchor", "start", "size"]
        )
        offsets = arrays.run_offsets(doc_ids)
        yield doc_ids[offsets[:-1]], arrays.list_array(pieces, offsets)

    anchors = scan_texts(docs, emit_anchors, PACKED_BLOCK_SCHEMA, _HASH_BATCH_SIZE)
    schema = "doc_id bigint, pieces array<struct<anchor: bigint, start: bigint, size: bigint>>"
    return buckets.reduce(
        buckets.reduce(anchors, filter_shared_anchors, PACKED_BLOCK_SCHEMA),
        group_by_doc,
        schema,
    )


def _flag_shared_anchors(records: np.ndarray) -> np.ndarray:
    """Flag records that share an anchor, in place. Return a mask of each anchor's first record."""
    order = arrays.argsort_by_hash(records[0])
    offsets = arrays.run_offsets(records[0, order])
    records[4, order] |= np.repeat(np.diff(offsets) > 1, np.diff(offsets))
    is_first = np.zeros(len(order), bool)
    is_first[order[offsets[:-1]]] = True
    return is_first


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    """Extract the candidate pieces from their texts, deduplicating within each chunk.

    The first copy holds the bytes and the total weight. The others need no suffix sorting, so they
    are emitted with null bytes and partitioned by doc id.
    """
    for batch in iter_text_slices(batches, _EXTRACT_BATCH_SIZE):
        data, offsets = arrays.byte_view(batch["text"])
        text_idx = arrays.segment_ids(
            arrays.lengths_to_offsets(batch["pieces"].value_lengths().to_numpy())
        )
        candidates = np.stack([text_idx, *batch["pieces"].flatten().flatten()])
        in_bounds = candidates[2] + candidates[3] <= np.diff(offsets)[text_idx]
        for chunk in arrays.iter_slices(
            arrays.lengths_to_offsets(candidates[3]), 4 * _EXTRACT_BATCH_SIZE
        ):
            text_idx, anchors, starts, sizes = candidates[:, chunk].compress(
                in_bounds[chunk], axis=1
            )
            doc_ids = batch["doc_id"].to_numpy()[text_idx]
            pieces = arrays.extract_substrings(
                data, offsets[text_idx] + starts, sizes
            ).dictionary_encode()
            codes = pieces.indices.to_numpy()
            is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
            payloads = pieces.dictionary.take(pa.array(codes, mask=~is_first))
            anchors = np.where(is_first, anchors, doc_ids)
            yield anchors, payloads, np.bincount(codes)[
                codes
            ], doc_ids, starts, starts + sizes


def _find_repeated_spans(
    batches: Iterable[pa.RecordBatch],
    length: int,
    shard_bytes: int,
    space: MemoryBudget,
) -> Iterator[np.ndarray]:
    """Yield the repeated spans in batches of pieces, which must be sorted by anchor."""
    shard, last_anchor = _Shard(length, space), None
    for batch in batches:
        yield _places(batch.filter(batch["piece"].is_null()))
        batch = batch.drop_null()
        for row_slice in arrays.iter_slices(
            arrays.byte_view(batch["piece"])[1], shard_bytes // 8 + 1
        ):
            chunk = batch[row_slice]
            if shard.size >= shard_bytes:
                split_idx = np.searchsorted(
                    chunk["anchor"].to_numpy(), last_anchor, "right"
                )
                if split_idx < len(chunk):
                    shard.add(chunk[:split_idx])
                    yield from shard.repeats()
                    shard = _Shard(length, space)
                    chunk = chunk[split_idx:]
            shard.add(chunk)
            last_anchor = chunk["anchor"][-1].as_py()
    yield from shard.repeats()


def _places(pieces: pa.RecordBatch) -> np.ndarray:
    return np.stack([pieces[name].to_numpy() for name in ("doc_id", "start", "end")])


class _Shard:
    """The concatenated bytes of distinct pieces, and their locations in the source documents."""

    def __init__(self, length: int, space: MemoryBudget) -> None:
        self.size = 0
        self._length = length
        self._space = space
        self._bytes = SpillableLists(space)
        self._places = SpillableLists(space)

    def add(self, batch: pa.RecordBatch) -> None:
        if not len(batch):
            return
        pieces = batch["piece"].dictionary_encode()
        codes = pieces.indices.to_numpy()
        data, offsets = arrays.byte_view(pieces.dictionary)
        # Occurrence count of the substring at each byte, capped at 2; 0 if it overruns its piece.
        weights = np.zeros((len(offsets) - 1, 2), np.uint8)
        weights[:, 0] = np.minimum(np.bincount(codes, batch["weight"].to_numpy()), 2)
        sizes = np.full(weights.shape, self._length - 1)
        sizes[:, 0] = np.diff(offsets) - sizes[:, 1]
        self._bytes.put(np.stack([data, np.repeat(weights, sizes.ravel())]))
        self._places.put(np.vstack([_places(batch), self.size + offsets[codes]]))
        self.size += len(data)

    def repeats(self) -> Iterator[np.ndarray]:
        """Yield the doc id, start and end of each run of repeated substrings."""
        is_repeated = self._repeated_strings()
        for doc_ids, starts, ends, piece_starts in self._places.drain():
            piece_ends = piece_starts + ends - starts
            flags = is_repeated[piece_starts.min() : piece_ends.max()]
            # A run can only cross a piece boundary when the substring length is 1.
            edges = (
                np.flatnonzero(np.diff(flags, prepend=False, append=False))
                + piece_starts.min()
            )
            first_run = np.searchsorted(edges[1::2], piece_starts, "right")
            counts = np.searchsorted(edges[::2], piece_ends) - first_run
            row = arrays.segment_ids(arrays.lengths_to_offsets(counts))
            run = arrays.concat_ranges(first_run, counts)
            bounds = np.clip(
                edges.reshape(-1, 2)[run].T, piece_starts[row], piece_ends[row]
            )
            run_starts, run_ends = bounds - piece_starts[row] + starts[row]
            yield np.stack([doc_ids[row], run_starts, run_ends + self._length - 1])

    def _repeated_strings(self) -> np.ndarray:
        """Return a mask of the byte positions where a repeated substring starts."""
        data, weights = (self._space.zeros(self.size, np.uint8) for _ in range(2))
        offset = 0
        for chunk in self._bytes.drain():
            dest = slice(offset, offset := offset + chunk.shape[1])
            data[dest], weights[dest] = chunk

        is_repeated = self._space.zeros(self.size, bool)
        group_offset, last_group, last_start = 0, -1, 0
        for starts, lcp in sort_suffixes(data, self._length, self._space):
            groups = group_offset + np.cumsum(lcp < self._length)
            suffix_weights = weights.take(starts)
            is_repeated[starts[suffix_weights > 1]] = True
            valid_idx = np.flatnonzero(suffix_weights)
            group_offset = groups[-1]
            groups = np.append(last_group, groups[valid_idx])
            starts = np.append(last_start, starts[valid_idx])
            match_idx = np.flatnonzero(groups[1:] == groups[:-1])
            is_repeated[starts[match_idx]] = is_repeated[starts[match_idx + 1]] = True
            last_group, last_start = groups[-1], starts[-1]
        return is_repeated


def _remove_bytes(texts: pa.Array, removed: pa.Array) -> Arrays:
    return [
        spans.remove_spans(
            texts, *spans.flatten_spans(removed, arrays.byte_view(texts)[1])
        )
    ]
