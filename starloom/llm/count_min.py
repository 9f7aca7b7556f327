"""A count-min sketch for detecting possible duplicate keys, stored as a DataFrame of any size.

Based on Cormode and Muthukrishnan (2005), with counters grouped into lines of 64 per row. All of a
key's counters share one line, so a lookup needs one array access or one block. Counters saturate at
two, and the merged sketch keeps one bit for each. It may overestimate but never underestimates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.parcels import PACKED_BLOCK_SCHEMA, Buckets
from starloom.llm.tasks import Arrays, map_batches

_ROW_COLUMNS = ("row0", "row1", "row2")
_LINE_BITS = 6
_CELLS_PER_LINE = len(_ROW_COLUMNS) << _LINE_BITS
_LINE_SHIFT = len(_ROW_COLUMNS) * _LINE_BITS
# At this load factor, the false positive rate for unique keys is about 1 in 70.
_KEYS_PER_LINE = 16
_LINES_PER_BLOCK = 1 << 14
# Record types shuffled to a block: its counters, keys to look up, and known duplicate keys.
_COUNTERS, _ASKED, _REPEATED = range(3)


@dataclass(frozen=True)
class CountMinSketch:
    """The layout of a sketch. Keys must be well-mixed 64-bit hashes."""

    lines: int

    @classmethod
    def for_keys(cls, num_keys: int) -> CountMinSketch:
        return cls(num_keys // _KEYS_PER_LINE + 1)

    @property
    def size_in_bytes(self) -> int:
        return self.lines * _CELLS_PER_LINE // 8

    def partial(self, keys: np.ndarray) -> Arrays:
        """Build a partial sketch of ``keys``, with its nonzero counters packed for the shuffle."""
        keys, key_counts = np.unique(keys, return_counts=True)
        line, columns = self._places(np.concatenate([keys, keys[key_counts > 1]]))
        cells = (
            line * _CELLS_PER_LINE
            + (np.arange(len(_ROW_COLUMNS))[:, None] << _LINE_BITS)
            + columns
        )
        cells, counts = np.unique(cells, return_counts=True)
        block, cells = np.divmod(cells, _LINES_PER_BLOCK * _CELLS_PER_LINE)
        return self._blocks().pack(block, (cells << 1 | (counts > 1))[None])

    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial sketches into a bitmap of saturated counters per ``line``."""

        def add_counters(block: int, records: np.ndarray) -> Iterator[Arrays]:
            counters = np.sort(records[0])
            cells = counters >> 1
            saturated = np.zeros(_LINES_PER_BLOCK * _CELLS_PER_LINE, bool)
            saturated[cells[counters & 1 == 1]] = True
            saturated[cells[1:][cells[1:] == cells[:-1]]] = True
            bits = (
                np.packbits(saturated, bitorder="little")
                .view("<i8")
                .reshape(-1, len(_ROW_COLUMNS))
            )
            active_lines = np.flatnonzero(bits.all(axis=1))
            yield block * _LINES_PER_BLOCK + active_lines, *bits[active_lines].T

        schema = ", ".join(f"{name} bigint" for name in ("line", *_ROW_COLUMNS))
        return self._blocks().reduce(partials, add_counters, schema)

    def collect(self, merged: DataFrame) -> np.ndarray:
        """Collect the merged sketch to the driver as one array of ``size_in_bytes`` bytes."""
        table = merged.toArrow()
        bits = np.zeros((self.lines, len(_ROW_COLUMNS)), np.int64)
        for row, name in enumerate(_ROW_COLUMNS):
            bits[table["line"].to_numpy(), row] = table[name].to_numpy()
        return bits

    def may_repeat(self, bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return whether each key's minimum counter has reached two."""
        line, columns = self._places(keys)
        return (bitmap.take(line, axis=0).T >> columns & 1).all(axis=0)

    def shortened(self, keys: np.ndarray) -> np.ndarray:
        """Map each key to the smallest key that has the same counters."""
        return self._places(keys)[0] << _LINE_SHIFT | keys & (1 << _LINE_SHIFT) - 1

    def probes(self, doc_ids: np.ndarray, keys: np.ndarray) -> Arrays:
        """Pack keys already counted by the sketch into probes for ``where_may_repeat``.

        Keys duplicated within the batch need no lookup, so they are routed by doc id to avoid skew.
        """
        blocks = self._blocks()
        keys = self.shortened(keys)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_dup = counts[inverse] > 1
        block = np.where(
            is_dup, blocks.of(doc_ids), (keys >> _LINE_SHIFT) // _LINES_PER_BLOCK
        )
        return blocks.pack(
            block, np.stack([np.where(is_dup, _REPEATED, _ASKED), keys, doc_ids])
        )

    def where_may_repeat(self, merged: DataFrame, probes: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``shortened`` ``key`` of ``probes`` that pass ``may_repeat``.

        Use this when the sketch is too large to collect: it is cogrouped with the probes by block.
        """
        blocks = self._blocks()

        def pack_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
            for batch in batches:
                block, line = np.divmod(batch["line"].to_numpy(), _LINES_PER_BLOCK)
                indices = (
                    line[:, None] * len(_ROW_COLUMNS) + np.arange(len(_ROW_COLUMNS))
                ).ravel()
                bits = np.column_stack(
                    [batch[name].to_numpy() for name in _ROW_COLUMNS]
                ).ravel()
                records = np.stack([np.full_like(indices, _COUNTERS), indices, bits])
                yield blocks.pack(np.repeat(block, len(_ROW_COLUMNS)), records)

        def probe_block(_: int, records: np.ndarray) -> Iterator[Arrays]:
            counters = np.zeros((_LINES_PER_BLOCK, len(_ROW_COLUMNS)), np.int64)
            counters.put(*records[1:, records[0] == _COUNTERS])
            record_types, keys, doc_ids = records.compress(
                records[0] != _COUNTERS, axis=1
            )
            mask = (record_types == _REPEATED) | CountMinSketch(
                _LINES_PER_BLOCK
            ).may_repeat(counters, keys)
            yield doc_ids[mask], keys[mask]

        packed = map_batches(merged, pack_counters, PACKED_BLOCK_SCHEMA).union(probes)
        return blocks.reduce(packed, probe_block, "doc_id bigint, key bigint")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        line = (keys.view(np.uint64) >> np.uint64(_LINE_SHIFT)).view(
            np.int64
        ) % self.lines
        return line, keys >> (np.arange(len(_ROW_COLUMNS))[:, None] * _LINE_BITS) & 63

    def _blocks(self) -> Buckets:
        return Buckets(self.lines // _LINES_PER_BLOCK + 1)
