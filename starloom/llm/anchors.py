"""Anchors (minimizers): keys shared by many adjacent windows and by all identical windows.

A window's anchor is its n-gram with the minimum hash, as in Schleimer, Wilkerson and Aiken,
"Winnowing" (2003). An anchor's frequency is therefore an upper bound on the window's frequency.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starloom.llm import arrays


class AnchorRuns(NamedTuple):
    """Runs of ``count`` consecutive windows in a ``text`` that share an ``anchor``.

    ``first`` is an offset into the concatenated texts. A run can contain duplicate windows only if
    its anchor repeats within the run, as flagged by ``recurs``.
    """

    anchor: np.ndarray
    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    recurs: np.ndarray

    def take(self, indexer: np.ndarray) -> AnchorRuns:
        return AnchorRuns(*(field[indexer] for field in self))

    def cut(self, max_count: np.ndarray | int) -> AnchorRuns:
        """Split the runs so that each has at most ``max_count`` windows."""
        max_count = np.broadcast_to(max_count, self.count.shape)
        offsets = arrays.lengths_to_offsets(-(-self.count // max_count))
        run_ids = arrays.segment_ids(offsets)
        runs = self.take(run_ids)
        chunk_starts = (np.arange(len(run_ids)) - offsets[run_ids]) * max_count[run_ids]
        counts = np.minimum(runs.count - chunk_starts, max_count[run_ids])
        return runs._replace(first=runs.first + chunk_starts, count=counts)


def find_anchor_runs(
    values: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> AnchorRuns:
    """Group each text's sliding windows into runs that share an anchor of ``anchor_size`` values."""
    hashes = arrays.window_hashes(values, anchor_size)
    num_candidates = window_size - anchor_size + 1
    min_hashes, span = hashes, 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step

    same_anchor = min_hashes[1:] == min_hashes[:-1]
    ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([np.flatnonzero(~same_anchor) + 1, offsets[:-1], ends])
    )
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    text_ids = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_valid = (counts > 0) & (starts < ends[text_ids])
    text_ids = text_ids[is_valid]
    starts = starts[is_valid]
    counts = counts[is_valid]

    repeats = (
        np.flatnonzero(same_anchor & (hashes[num_candidates:] == min_hashes[1:])) + 1
    )
    recurs = np.searchsorted(repeats, starts + counts) > np.searchsorted(
        repeats, starts, "right"
    )
    return AnchorRuns(
        arrays.mix64(min_hashes[starts]).view(np.int64),
        text_ids,
        starts,
        counts,
        recurs,
    )
