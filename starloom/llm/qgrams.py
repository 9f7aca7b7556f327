"""Approximate passage matching within an edit budget, using q-gram filtering and banded alignment.

A passage of m characters that occurs with k edits leaves at least m + 1 - q(k + 1) of its q-grams
intact, on at most k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991). Shared q-grams are therefore
counted in overlapping bands of diagonals (Rasmussen, Stoye and Myers, 2006), and only the bands
that reach this bound are aligned. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starloom.llm import arrays

_HITS_AT_ONCE = 1 << 21
_BANDS_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a benchmark item in a text. Lengths count characters after ``normalize``.

    Items are split into passages of ``passage_length`` with 50% overlap, so long excerpts also
    match. A passage allows ``error_rate`` edits per character, capped so that at least one q-gram
    stays intact. Items shorter than ``min_length`` never match, as they could occur by chance.
    """

    q: int = 8
    error_rate: float = 0.1
    passage_length: int = 160
    min_length: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_length <= self.passage_length:
            raise ValueError("Expected 1 <= q <= min_length <= passage_length")
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError(
                "The q-gram lemma needs an error rate from 0 to below 1 / q"
            )

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of the given length."""
        rate_budget = np.floor(self.error_rate * length + 1e-9).astype(int)
        return np.minimum(rate_budget, length // self.q - 1)

    def passage_starts(self, length: int) -> list[int]:
        if length < self.min_length:
            return []
        last_start = max(length - self.passage_length, 0)
        return [*range(0, last_start, (self.passage_length + 1) // 2), last_start]


def normalize(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded code points and per-text offsets.

    Only alphanumeric words are retained, each followed by a single space.
    """
    code_points, offsets = arrays.code_points([f"{text.casefold()} " for text in texts])
    is_alnum = arrays.character_table("isalnum").take(code_points)
    keep_mask = is_alnum.copy()
    keep_mask[1:] |= is_alnum[:-1]
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return (
        np.where(is_alnum, code_points, np.uint32(0x20))[keep_mask],
        offsets - dropped_before,
    )


class PassageIndex:
    """Inverted index from q-gram hashes to the passages of benchmark items."""

    def __init__(self, items: list[str], rule: MatchRule) -> None:
        self._rule = rule
        self._points, offsets = normalize(items)
        sizes = np.diff(offsets) - 1
        passages = [
            (item, pos)
            for item, size in enumerate(sizes)
            for pos in rule.passage_starts(size)
        ]
        self._items, relative_starts = np.array(passages, np.int64).reshape(-1, 2).T
        self._starts = offsets[self._items] + relative_starts
        self._lengths = np.minimum(sizes[self._items], rule.passage_length)
        self._budgets = rule.budget(self._lengths)
        self._bounds = self._lengths + 1 - rule.q * (self._budgets + 1)
        # A band spans two strips of this width, so any budget + 1 adjacent diagonals fit in one band.
        self._strip = max(int(rule.budget(rule.passage_length)), 1)

        counts = self._lengths - rule.q + 1
        positions = arrays.concat_ranges(self._starts, counts)
        self._bits = min(max(32 * len(positions), 2).bit_length(), 23)
        slots = self._slots(self._points)[positions]
        order = np.argsort(slots)
        self._entry_passages = arrays.segment_ids(arrays.lengths_to_offsets(counts))[
            order
        ].astype(np.int32)
        self._entry_places = (
            positions[order] - self._starts[self._entry_passages]
        ).astype(np.int32)
        sizes = np.bincount(slots, minlength=1 << self._bits)
        self._is_used = sizes > 0
        self._entry_offsets = arrays.lengths_to_offsets(sizes).astype(np.int32)

    def matches(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield text indices, item indices and edit distances of verified bands. Pairs may repeat."""
        code_points, offsets = normalize(texts)
        for passages, diagonals in self._promising_bands(code_points):
            ends = diagonals + self._lengths[passages] + 2 * self._strip
            first_text = np.searchsorted(offsets[1:], diagonals, "right")
            text_counts = np.searchsorted(offsets[:-1], ends) - first_text
            bands = np.repeat([passages, diagonals], text_counts, axis=1)
            bands = np.vstack([bands, arrays.concat_ranges(first_text, text_counts)])
            for start in range(0, bands.shape[1], _BANDS_PER_BATCH):
                passage, diagonal, text = bands[:, start : start + _BANDS_PER_BATCH]
                edits = self._align(
                    passage, diagonal, code_points, offsets[text], offsets[text + 1]
                )
                is_match = edits <= self._budgets[passage]
                yield text[is_match], self._items[passage[is_match]], edits[is_match]

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        hashes = arrays.window_hashes(code_points, self._rule.q)
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _promising_bands(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and first diagonal of each band whose q-gram count meets the bound."""
        slots = self._slots(code_points)
        positions = np.flatnonzero(self._is_used.take(slots))
        slots = slots[positions]
        entry_starts = self._entry_offsets.take(slots)
        hits = self._entry_offsets.take(slots + 1) - entry_starts
        band_length = self._rule.passage_length + 2 * self._strip
        n_strips = (len(code_points) + 2 * band_length) // self._strip + 1
        for batch in arrays.iter_slices(arrays.lengths_to_offsets(hits), _HITS_AT_ONCE):
            # Overlap batches by one band length so that all of a band's hits appear in one batch.
            batch = slice(batch.start, batch.stop + band_length)
            entries = arrays.concat_ranges(entry_starts[batch], hits[batch])
            diagonals = (
                np.repeat(positions[batch] + band_length, hits[batch])
                - self._entry_places[entries]
            )
            bins = (
                self._entry_passages[entries] * np.int64(n_strips)
                + diagonals // self._strip
            )
            bins, counts = np.unique(bins, return_counts=True)
            counts[:-1] += counts[1:] * (np.diff(bins) == 1)
            passages, strip = np.divmod(
                bins[counts >= self._bounds[bins // n_strips]], n_strips
            )
            yield passages, strip * self._strip - band_length

    def _align(
        self,
        passages: np.ndarray,
        diagonals: np.ndarray,
        code_points: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
    ) -> np.ndarray:
        """Return each passage's minimum edit distance to a substring of its text, within its band."""
        width = 2 * self._strip
        lengths = self._lengths[passages]
        positions = np.arange(lengths.max() + width)[:, None] + diagonals
        in_bounds = (positions >= text_starts) & (positions < text_ends)
        region = code_points.take(positions, mode="clip") * in_bounds
        gap_costs = np.arange(width, dtype=np.int32)[:, None]
        costs = np.zeros((width, len(passages)), np.int32)
        edits = np.full(len(passages), np.iinfo(np.int32).max, np.int32)
        active_bands = np.arange(len(passages))
        for row in range(lengths.max()):
            passage = passages[active_bands]
            expected = self._points[self._starts[passage] + row]
            row_costs = costs + (
                region[row : row + width].take(active_bands, axis=1) != expected
            )
            np.minimum(row_costs[:-1], costs[1:] + 1, out=row_costs[:-1])
            costs = np.minimum.accumulate(row_costs - gap_costs) + gap_costs
            min_costs = costs.min(axis=0)
            is_complete = lengths[active_bands] == row + 1
            edits[active_bands[is_complete]] = min_costs[is_complete]
            is_active = ~is_complete & (min_costs <= self._budgets[passage])
            active_bands = active_bands[is_active]
            costs = costs.compress(is_active, axis=1)
            if not len(active_bands):
                break
        return edits
