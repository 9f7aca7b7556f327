"""External-memory suffix array and longest common prefix (LCP) construction by induced sorting.

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov, "Inducing Suffix and LCP
Arrays in External Memory" (2013). A suffix is leftmost S-type (LMS) if it is smaller than both of
its neighbours. Given the sorted LMS suffixes, an ascending and a descending pass induce the order
of all others: each suffix popped from a priority queue pushes the suffix starting one symbol
earlier, along with its LCP value. The LMS suffixes are sorted by replacing each LMS substring with
its rank and recursing on the reduced text.

Queues and lists spill to disk and are read sequentially. Texts and rank tables that exceed the
memory budget are memory-mapped. Tuples are processed one block at a time to bound memory usage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from starloom.llm import arrays
from starloom.llm.spill import SpillableLists, SpillingQueue, MemoryBudget

# Suffix blocks have two rows: start positions and the LCP with the preceding suffix. Queued blocks
# also have a leading key row: twice the first symbol, plus one for a seed.
_KEY, _START, _COMMON = range(3)
_MAX_STEP_WIDTH = 16
_MIN_COMPARISONS = 1_024


def sort_suffixes(
    data: np.ndarray, limit: int, budget: MemoryBudget
) -> Iterator[np.ndarray]:
    """Return all suffixes of the byte array in descending order, as two-row blocks.

    The first row holds start positions. The second holds each suffix's LCP with the preceding
    suffix, capped at ``limit`` bytes.
    """
    return (
        _RecursionLevel(data, np.arange(257), limit, budget).sorted_suffixes()
        if len(data)
        else iter(())
    )


@dataclass(frozen=True, eq=False)
class _RecursionLevel:
    """The text at one recursion level.

    ``bounds`` partitions its alphabet into ranges with either a single symbol or few occurrences.
    """

    text: np.ndarray
    bounds: np.ndarray
    limit: int
    space: MemoryBudget

    @property
    def index_type(self) -> type:
        return np.int32 if len(self.text) < 1 << 29 else np.int64

    def sorted_suffixes(self) -> Iterator[np.ndarray]:
        return self._induce(self._sorted_valleys(), self.limit)

    def common_prefixes(
        self, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair by direct comparison, capped at ``max_lcp``."""
        max_lcp = np.minimum(max_lcp, len(self.text) - np.maximum(left, right))
        lcp = np.zeros(len(left), self.index_type)
        active = np.flatnonzero(max_lcp > 0)
        depth = 0
        width = 1
        while len(active):
            offsets = np.arange(depth, depth + width)[:, None]
            left_symbols = self.text.take(left[active] + offsets, mode="clip")
            right_symbols = self.text.take(right[active] + offsets, mode="clip")
            matched = np.logical_and.accumulate(left_symbols == right_symbols).sum(
                axis=0, dtype=self.index_type
            )
            lcp[active] = depth + matched
            depth += width
            active = active[(matched == width) & (max_lcp[active] > depth)]
            # Widen the comparison window as matches get longer and fewer pairs remain.
            min_width = _MIN_COMPARISONS // (len(active) + 1)
            width = max(min(depth // 2, _MAX_STEP_WIDTH), min_width, 1)
        return np.minimum(lcp, np.maximum(max_lcp, 0))

    def _blocks(self, size: int) -> Iterator[slice]:
        return (
            slice(start, start + self.space.block)
            for start in range(0, size, self.space.block)
        )

    def _valleys(self) -> np.ndarray:
        """Return the LMS positions in text order, followed by the text length as a sentinel."""
        lms_positions = self.space.zeros(len(self.text) // 2 + 1, self.index_type)
        count, last_run_start, last_is_ascent = 0, 0, True
        for block in self._blocks(len(self.text) - 1):
            symbols = self.text[block.start : block.stop + 1]
            changes = np.flatnonzero(symbols[1:] != symbols[:-1])
            run_starts = np.append(last_run_start, changes + (block.start + 1))
            is_ascent = np.append(last_is_ascent, (symbols[1:] > symbols[:-1])[changes])
            block_lms = run_starts[np.flatnonzero(is_ascent[1:] & ~is_ascent[:-1])]
            lms_positions[count : count + len(block_lms)] = block_lms
            count = count + len(block_lms)
            last_run_start = run_starts[-1]
            last_is_ascent = is_ascent[-1]
        lms_positions[count] = len(self.text)
        return lms_positions[: count + 1]

    def _sorted_valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS suffixes in ascending order with their LCP values."""
        lms_positions = self._valleys()
        if len(lms_positions) == 1:
            return
        descending = SpillableLists(self.space)
        prev_index = len(lms_positions) - 1
        for indices, reduced_lcp in self._sorted_names(lms_positions):
            # Equal ranks imply equal LMS substrings, so only compare from the first differing rank.
            starts = lms_positions[indices]
            mismatch_starts = lms_positions[indices + reduced_lcp]
            prev_mismatch_starts = lms_positions[
                np.append(prev_index, indices[:-1]) + reduced_lcp
            ]
            lcp = mismatch_starts - starts
            lcp += self.common_prefixes(
                mismatch_starts, prev_mismatch_starts, self.limit - lcp
            )
            descending.put(np.stack([starts, np.minimum(lcp, self.limit)]))
            prev_index = indices[-1]
        yield from _reverse_suffix_order(descending)

    def _sorted_names(self, lms_positions: np.ndarray) -> Iterator[np.ndarray]:
        """Replace each LMS substring with its rank and sort the suffixes of the reduced text."""
        num_lms = len(lms_positions) - 1
        reduced_text = self.space.zeros(num_lms, self.index_type)
        descending = SpillableLists(self.space)
        num_ranks = 0
        prev_index = num_lms - 1
        split_points = {0}
        for indices in arrays.rebatch(
            self._sorted_stretches(lms_positions), self.space.block
        ):
            neighbours = np.append(prev_index, indices)
            starts = lms_positions[neighbours]
            lengths = lms_positions[neighbours + 1] - starts + 1
            max_lcp = lengths[1:] * (lengths[1:] == lengths[:-1])
            is_new = (
                self.common_prefixes(starts[1:], starts[:-1], max_lcp) < lengths[1:]
            )
            ranks = num_ranks + np.cumsum(is_new) - 1
            reduced_text[indices] = ranks
            descending.put(np.stack([indices, np.zeros_like(indices)]))
            # A rank that fills much of a block may span many more, so give it its own range.
            for boundary_rank in {int(ranks[0]), int(ranks[-1])}:
                if np.count_nonzero(ranks == boundary_rank) * 4 >= len(ranks):
                    split_points |= {boundary_rank, boundary_rank + 1}
            num_ranks = int(ranks[-1]) + 1
            prev_index = indices[-1]
            split_points.add(num_ranks)
        if num_ranks == num_lms:
            return descending.drain()
        np.subtract(num_ranks - 1, reduced_text, out=reduced_text)
        bounds = num_ranks - np.array(sorted(split_points, reverse=True))
        # Each LMS substring covers at least two symbols, so the LCP limit can be halved.
        return _RecursionLevel(
            reduced_text, bounds, (self.limit + 1) // 2, self.space
        ).sorted_suffixes()

    def _sorted_stretches(self, lms_positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield indices into ``lms_positions`` in descending order of their LMS substrings."""
        starts = lms_positions[:-1]
        index_lookup = self.space.zeros(len(self.text) // 2 + 1, self.index_type)
        for block in self._blocks(len(starts)):
            index_lookup[starts[block] >> 1] = np.arange(*block.indices(len(starts)))
        blocks = (starts[block] for block in self._blocks(len(starts)))
        seeds = (
            positions[None, arrays.stable_argsort(self.text[positions])]
            for positions in blocks
        )
        leftmost_l_suffixes = SpillableLists(self.space)
        for tuples, is_inducer in _InductionPass(self, 0, falling=False).run(seeds):
            leftmost_l_suffixes.put(tuples[_START:].compress(~is_inducer, axis=1))
        seeds = (block[:, ::-1] for block in leftmost_l_suffixes.drain(backwards=True))
        for tuples, is_inducer in _InductionPass(self, 0, falling=True).run(seeds):
            block_lms = tuples[_START].compress(~is_inducer & (tuples[_START] > 0))
            yield index_lookup[block_lms >> 1]

    def _induce(
        self, lms_suffixes: Iterable[np.ndarray], limit: int
    ) -> Iterator[np.ndarray]:
        l_suffixes = SpillableLists(self.space)
        for tuples, _ in _InductionPass(self, limit, falling=False).run(lms_suffixes):
            l_suffixes.put(tuples[_START:].compress(tuples[_KEY] & 1 == 0, axis=1))
        for tuples, _ in _InductionPass(self, limit, falling=True).run(
            _reverse_suffix_order(l_suffixes)
        ):
            yield tuples[_START:]


def _reverse_suffix_order(suffixes: SpillableLists) -> Iterator[np.ndarray]:
    """Yield sorted suffixes in reverse, shifting LCP values to match their new predecessors."""
    carried_lcp = 0
    for block in suffixes.drain(backwards=True):
        if block.size:
            block = block[:, ::-1]
            block[1], carried_lcp = np.append(carried_lcp, block[1, :-1]), block[1, -1]
            yield block


class _InductionPass:
    """One induced-sorting pass. A descending pass is an ascending pass over the reversed alphabet.

    If ``limit`` is 0, the tuples have no LCP row.
    """

    def __init__(self, level: _RecursionLevel, limit: int, *, falling: bool) -> None:
        self._level = level
        self._limit = limit
        self._falling = falling
        self._symbols = int(level.bounds[-1])
        bounds = self._symbols - level.bounds[::-1] if falling else level.bounds
        seed_bounds = 2 * bounds[:-1][np.diff(bounds) == 1] + 1
        key_bounds = np.sort(np.append(2 * bounds, seed_bounds)).astype(
            level.index_type
        )
        self._queue = SpillingQueue(key_bounds, level.space)
        self._popped = 0
        self._last = np.array([-2, 0], level.index_type)
        self._minima = _RangeMinQuery(limit)
        # For each symbol, how many tuples had been popped when it was last pushed.
        self._pushed_at = level.space.zeros(
            self._symbols if limit else 0, level.index_type
        )

    def run(
        self, seeds: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted blocks of seed and induced tuples, with a mask of those inducing another."""
        for block in seeds:
            self._queue.push(np.vstack([self._keys(block[0]) + 1, block]))
        if not self._falling:
            last = np.array([len(self._level.text) - 1], self._level.index_type)
            self._queue.push(
                np.stack([self._keys(last), last, last * 0][: 2 + bool(self._limit)])
            )
        for tuples, min_push_key in self._queue.drain():
            inserted_indices = np.empty(0, np.intp)
            if min_push_key > tuples[_KEY, 0]:
                tuples, inserted_indices = self._induce_within(tuples, min_push_key)
            if self._limit:
                self._mend_common_prefixes(tuples, inserted_indices)
            keys = self._earlier_keys(tuples[_START])
            self._push(tuples, keys, np.flatnonzero(keys >= min_push_key))
            yield tuples, keys >= tuples[_KEY]

    def _keys(self, starts: np.ndarray) -> np.ndarray:
        symbols = self._level.text.take(starts).astype(
            self._level.index_type, copy=False
        )
        return 2 * (self._symbols - 1 - symbols if self._falling else symbols)

    def _earlier_keys(self, starts: np.ndarray) -> np.ndarray:
        """Return the key of the suffix starting one symbol before each position.

        A tuple induces that suffix unless the tuple's own key is greater.
        """
        keys = self._keys(starts - 1)
        keys[starts == 0] = -1
        return keys

    def _induce_within(
        self, tuples: np.ndarray, min_push_key: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert suffixes induced in the block's key range; return the block and their indices."""
        keys = [tuples[_KEY]]
        starts = [tuples[_START]]
        inducers = []
        num_queued = size = tuples.shape[1]
        while len(keys[-1]):
            preceding_keys = self._earlier_keys(starts[-1])
            in_range = np.flatnonzero(
                (preceding_keys >= keys[-1]) & (preceding_keys < min_push_key)
            )
            inducers.append(size - len(preceding_keys) + in_range)
            keys.append(preceding_keys[in_range])
            starts.append(starts[-1][in_range] - 1)
            size += len(in_range)
        if size == num_queued:
            return tuples, inducers[0]
        expanded = np.zeros((len(tuples), size), tuples.dtype)
        expanded[_KEY], expanded[_START] = np.concatenate(keys), np.concatenate(starts)
        expanded[_COMMON:, :num_queued] = tuples[_COMMON:]
        induced_order = num_queued + _order_by_chains(
            expanded[_KEY], np.concatenate(inducers)
        )
        insert_positions = np.searchsorted(
            tuples[_KEY], expanded[_KEY, induced_order], "right"
        )
        order = np.insert(np.arange(num_queued), insert_positions, induced_order)
        return expanded.take(order, axis=1), insert_positions + np.arange(
            len(induced_order)
        )

    def _mend_common_prefixes(
        self, tuples: np.ndarray, inserted_indices: np.ndarray
    ) -> None:
        """Recompute LCP values at the start of each run of seeds and for inserted tuples.

        Queued LCP values are only valid between tuples with equal keys.
        """
        keys, starts = np.hstack([self._last[:, None], tuples[:_COMMON]])
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        tuples[_COMMON, changes] = 0
        unknown = np.append(changes, inserted_indices)
        unknown = unknown[keys[unknown] >> 1 == keys[unknown + 1] >> 1]
        if len(unknown):
            pairs = starts[unknown], starts[unknown + 1]
            tuples[_COMMON, unknown] = self._level.common_prefixes(*pairs, self._limit)
        self._last = tuples[:_COMMON, -1]

    def _push(self, tuples: np.ndarray, keys: np.ndarray, inducers: np.ndarray) -> None:
        """Enqueue induced suffixes. For equal keys, the LCP is that of the inducers plus one."""
        inducers = inducers[arrays.stable_argsort(keys[inducers])]
        induced = np.empty((len(tuples), len(inducers)), tuples.dtype)
        induced[_KEY], induced[_START] = keys[inducers], tuples[_START][inducers] - 1
        if self._limit:
            offsets = arrays.run_offsets(induced[_KEY])
            run_starts = offsets[:-1]
            symbols = induced[_KEY][offsets[:-1]] >> 1
            ends = inducers + 1
            starts = np.roll(ends, 1)
            last_pushed_at = self._pushed_at[symbols]
            starts[run_starts] = 0
            lcp = self._minima.within(tuples[_COMMON], starts, ends).astype(
                tuples.dtype
            )
            cross_block_lcp = np.minimum(
                lcp[run_starts], self._minima.since(last_pushed_at)
            )
            lcp[run_starts] = np.where(last_pushed_at > 0, cross_block_lcp, 0)
            induced[_COMMON] = np.minimum(lcp + 1, self._limit)
            self._pushed_at[symbols] = self._popped + ends[offsets[1:] - 1]
            self._minima.extend(tuples[_COMMON], self._popped)
        self._popped += tuples.shape[1]
        self._queue.push(induced)


def _order_by_chains(keys: np.ndarray, inducers: np.ndarray) -> np.ndarray:
    """Return the sort order of newly induced tuples, which follow the sorted queued ones in ``keys``.

    Each sorts by its key, then by the order of its inducer, which may itself be newly induced.
    Prefix doubling over these inducer chains takes a logarithmic number of sorts.
    """
    num_queued = len(keys) - len(inducers)
    is_chained = inducers >= num_queued
    # A newly induced inducer sorts after queued tuples with the same key and before greater keys.
    tiebreaker = np.where(is_chained, num_queued, inducers)
    ranks = _pair_ranks(keys[num_queued:], _pair_ranks(keys[inducers], tiebreaker))
    links = np.where(is_chained, inducers - num_queued, -1)
    while (links >= 0).any() and ranks.max() + 1 < len(ranks):
        ranks = _pair_ranks(ranks, np.where(links >= 0, ranks[links], 0))
        links = np.where(links >= 0, links[links], -1)
    return arrays.stable_argsort(ranks)


def _pair_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    pairs = (first - first.min()).astype(np.int64) * (int(second.max()) + 1) + second
    order = arrays.stable_argsort(pairs)
    ranks = np.zeros(len(pairs), np.int64)
    ranks[order[1:]] = np.cumsum(np.diff(pairs[order]) > 0)
    return ranks


class _RangeMinQuery:
    """Range minimum queries over the LCP values popped so far, which are at most ``limit``."""

    def __init__(self, limit: int) -> None:
        self._type = np.min_scalar_type(limit)
        # Monotonic stack over past blocks: only values smaller than all later ones matter, so each
        # value appears at most once.
        self._places = np.empty(0, np.int64)
        self._values = np.array([limit])

    def within(
        self, block: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return range minima within one block using a sparse table."""
        levels = np.frexp((ends - starts).astype(np.float32))[1] - 1
        table = np.empty((levels.max(initial=0) + 1, len(block)), self._type)
        table[0] = block
        for level in range(1, len(table)):
            half = 1 << level - 1
            np.minimum(
                table[level - 1, :-half], table[level - 1, half:], table[level, :-half]
            )
        row_offsets = levels * np.int64(len(block))
        return np.minimum(
            table.take(row_offsets + starts),
            table.take(row_offsets + ends - (1 << levels)),
        )

    def since(self, starts: np.ndarray) -> np.ndarray:
        """Return the minimum from each start position to the end of the past blocks."""
        return self._values[np.searchsorted(self._places, starts)]

    def extend(self, block: np.ndarray, block_offset: int) -> None:
        suffix_minima = np.minimum.accumulate(block[::-1])[::-1]
        run_ends = arrays.run_offsets(suffix_minima)[1:] - 1
        num_retained = np.searchsorted(self._values[:-1], suffix_minima[0])
        self._places = np.append(self._places[:num_retained], block_offset + run_ends)
        self._values = np.concatenate(
            [self._values[:num_retained], block[run_ends], self._values[-1:]]
        )
