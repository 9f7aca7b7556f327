"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, these use the executor's scratch directories. They are anonymous and
scoped to the task, so a task retry recomputes anything lost when an executor fails.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import IO

import numpy as np

from starloom.llm import arrays


@dataclass(frozen=True)
class MemoryBudget:
    """Memory limit in bytes for each array or queue, and the number of items processed per block."""

    memory: int = 32 << 20
    block: int = 1 << 16
    folder: str | None = None

    def new_file(self) -> IO[bytes]:
        scratch_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        return tempfile.TemporaryFile(
            dir=self.folder or scratch_dir or None, buffering=0
        )

    def zeros(self, size: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the budget."""
        if size * np.dtype(dtype).itemsize <= self.memory:
            return np.zeros(size, dtype)
        with self.new_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class SpillableLists:
    """Lists of arrays keyed by id. All spill to one file when their total size exceeds the budget."""

    def __init__(self, space: MemoryBudget) -> None:
        self._space, self._held = space, 0
        self._lists: dict[int, deque] = defaultdict(deque)
        self._file: IO[bytes] | None = None

    def __del__(self) -> None:
        if self._file:
            self._file.close()

    def put(self, chunk: np.ndarray, list_id: int = 0) -> None:
        self._lists[list_id].append(np.array(chunk, order="C"))
        self._held += chunk.nbytes
        if self._held > self._space.memory:
            self._spill()

    def drain(
        self, list_id: int = 0, *, backwards: bool = False
    ) -> Iterator[np.ndarray]:
        """Remove and yield each array in the list, including any added during iteration."""
        chunks = self._lists[list_id]
        while chunks:
            chunk = chunks.pop() if backwards else chunks.popleft()
            if isinstance(chunk, np.ndarray):
                self._held -= chunk.nbytes
                yield chunk
            else:
                offset, dtype, shape = chunk
                self._file.seek(offset)
                yield np.fromfile(self._file, dtype, np.prod(shape)).reshape(shape)

    def _spill(self) -> None:
        self._file = self._file or self._space.new_file()
        self._file.seek(0, os.SEEK_END)
        for chunks in self._lists.values():
            in_memory = []
            while chunks and isinstance(chunks[-1], np.ndarray):
                in_memory.append(chunks.pop())
            for chunk in reversed(in_memory):
                chunks.append((self._file.tell(), chunk.dtype, chunk.shape))
                chunk.tofile(self._file)
        self._held = 0


class SpillingQueue:
    """A disk-backed monotone priority queue of records stored as the columns of an array.

    The first row is the key, and equal keys are popped in FIFO order. ``bounds`` partitions the keys
    into ranges, each holding a single key or few enough records to sort in memory. Records must not
    be pushed into a range that has already been drained.
    """

    def __init__(self, bounds: np.ndarray, space: MemoryBudget) -> None:
        self._bounds, self._block = bounds, space.block
        self._ranges = SpillableLists(space)

    def push(self, records: np.ndarray) -> None:
        """Add records, which must already be sorted by key."""
        offsets = np.searchsorted(records[0], self._bounds)
        for range_id in np.flatnonzero(offsets[1:] > offsets[:-1]).tolist():
            self._ranges.put(
                records[:, offsets[range_id] : offsets[range_id + 1]], range_id
            )

    def drain(self) -> Iterator[tuple[np.ndarray, int]]:
        """Pop all records in sorted blocks, each with the minimum key that may be pushed after it."""
        for range_id, (low, high) in enumerate(pairwise(self._bounds.tolist())):
            if high - low == 1:
                while (block := self._oldest(range_id)) is not None:
                    yield block, low
            elif chunks := list(self._ranges.drain(range_id)):
                block = np.concatenate(chunks, axis=1)
                yield block.take(arrays.stable_argsort(block[0]), axis=1), high

    def _oldest(self, range_id: int) -> np.ndarray | None:
        return next(arrays.rebatch(self._ranges.drain(range_id), self._block), None)
