"""A read-only hash table backed by two flat arrays, for cheap broadcasts and vectorized lookups."""

from __future__ import annotations

import numpy as np

from starloom.llm.arrays import mix64

MISSING = np.iinfo(np.int32).max


class HashTable:
    """An open-addressing hash table with linear probing and a load factor of at most 0.5.

    Each key is a column of uint64 values. Full keys are stored, so there are no false matches.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._bits = max(2 * len(values) - 1, 1).bit_length()
        self._keys = np.zeros((len(keys), 1 << self._bits), np.uint64)
        self._values = np.full(1 << self._bits, MISSING, np.int32)
        pending = np.arange(len(values))
        slots = self._first_slots(keys)
        while len(pending):
            free = np.flatnonzero(self._values[slots] == MISSING)
            inserted = free[np.unique(slots[free], return_index=True)[1]]
            self._keys[:, slots[inserted]] = keys[:, pending[inserted]]
            self._values[slots[inserted]] = values[pending[inserted]]
            pending = np.delete(pending, inserted)
            slots = self._next(np.delete(slots, inserted))

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        slots = self._first_slots(keys)
        values, pending = self._probe(keys, slots)
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            values[pending], collisions = self._probe(keys.take(pending, axis=1), slots)
            pending = pending[collisions]
            slots = slots[collisions]
        return values

    def _probe(
        self, keys: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at ``slots`` and the indices of probes that hit a different key."""
        values = self._values[slots]
        key_mismatch = (self._keys.take(slots, axis=1) != keys).any(axis=0)
        return values, np.flatnonzero(key_mismatch & (values != MISSING))

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(keys.shape[1], np.uint64)
        for key_part in keys:
            hashes = mix64(hashes + key_part)
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._values) - 1)
