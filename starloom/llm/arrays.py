"""Flat numpy views of many texts at once, for use inside tasks.

Texts lie end to end in one array, and ``offsets`` holds where each begins and the last ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Each word as its place in ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the text that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers of all these ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's whole-number values."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of neighbours that agree in all columns."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_edge)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort``. Where key and place fit in one number, sorting those is far faster."""
    if not len(keys):
        return np.empty(0, np.intp)
    least = keys.min()
    place_bits = (len(keys) - 1).bit_length()
    key_bits = (int(keys.max()) - int(least)).bit_length()
    if key_bits + place_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = (keys - least).astype(
        np.uint32 if key_bits + place_bits <= 32 else np.int64
    )
    packed <<= place_bits
    packed |= np.arange(len(keys), dtype=packed.dtype)
    packed.sort()
    packed &= (1 << place_bits) - 1
    return packed.astype(np.intp, copy=False)


def argsort_by_hash(hashes: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """A stable order by signed 64-bit hashes and then ``more`` columns.

    The leading bits of a hash decide nearly always, so only their ties are sorted in full.
    """
    leading = hashes >> len(hashes).bit_length() + 1
    order = stable_argsort(leading)
    offsets = run_offsets(leading[order])
    columns = [column[order] for column in (hashes, *more)]
    finer = run_offsets(*columns)
    if len(finer) > len(offsets):
        mixed = np.flatnonzero(np.diff(np.searchsorted(finer, offsets)) > 1)
        tied = concat_ranges(offsets[mixed], np.diff(offsets)[mixed])
        order[tied] = order[
            tied[np.lexsort([column[tied] for column in reversed(columns)])]
        ]
    return order


def iter_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive ranges of whole texts with about ``size`` elements each."""
    for start, end in pairwise(run_offsets(offsets[:-1] // size).tolist()):
        yield slice(start, end)


def rebatch(parts: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """The parts joined along their last axis into arrays of about ``size`` elements."""
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += part.shape[-1]
        if count >= size:
            joined = np.concatenate(held, axis=-1)
            held = []
            count = 0
            yield joined
    if count:
        yield np.concatenate(held, axis=-1)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Stretches of the bytes, which may overlap, as a binary array."""
    whole = data.tobytes()
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array([whole[start:end] for start, end in bounds], pa.large_binary())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def values_of(texts: pa.Array) -> list:
    """The Python strings or bytes of an array, without making an Arrow scalar of each."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(list(map(len, texts)))


@cache
def character_table(test: str) -> np.ndarray:
    """The answer of a string test, such as ``isalpha``, for every code point."""
    return getattr(np.char, test)(np.arange(0x110000, dtype=np.uint32).view("U1"))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of bytes between ASCII white space start and end."""
    in_word = _is_word_byte(data)
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues[:-1]),
        np.flatnonzero(in_word & ~continues[1:]) + 1,
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """The words between the ``word_bounds``."""
    data, offsets = byte_view(texts)
    starts, ends = word_bounds(data, offsets)
    words = binary_array(
        data[_is_word_byte(data)], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    codes = words.indices.to_numpy().astype(np.intp)
    return EncodedWords(words.dictionary, codes, np.searchsorted(starts, offsets))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The 128-bit hash of each value of a binary array, as two rows of 64-bit halves."""
    digests = b"".join(map(xxhash.xxh3_128_digest, values_of(texts)))
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values whose high bits depend on all input bits."""
    mixed = values >> np.uint64(29)
    mixed ^= values
    mixed *= _GOLDEN_RATIO
    return mixed


def hash_to_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """An evenly used bucket number for each 64-bit key."""
    mixed = mix64(mix64(keys.view(np.uint64))) >> np.uint64(16)
    return mixed.view(np.int64) % buckets


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values, in a logarithmic number of passes."""
    hashes = values.astype(np.uint64, copy=False)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        longer = mix64(hashes[:-step])
        longer += hashes[step:]
        hashes, covered = longer, covered + step
    return mix64(hashes)
