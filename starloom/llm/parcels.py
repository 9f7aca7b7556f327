"""Grouping very many small records by bucket, packed into few rows.

A Spark row per shingle or window costs several times the record itself, in bytes and in time. So
a task packs the records that it has for one bucket into a single compressed row, a parcel, and
Spark groups the parcels. Records are arrays of 64-bit numbers with one row per field.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starloom.llm import arrays
from starloom.llm.tasks import Arrays, map_batches, iter_rows

PACKED_BLOCK_SCHEMA = "bucket bigint, fields int, size int, records binary"
# How many records a task packs at once, and how many a bucket is meant to hold.
RECORDS_PER_BATCH = 1 << 19

Reducer = Callable[[int, np.ndarray], Iterable[Arrays]]


@dataclass(frozen=True)
class Buckets:
    """``count`` buckets. Beyond ``fan_out`` they are reached in hops, so parcels stay full."""

    count: int
    fan_out: int = 2_048

    @classmethod
    def for_records(cls, records: int) -> Buckets:
        """Enough buckets for about so many records, if their keys are spread evenly."""
        return cls(records // RECORDS_PER_BATCH + 1)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return arrays.hash_to_bucket(keys, self.count)

    def pack(self, buckets: np.ndarray, records: np.ndarray) -> Arrays:
        """The parcels that take each record to its bucket."""
        return _pack(buckets, records, self._spans()[0])

    def reduce(self, parcels: DataFrame, work: Reducer, schema: str) -> DataFrame:
        """The rows that ``work`` makes of each bucket's number and records, which have no order."""
        for span in self._spans()[1:]:
            parcels = _map_buckets(parcels, _make_forwarder(span), PACKED_BLOCK_SCHEMA)
        return _map_buckets(parcels, work, schema)

    def _spans(self) -> list[int]:
        """After each hop a record is in the right block of so many buckets."""
        hops = max(math.ceil(math.log(self.count, self.fan_out)), 1)
        blocks = math.ceil(self.count ** (1 / hops))
        return [blocks**hop for hop in reversed(range(hops))]


def _make_forwarder(span: int) -> Reducer:
    def forward(_: int, records: np.ndarray) -> Iterator[Arrays]:
        yield _pack(records[-1], records[:-1], span)

    return forward


def _map_buckets(parcels: DataFrame, work: Reducer, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for bucket, group in groupby(iter_rows(batches), itemgetter(0)):
            yield from work(
                bucket, np.hstack([_unpack(*parcel[1:]) for parcel in group])
            )

    run.__name__ = work.__name__
    return map_batches(
        parcels.repartition("bucket").sortWithinPartitions("bucket"), run, schema
    )


def _pack(buckets: np.ndarray, records: np.ndarray, span: int) -> Arrays:
    if span > 1:
        # All records for a block go to one of its buckets, which differs from task to task.
        place = TaskContext.get().partitionId() % span
        buckets, records = buckets // span * span + place, np.vstack([records, buckets])
    narrow = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(narrow, kind="stable")
    buckets, records = buckets[order], records.take(order, axis=1)
    offsets = arrays.run_offsets(buckets)
    packed = [
        _compress(records[:, start:end]) for start, end in pairwise(offsets.tolist())
    ]
    return buckets[offsets[:-1]], [len(records)] * len(packed), np.diff(offsets), packed


def _compress(records: np.ndarray) -> bytes:
    """Only the bits that differ from the record before, ordered by byte position, compress well."""
    changes = records.astype("<i8")
    changes[:, 1:] ^= records[:, :-1]
    planes = changes.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1)
    return pa.compress(np.ascontiguousarray(planes).ravel(), "zstd", asbytes=True)


def _unpack(fields: int, size: int, packed: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * fields * size, "zstd"), np.uint8)
    changes = np.empty((fields, size, 8), np.uint8)
    for byte, plane in enumerate(planes.reshape(fields, 8, size).transpose(1, 0, 2)):
        changes[:, :, byte] = plane
    return np.bitwise_xor.accumulate(changes.view("<i8")[:, :, 0], axis=1)
