"""Surrogate keys.

Keys are deterministic hashes, so tasks assign them without coordination and a rebuild reproduces
them. Values are hashed as strings, so widening a key column's type does not change the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when, xxhash64

from starloom.functions.columns import all_not_null


def member_key(key_columns: Sequence[str]) -> Column:
    """Hash an insert-only dimension member's natural key into a signed 64-bit surrogate key."""
    return _hash_key_columns(key_columns)


def version_key(key_columns: Sequence[str], effective_from: Column) -> Column:
    """Hash an SCD Type 2 version's business key and ``effective_from`` into a surrogate key.

    The timestamp is formatted as ``yyyy-MM-dd HH:mm:ss``, plus fractional seconds if nonzero, so
    two versions within the same second do not collide.
    """
    return _hash_key_columns(key_columns, effective_from)


def _hash_key_columns(key_columns: Sequence[str], *extra_columns: Column) -> Column:
    parts = [part.cast("string") for part in (*map(col, key_columns), *extra_columns)]
    # xxhash64 skips nulls, so ("a", null) would collide with (null, "a").
    return when(all_not_null(key_columns), xxhash64(*parts))
