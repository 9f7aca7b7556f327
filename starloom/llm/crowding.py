"""Detect hot keys: keys shared by too many distinct records for a single task to process.

Detection uses a sample. It only affects partitioning and never changes the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc

from starloom.llm.hash_table import MISSING, HashTable
from starloom.llm.tasks import Arrays, TextSlice, scan_texts

# Expected number of sampled variants for a key right at the hot-key threshold.
_SAMPLED_VARIANTS = 50
# Track only the hottest keys, in 6 MB. Any other key has under 1 in 250,000 of the records.
_MAX_HOT_KEYS = 250_000


class HotKeys:
    """A rank lookup for hot keys, built from keys in descending order of frequency."""

    def __init__(self, keys: np.ndarray) -> None:
        ranks = np.arange(len(keys), 0, -1)
        self._table = (
            HashTable(keys.view(np.uint64)[None], ranks) if len(keys) else None
        )

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Return a unique rank for each hot key (higher is hotter), and 0 for any other key."""
        if self._table is None:
            return np.zeros(len(keys), np.int32)
        ranks = self._table.get(keys.view(np.uint64)[None])
        return ranks * (ranks != MISSING)


def find_hot_keys(
    docs: DataFrame,
    extract_variants: Callable[[np.ndarray, pa.Array], Arrays],
    min_variants: int,
) -> HotKeys:
    """Find keys with an estimated ``min_variants`` or more distinct variants.

    ``extract_variants`` maps document ids and texts to keys and variants.
    """

    def emit_variants(batches: Iterator[TextSlice]) -> Iterator[Arrays]:
        return (extract_variants(*batch) for batch in batches)

    sample_threshold = min(_SAMPLED_VARIANTS, min_variants)
    sample = docs.sample(sample_threshold / min_variants, seed=0)
    hot_keys = (
        scan_texts(sample, emit_variants, "key bigint, variant bigint")
        .groupBy("key")
        .agg(count_distinct("variant").alias("variants"))
        .where(col("variants") >= sample_threshold)
        .orderBy(desc("variants"), "key")
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    return HotKeys(hot_keys["key"].to_numpy())
