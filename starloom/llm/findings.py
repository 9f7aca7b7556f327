"""Join per-document findings back to the corpus without shuffling unaffected documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, get, isnotnull

from starloom.functions.columns import quoted
from starloom.llm.arrays import list_array
from starloom.operators.skew import fits_broadcast

_IDS_PER_BLOOM_WORD = 4
# The Bloom filter is serialized with every task, so skip it if it would exceed 16 MB.
_MAX_BLOOM_WORDS = 1 << 21


def split_by_findings(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those that may match the materialized ``findings`` and those that don't.

    A Bloom filter on ``doc_id`` separates them during the scan. If the findings are small enough to
    broadcast, or too large for the filter, all documents are returned in the first DataFrame.
    """
    if not fits_broadcast(findings):
        num_words = findings.count() // _IDS_PER_BLOOM_WORD + 1
        if num_words <= _MAX_BLOOM_WORDS:
            might_match = _bloom_filter(findings, num_words)
            return docs.where(might_match), docs.where(~might_match)
    return docs, docs.limit(0)


def inner_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Inner join documents with materialized findings on ``doc_id``.

    Rows are sorted within partitions so that a retried task routes them the same way.
    """
    candidates, _ = split_by_findings(docs, findings)
    return candidates.join(findings, "doc_id").sortWithinPartitions("doc_id")


def left_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join documents with materialized findings on ``doc_id``."""
    candidates, unmatched = split_by_findings(docs, findings)
    return unmatched.unionByName(
        candidates.join(findings, "doc_id", "left"), allowMissingColumns=True
    )


def anti_join_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return documents whose id is not null and not in the materialized ``excluded_ids``."""
    excluded_ids = excluded_ids.select("doc_id")
    candidates, unmatched = split_by_findings(
        docs.where(isnotnull("doc_id")), excluded_ids
    )
    retained = candidates.join(excluded_ids, "doc_id", "left_anti")
    return unmatched.union(retained.select(*map(quoted, docs.columns)))


def _bloom_filter(findings: DataFrame, num_words: int) -> Column:
    """Build a predicate that matches every id in ``findings``, with about 1% false positives."""
    hash_sql = "xxhash64(cast(doc_id AS bigint))"
    word_idx = expr(f"cast(shiftrightunsigned({hash_sql}, 18) % {num_words} AS int)")
    bits = (
        f"shiftleft(1L, cast(shiftright({hash_sql}, {n}) & 63 AS int))"
        for n in (0, 6, 12)
    )
    mask = expr(" | ".join(bits))
    word_masks = (
        findings.groupBy(word_idx.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    bitmap_table = pa.table({"words": list_array(bitmap, np.array([0, num_words]))})
    filter_word = get(
        findings.sparkSession.createDataFrame(bitmap_table).scalar(), word_idx
    )
    return filter_word.bitwiseAND(mask) == mask
