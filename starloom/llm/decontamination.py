"""Find and drop documents that contain exact or fuzzy matches of benchmark items."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64

from starloom.functions.columns import sum_counts
from starloom.llm import arrays
from starloom.llm.findings import anti_join_ids
from starloom.llm.qgrams import MatchRule, PassageIndex
from starloom.llm.tasks import Arrays, TextSlice, scan_texts, sanitized_text
from starloom.model import Store
from starloom.sources.filesystem import materialize, scratch

_SLICE_BYTES = 1 << 19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    index_characters: int = 2_000_000,
    store: Store = materialize,
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair matching ``rule``, with its minimum ``edits``.

    ``benchmark`` needs ``item_id`` and ``text`` columns. Case, punctuation and whitespace do not
    count as edits. Null and empty texts never match. Documents with a null id are skipped, items
    with a null id are reported as null, and duplicate rows on either side yield one result row.

    The corpus is scanned but never shuffled. Items are broadcast in shards of about
    ``index_characters``. Each shard costs one scan, and its index takes up to 80 MB by default.
    """
    items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    num_shards = (
        items.agg(sum_counts(length("text"))).first()[0] // index_characters + 1
    )
    shard = pmod(xxhash64("item_id", "text"), lit(num_shards))
    with scratch(docs.sparkSession) as store_temp:
        matches = [
            _find_matches(docs, items.where(shard == n), rule, store_temp)
            for n in range(num_shards)
        ]
        pairs = reduce(DataFrame.union, matches).groupBy("doc_id", "item_id")
        return store(pairs.agg(F.min("edits").alias("edits")))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    store: Store = materialize,
) -> DataFrame:
    """Return rows whose id has no match, unchanged. Null ids cannot be checked and are dropped."""
    return anti_join_ids(docs, find_contamination(docs, benchmark, rule, store=store))


def _find_matches(
    docs: DataFrame, items: DataFrame, rule: MatchRule, store: Store
) -> DataFrame:
    table = items.toArrow()
    index = PassageIndex(table["text"].to_pylist(), rule)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (index, table["item_id"].combine_chunks())
    )

    def match_passages(batches: Iterator[TextSlice]) -> Iterator[Arrays]:
        passage_index, item_ids = broadcast.value
        for doc_ids, texts in batches:
            for text_idx, item_idx, edits in passage_index.matches(
                arrays.values_of(texts)
            ):
                yield doc_ids[text_idx], item_ids.take(pa.array(item_idx)), edits

    schema = f"doc_id bigint, item_id {dict(items.dtypes)['item_id']}, edits int"
    matches = store(scan_texts(docs, match_passages, schema, _SLICE_BYTES))
    broadcast.destroy()
    return matches
