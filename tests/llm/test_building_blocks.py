"""Tests for hash tables, hash sorting, packed block shuffles and joins with findings."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from starloom.llm import arrays, tasks
from starloom.llm.findings import split_by_findings, left_join_findings, anti_join_ids
from starloom.llm.hash_table import MISSING, HashTable
from starloom.llm.parcels import PACKED_BLOCK_SCHEMA, Buckets
from starloom.llm.tasks import map_batches
from tests.llm.corpus import create_documents_df
from tests.support.rows import row_multiset


@pytest.mark.parametrize("size", [0, 1, 2, 1_024, 3_000])
def test_hash_table_contains_exactly_the_inserted_keys(size):
    keys = np.stack([np.arange(2 * size + 5) % 7, np.arange(2 * size + 5)]).astype(
        np.uint64
    )
    actual = HashTable(keys[:, :size], np.arange(size)).get(keys)
    assert actual.tolist() == [*range(size), *[MISSING] * (size + 5)]


def test_argsort_orders_hashes_with_equal_leading_bits():
    rng = np.random.default_rng(0)
    hashes = (rng.integers(-4, 4, 500) << 60) + rng.integers(0, 3, 500)
    secondary_keys = rng.integers(0, 3, 500)
    assert (
        arrays.argsort_by_hash(hashes, secondary_keys).tolist()
        == np.lexsort([secondary_keys, hashes]).tolist()
    )


@pytest.mark.parametrize("fan_out", [3, 2_048])
def test_single_and_multi_stage_shuffles_route_records_to_their_buckets(spark, fan_out):
    buckets = Buckets(20, fan_out)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield buckets.pack(ids % 20, np.stack([ids, -ids << 40]))

    def reduce_bucket(bucket, records):
        size = records.shape[1]
        yield np.full(size, bucket), np.full(size, size), *records

    packed_df = map_batches(
        spark.range(0, 1_000, 1, 4), pack_batches, PACKED_BLOCK_SCHEMA
    )
    reduced_df = buckets.reduce(
        packed_df, reduce_bucket, "bucket long, size long, one long, other long"
    )
    assert row_multiset(reduced_df) == row_multiset(
        (n % 20, 50, n, -n << 40) for n in range(1_000)
    )


def test_sum_tables_tree_aggregates_across_partitions(spark, monkeypatch):
    def count_ids(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return np.bincount(ids % 100_000, minlength=100_000)

    monkeypatch.setattr(tasks, "_BLOCKS_PER_SUM", 2)
    table = tasks.sum_tables(spark.range(0, 300_000, 1, 5), count_ids, (4, 25_000))
    assert np.array_equal(table, np.full((4, 25_000), 3))


def test_most_documents_without_findings_bypass_the_join(strained_spark):
    docs = create_documents_df(
        strained_spark, [(None, "x"), *((n, "x") for n in range(2_000))]
    )
    findings = strained_spark.range(0, 2_000, 10).select(
        col("id").alias("doc_id"), "id"
    )
    candidates_df, _ = split_by_findings(docs, findings)
    assert 200 <= candidates_df.count() < 300
    expected = [(None, None), *((n, None if n % 10 else n) for n in range(2_000))]
    assert row_multiset(
        left_join_findings(docs, findings), "doc_id", "id"
    ) == row_multiset(expected)
    assert row_multiset(anti_join_ids(docs, findings)) == row_multiset(
        docs.where("doc_id % 10 > 0")
    )
