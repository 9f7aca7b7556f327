"""Skew-aware joins and windows match standard Spark results and keep partitions balanced."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when, xxhash64

from starloom.operators import joins, skew
from starloom.operators.timeline import Timeline
from starloom.sources.filesystem import materialize
from tests.support.plans import count_shuffles
from tests.support.rows import row_multiset

ROWS = 24_000


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(skew.HOT_KEY_SETTING, "2000")
    return session


@pytest.fixture(scope="module")
def rows(session):
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 1000)
    value = when(col("id") % 7 > 0, xxhash64("id") % 100)
    return session.range(ROWS, numPartitions=16).withColumns(
        {"key": key, "value": value}
    )


@pytest.fixture(scope="module")
def table(session):
    return session.range(900).select(
        nullif(col("id") % 800, lit(5)).alias("key"), lit("x")
    )


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_flags_only_frequent_keys(rows):
    assert set(
        row_multiset(rows.where(skew.find_hot_keys(rows, ["key"]).heavy), "key")
    ) == {(0,), (None,)}
    assert skew.find_hot_keys(rows, ["id"]).heavy is None
    hot_keys = skew.find_hot_keys(rows, ["key"], distinct_by=["key"])
    assert hot_keys.heavy is not None and hot_keys.varied is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(rows, table, how):
    assert row_multiset(joins.lookup(rows, table, ["key"], how)) == row_multiset(
        rows.join(table, "key", how)
    )


def test_salted_lookup_supports_null_safe_equality(rows, table):
    matched_df = joins.lookup(rows, table, ["key"], "left_semi", nulls_equal=True)
    assert matched_df.where("key IS NULL").count() == ROWS // 10


def test_lookup_distributes_hot_key_across_partitions(rows, table):
    assert max_partition_fraction(rows.join(table, "key", "left")) > 0.5
    assert max_partition_fraction(joins.lookup(rows, table, ["key"], "left")) < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_gathered_lookup_matches_standard_join_and_avoids_skew(rows, table, how):
    joined_df = joins.gathered_lookup(rows, table, ["key"], how)
    assert row_multiset(joined_df) == row_multiset(rows.join(table, "key", how))
    assert max_partition_fraction(joined_df) < 0.2


def test_sparse_lookup_matches_standard_join(session, rows):
    status = when(col("id") % 50 > 1, "usual").when(col("id") % 50 == 0, "rare")
    statuses_df = session.range(900).select(
        col("id").alias("key"), status.alias("status")
    )
    joined_df = joins.sparse_lookup(
        rows, statuses_df, ["key"], lit("usual"), materialize
    )
    assert row_multiset(joined_df) == row_multiset(
        rows.join(statuses_df, "key", "left")
    )


def test_lookup_rejects_join_types_incompatible_with_salting(rows, table):
    with pytest.raises(ValueError, match="full"):
        joins.lookup(rows, table, ["key"], "full")


@pytest.mark.parametrize("distinct", [False, True])
def test_find_new_rows_is_null_safe_and_shuffles_each_side_once(rows, distinct):
    records_df = rows.dropna(subset="key").select("id", "key", "value")
    existing_df, incoming_df = (
        records_df.where(condition).drop("id")
        for condition in ("id < 3000", "id >= 3000")
    )
    new_df = joins.find_new_rows(incoming_df, existing_df, ["key"], distinct=distinct)
    assert count_shuffles(new_df) == 2
    existing_rows = row_multiset(existing_df)
    expected = [
        row for row in row_multiset(incoming_df).elements() if row not in existing_rows
    ]
    assert row_multiset(new_df) == row_multiset(set(expected) if distinct else expected)


def test_fits_broadcast_respects_size_threshold(spark):
    assert skew.fits_broadcast(spark.range(1000))
    assert not skew.fits_broadcast(spark.range(10**9))


SCANS = {
    "previous": lambda timeline, df: timeline.previous(df, seen=col("value")),
    "next": lambda timeline, df: timeline.next(df, seen=col("value")),
    "before": lambda timeline, df: timeline.before(df, F.sum, seen=col("value")),
    "after": lambda timeline, df: timeline.after(df, F.sum, seen=col("value")),
}


@pytest.mark.parametrize("scan", SCANS.values(), ids=SCANS)
def test_skew_aware_timeline_matches_standard_window(rows, scan):
    skew_aware = Timeline.of(rows, ["key"], ["id"])
    baseline = Timeline(["key"], ["id"])
    assert skew_aware.is_hot is not None
    assert row_multiset(scan(skew_aware, rows)) == row_multiset(scan(baseline, rows))


def test_timeline_distributes_hot_key_across_partitions(rows):
    assert (
        max_partition_fraction(
            SCANS["previous"](Timeline.of(rows, ["key"], ["id"]), rows).dropna()
        )
        < 0.2
    )


def test_unskewed_timeline_uses_one_shuffle_for_deduplication_and_window(rows):
    balanced_df = rows.where("key > 0")
    timeline = Timeline.of(balanced_df, ["key"], ["value"])
    assert (
        count_shuffles(
            timeline.previous(timeline.deduplicate(balanced_df), seen=col("id"))
        )
        == 1
    )


def test_timeline_does_not_shuffle_hot_key_duplicates_before_deduplication(rows):
    timeline = Timeline.of(rows.withColumn("at", col("id") % 3), ["key"], ["at"])
    assert timeline.is_hot is None and timeline.gather(rows) is rows


def test_preaggregated_key_counts_yield_same_hot_keys(rows):
    key_counts_df = materialize(skew.count_keys(rows, ["key", "value"]))
    is_hot = skew.find_hot_keys(key_counts_df, ["key"]).heavy
    assert set(row_multiset(rows.where(is_hot), "key")) == {(0,), (None,)}


def test_find_hot_keys_caches_result_for_same_plan_and_keys(rows):
    first, second = (
        skew.find_hot_keys(rows.where("id > 5"), ["key"]) for _ in range(2)
    )
    assert first is second
