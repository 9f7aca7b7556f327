"""Detect hot keys, such as a catch-all ID, that have too many rows for a single task.

Detection uses a sample. It affects only partitioning, never query results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    lit,
    rand,
    xxhash64,
)

from starloom.functions.columns import quoted

# Row count threshold at which a key is considered hot. A single task can easily handle fewer.
HOT_KEY_SETTING = "spark.starloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
# The sampling rate is chosen to yield this many rows for a key exactly at the threshold.
SAMPLED_ROWS_PER_HOT_KEY = 200
# Only the most frequent keys are split. Any other key has less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Marks a DataFrame as pre-aggregated and holds the number of source rows each row represents.
ROW_COUNT = "_row_count"


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Predicates that match hot keys. Each is None if no key qualifies.

    ``heavy`` matches keys with a high row count; ``varied``, those still hot after deduplication.
    """

    heavy: Column | None = None
    varied: Column | None = None


def count_keys(
    df: DataFrame, keys: Sequence[str | Column], **metrics: Column
) -> DataFrame:
    """Count rows per key, producing a summary for hot key detection without another scan."""
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return df.groupBy(*keys).agg(count("*").alias(ROW_COUNT), *aggregates)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], distinct_by: Sequence[str] = ()
) -> HotKeys:
    """Find the hot keys in ``df``, using ``distinct_by`` to identify duplicates within a key.

    This triggers a Spark job unless the whole DataFrame is small enough for one task, or the
    result for the same plan and keys is cached.
    """
    if fits_broadcast(df):
        return HotKeys()
    hot_key_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    df = df.select(*keys, *distinct_by, *{ROW_COUNT} & set(df.columns))
    plan = _PlanCacheKey(
        df.sparkSession.sparkContext.applicationId, df.semanticHash(), df
    )
    return _detect_hot_keys(plan, tuple(keys), tuple(distinct_by), hot_key_threshold)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], is_hot: Column | None
) -> list[DataFrame]:
    """Repartition by ``keys`` so that all downstream per-key operations share one shuffle.

    Hot-key rows, if any, are returned unshuffled as a second DataFrame, to be reduced by an
    aggregation or salted in a join.
    """
    if is_hot is None:
        return [df.repartition(*keys)]
    return [df.where(~is_hot).repartition(*keys), df.where(is_hot)]


@dataclass(frozen=True)
class _PlanCacheKey:
    """Cache key that compares DataFrames by application ID and the plan's semantic hash."""

    application: str
    semantic_hash: int
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=32)
def _detect_hot_keys(
    plan: _PlanCacheKey,
    keys: Sequence[str],
    distinct_by: Sequence[str],
    hot_key_threshold: int,
) -> HotKeys:
    sample_threshold = min(SAMPLED_ROWS_PER_HOT_KEY, hot_key_threshold)
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    weight = col(ROW_COUNT) if ROW_COUNT in plan.rows.columns else lit(1)
    expected_samples = weight * (sample_threshold / hot_key_threshold)
    sample_count = F.sum(greatest(expected_samples, lit(1.0)))
    distinct_count = (
        count_distinct(xxhash64(*distinct_by)) if distinct_by else sample_count
    )
    top_keys = (
        # Unlike sample(), a filter is pushed down below the expressions that compute the keys.
        plan.rows.where(rand(seed=0) < expected_samples)
        .groupBy(expr(key_hash).alias("key_hash"))
        .agg(sample_count.alias("size"), distinct_count.alias("variety"))
        .where(col("size") >= sample_threshold)
        .orderBy(desc("size"))
        .take(MAX_HOT_KEYS)
    )

    def build_predicate(hashes: Sequence[int]) -> Column | None:
        literals = ", ".join(f"{value}L" for value in hashes)
        return expr(f"{key_hash} IN ({literals})") if hashes else None

    return HotKeys(
        heavy=build_predicate([key.key_hash for key in top_keys]),
        varied=build_predicate(
            [key.key_hash for key in top_keys if key.variety >= sample_threshold]
        ),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return True if Spark's size estimate is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without triggering a Spark job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
