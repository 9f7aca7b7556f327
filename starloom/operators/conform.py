"""Conform raw text data: type casting, null key filtering and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from starloom.functions.casts import lenient_cast
from starloom.functions.columns import all_not_null, quoted
from starloom.model import DELIVERY_COLUMNS, Feed

_COPIES_PER_BLOCK = 10_000


def conform(
    raw_df: DataFrame, feed: Feed, keep: Iterable[str] = DELIVERY_COLUMNS
) -> DataFrame:
    """Select the feed's columns by name and cast them to their declared types.

    Other columns are dropped unless listed in ``keep``. A missing feed column raises an error.
    """
    source_columns = raw_df.columns
    typed_columns = [
        lenient_cast(col(quoted(name)), sql_type).alias(name)
        for name, sql_type in feed.columns.items()
    ]
    return raw_df.select(
        *(name for name in keep if name in source_columns), *typed_columns
    )


def drop_null_keys(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any key column, since they can never match in a join."""
    return rows.where(all_not_null(keys))


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Keep the greatest row per key, ordered by ``precedence`` and then the other columns.

    Nulls sort lowest. The result does not depend on row order, and each task partially aggregates
    its rows before the shuffle. ``aggregates`` adds columns computed over all rows of the key.
    """
    sort_columns = [
        name for name in dict.fromkeys([*precedence, *rows.columns]) if name not in keys
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    deduplicated = group_by_hashed(rows, keys).agg(
        F.max(struct(*sort_columns)).alias("_row"), *agg_exprs
    )
    return deduplicated.select(*keys, "_row.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def group_by_hashed(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` for struct or string aggregates, where Spark uses sort-based aggregation.

    Composite keys get a leading hash column, which resolves most sort comparisons in one step.
    Callers should drop it after aggregating.
    """
    hash_prefix = [xxhash64(*keys)] if len(keys) > 1 else []
    return rows.groupBy(*hash_prefix, *keys)


def count_copies(rows: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return the distinct rows, with the number of occurrences of each in ``count_col``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias(count_col))


def expand_copies(rows: DataFrame, count_col: str = "copies") -> DataFrame:
    """Invert ``count_copies``. Large counts are exploded in blocks to avoid one huge array."""
    remaining_count = explode(sequence(col(count_col), lit(1), lit(-_COPIES_PER_BLOCK)))
    copy_index = explode(sequence(lit(1), least(count_col, lit(_COPIES_PER_BLOCK))))
    return (
        rows.withColumn(count_col, remaining_count)
        .withColumn(count_col, copy_index)
        .drop(count_col)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
