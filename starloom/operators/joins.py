"""Joins optimized for skewed keys and for matching a small batch against a large table.

Adaptive query execution cannot split a skewed join whose other side was just aggregated on the
join key, which is true of nearly every dimension lookup, so hot keys are salted here. Broadcasts
are never forced: Spark broadcasts a side only if it is within the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from starloom.functions.casts import INTEGRAL_TYPES
from starloom.functions.columns import all_not_null
from starloom.model import Store
from starloom.operators.skew import (
    estimated_bytes,
    find_hot_keys,
    fits_broadcast,
    repartition_by_keys,
)

_SALT_COLUMN = "_salt"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``table`` that has few rows per key.

    A table within the broadcast threshold is left for Spark to broadcast. Otherwise, hot keys are
    salted with one salt per shuffle partition, and their table rows are replicated for each salt.
    ``keys_from`` is a cheaper DataFrame to scan for hot keys: one with the same keys as ``rows``,
    or their ``count_keys`` summary.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    join_fn = join_nulls_equal if nulls_equal else _join
    is_hot = None
    if _may_need_salt(rows, table, keys):
        is_hot = find_hot_keys(rows if keys_from is None else keys_from, keys).heavy
    if is_hot is None:
        return join_fn(rows, table, keys, how)

    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt by partition ID: unlike a random number, it is stable across task retries, and unlike
    # a row hash, it also distributes identical rows.
    row_salt = when(is_hot, pmod(spark_partition_id(), lit(num_salts))).otherwise(0)
    table_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted_rows = rows.withColumn(_SALT_COLUMN, row_salt)
    salted_table = table.withColumn(_SALT_COLUMN, table_salts)
    return join_fn(salted_rows, salted_table, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def gathered_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup`` on ``reduce(rows)``, shuffling the rows only once, on the join keys.

    ``reduce`` may aggregate within the join keys any number of times, and a ``table`` already
    partitioned by them is not reshuffled. Only hot-key rows are reduced and salted in separate
    shuffles. That requires a second scan, so ``rows`` should be cheap to read.
    """
    keys_from = rows if keys_from is None else keys_from
    if not _may_need_salt(rows, table, keys):
        return lookup(reduce(rows), table, keys, how, keys_from=keys_from)
    is_hot = find_hot_keys(keys_from, keys).heavy
    non_hot_df, *hot_dfs = map(reduce, repartition_by_keys(rows, keys, is_hot))
    joined_df = _join(non_hot_df, table, keys, how)
    for hot_df in hot_dfs:
        joined_df = joined_df.unionByName(
            lookup(hot_df, table.where(is_hot), keys, how, keys_from=keys_from)
        )
    return joined_df


def lookup_all(
    rows: DataFrame,
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
) -> DataFrame:
    """Join materialized ``rows`` to several lookup tables, given as ``(table, keys)`` pairs.

    The largest table is joined last, when the other tables' keys no longer need to be shuffled.
    """
    joined_df = rows
    sorted_tables = sorted(tables, key=lambda pair: estimated_bytes(pair[0]))
    for position, (table, keys) in enumerate(sorted_tables, start=1):
        join_fn = gathered_lookup if position == len(sorted_tables) else lookup
        joined_df = join_fn(joined_df, table, keys, how, keys_from=rows)
    return joined_df


def sparse_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    common_value: Column,
    store: Store,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join to a table with one value per key, where most rows map to ``common_value``.

    The exceptions are computed from the distinct keys and materialized. If they are small enough,
    Spark broadcasts them, so the full rows are never shuffled regardless of the table's size.
    """
    if fits_broadcast(table):
        return _join(rows, table, keys, "left")
    keys_from = rows if keys_from is None else keys_from
    (value_col,) = table.drop(*keys).columns
    key_values = _join(keys_from.select(*keys).distinct(), table, keys, "left")
    exceptions = key_values.where(~col(value_col).eqNullSafe(common_value)).withColumn(
        "_unusual", lit(True)
    )
    has_common_value = isnull("_unusual") & all_not_null(keys)
    return (
        lookup(rows, store(exceptions), keys, "left", keys_from=keys_from)
        .withColumn(
            value_col, when(has_common_value, common_value).otherwise(col(value_col))
        )
        .drop("_unusual")
    )


def narrow_to(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-filter a large ``table`` to the keys in ``batch``, if possible without a shuffle.

    Call this before joining the two, so that a small batch costs a table scan instead of a shuffle.
    Key comparison is null-safe.
    """
    if not can_narrow(table, batch, keys):
        return table
    batch_keys = batch.select(*keys)
    return join_nulls_equal(
        _filter_by_key_ranges(table, batch_keys),
        batch_keys.distinct(),
        keys,
        "left_semi",
    )


def can_narrow(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> bool:
    """Return True if ``table`` is too large to broadcast and the batch's keys are not."""
    return not fits_broadcast(table) and fits_broadcast(batch.select(*keys))


def find_new_rows(
    rows: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    *,
    distinct: bool = False,
) -> DataFrame:
    """Anti-join ``rows`` on all columns of ``existing_df``, deduplicating if ``distinct`` is set.

    ``keys`` must not be null. The other columns are packed into one struct, in which nulls compare
    equal. This lets deduplication and the join share a shuffle, which a null-safe join would not.
    """
    nullable_cols = [name for name in existing_df.columns if name not in keys]

    def pack_nullable(df: DataFrame) -> DataFrame:
        return df.withColumn("_packed", struct(*nullable_cols)).drop(*nullable_cols)

    candidates = pack_nullable(rows).distinct() if distinct else pack_nullable(rows)
    packed_existing_df = pack_nullable(
        narrow_to(existing_df, rows, existing_df.columns)
    ).distinct()
    new_df = candidates.join(packed_existing_df, [*keys, "_packed"], "left_anti")
    return new_df.select("*", "_packed.*").select(*rows.columns)


def _may_need_salt(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> bool:
    # Equal values of different types hash differently, so they cannot be salted consistently.
    same_types = rows.select(*keys).dtypes == table.select(*keys).dtypes
    return same_types and not fits_broadcast(table)


def _filter_by_key_ranges(table: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Filter on the min/max range of each integral key, using literals to enable file skipping.

    Tables are appended in time order, so a batch of recent events reads only recent files.
    """
    integral_keys = [
        name for name, sql_type in batch_keys.dtypes if sql_type in INTEGRAL_TYPES
    ]
    if not integral_keys:
        return table
    ranges = batch_keys.agg(
        *(array(F.min(name), F.max(name)) for name in integral_keys)
    ).first()
    for name, (min_value, max_value) in zip(integral_keys, ranges):
        table = table.where(col(name).between(min_value, max_value) | isnull(name))
    return table


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return rows.join(table, list(keys), how)


def join_nulls_equal(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, without salting."""
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
