"""Build fact tables and map between business keys and surrogate keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starloom.functions.times import moment
from starloom.model import Dimension, DimensionRows, Fact, HistoryDimension, Store
from starloom.operators.conform import count_copies, drop_null_keys
from starloom.operators.history import current_rows
from starloom.operators.joins import can_narrow, lookup, lookup_all, narrow_to
from starloom.operators.skew import fits_broadcast


def loadable_rows(dimension: DataFrame, spec: Dimension) -> DataFrame:
    """Return the dimension rows that a new fact may reference."""
    valid_df = drop_null_keys(dimension, spec.keys)
    return current_rows(valid_df) if isinstance(spec, HistoryDimension) else valid_df


def loadable_keys(dimension: DataFrame, spec: Dimension) -> DataFrame:
    """Return the business and surrogate keys of ``loadable_rows``.

    The result is repartitioned by business key unless it is small enough to broadcast.
    """
    key_mapping = loadable_rows(dimension, spec).select(*spec.keys, spec.surrogate_key)
    return (
        key_mapping
        if fits_broadcast(key_mapping)
        else key_mapping.repartition(*spec.keys)
    )


def get_current_keys(dimension: DataFrame, spec: Dimension) -> DataFrame:
    """Return one surrogate key per business key, using the latest row if several are current."""
    sort_columns = ["effective_from"] if isinstance(spec, HistoryDimension) else []
    latest_key = F.max(struct(*sort_columns, spec.surrogate_key))[spec.surrogate_key]
    return (
        loadable_rows(dimension, spec)
        .groupBy(*spec.keys)
        .agg(latest_key.alias(spec.surrogate_key))
    )


def get_business_keys(dimension: DataFrame, spec: Dimension) -> DataFrame:
    """Return one business key per surrogate key, including expired versions.

    If a surrogate key maps to several business keys, the smallest is used.
    """
    by_surrogate_key = drop_null_keys(dimension, spec.keys).groupBy(spec.surrogate_key)
    if len(spec.keys) == 1:
        return by_surrogate_key.agg(F.min(*spec.keys).alias(*spec.keys))
    business_keys = by_surrogate_key.agg(F.min(struct(*spec.keys)).alias("_owner"))
    return business_keys.select(spec.surrogate_key, "_owner.*")


def with_fact_counts(
    dimension: DataFrame, facts: DataFrame, spec: Dimension
) -> DataFrame:
    """Add ``fact_rows``, the number of facts that reference each dimension row's surrogate key."""
    fact_counts = count_copies(facts.select(spec.surrogate_key), "fact_rows")
    return lookup(dimension, fact_counts, [spec.surrogate_key], "left").fillna(
        0, "fact_rows"
    )


def prune_dimensions(
    dimensions: DimensionRows, batch: DataFrame, store: Store
) -> DimensionRows:
    """Prune large dimensions to the rows needed to merge a small typed ``batch``.

    The pruned dimensions are small enough to broadcast, so the merge shuffles neither a dimension
    nor the stored facts. Rows that share a surrogate key are kept together so that
    ``get_business_keys`` stays correct.
    """

    def prune(dimension: DataFrame, spec: Dimension) -> DataFrame:
        if not can_narrow(dimension, batch, spec.keys):
            return dimension
        join_keys = [spec.surrogate_key]
        matched_keys = store(narrow_to(dimension, batch, spec.keys).select(*join_keys))
        if not can_narrow(dimension, matched_keys, join_keys):
            return dimension
        return store(narrow_to(dimension, matched_keys, join_keys))

    return {spec: prune(dimension, spec) for spec, dimension in dimensions.items()}


def join_dimensions(df: DataFrame, dimensions: DimensionRows) -> DataFrame:
    """Add surrogate keys by inner join. Unmatched rows are dropped; duplicate members fan out."""
    lookup_tables = [
        (loadable_keys(dimension, spec), spec.keys)
        for spec, dimension in dimensions.items()
    ]
    return lookup_all(df, lookup_tables)


def resolve_keys(
    df: DataFrame, dimensions: DimensionRows, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add surrogate keys, keeping every row exactly once. Unmatched rows get a null key.

    ``keys_from`` is forwarded to ``lookup``.
    """
    keys_from = df if keys_from is None else keys_from
    for spec, dimension in dimensions.items():
        df = lookup(
            df,
            get_current_keys(dimension, spec),
            spec.keys,
            "left",
            keys_from=keys_from,
        )
    return df


def load_timestamp(load_time: datetime | None) -> Column:
    """Return the ``load_ts`` for new facts: ``load_time``, or each row's ``landed_at`` if None."""
    return col("landed_at") if load_time is None else moment(load_time)


def to_fact_schema(df: DataFrame, spec: Fact, load_time: datetime | None) -> DataFrame:
    """Project resolved rows onto the fact schema, setting ``load_ts`` with ``load_timestamp``."""
    return df.withColumn("load_ts", load_timestamp(load_time)).select(*spec.columns)


def build_facts(
    batch: DataFrame, spec: Fact, dimensions: DimensionRows, load_time: datetime
) -> DataFrame:
    """Build a fact table from one typed batch, without deduplicating."""
    return to_fact_schema(join_dimensions(batch, dimensions), spec, load_time)
