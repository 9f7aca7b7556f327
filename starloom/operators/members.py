"""Insert-only (SCD Type 0) dimensions: members are inserted once and never updated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starloom.functions.keys import member_key
from starloom.functions.text import fold_spelling
from starloom.functions.times import reverse_time_key
from starloom.model import Dimension
from starloom.operators.conform import deduplicate_by_key, drop_null_keys


def build_members(batch: DataFrame, spec: Dimension) -> DataFrame:
    """Deduplicate a typed batch by natural key, dropping null keys, and add surrogate keys.

    If the batch has a ``landed_at`` column, the earliest record for each member is kept.
    """
    valid_df = drop_null_keys(batch, spec.keys)
    priority = (
        reverse_time_key(col("landed_at")) if "landed_at" in batch.columns else lit(0)
    )
    if set(batch.columns) == set(spec.keys):
        members = valid_df.distinct()
    else:
        ranked_df = valid_df.withColumn("_priority", priority)
        members = deduplicate_by_key(
            ranked_df, spec.keys, ["_priority", *spec.attributes]
        )
    return members.select(
        member_key(spec.keys).alias(spec.surrogate_key), *batch.columns
    )


def find_new_members(
    dimension: DataFrame, batch: DataFrame, spec: Dimension
) -> DataFrame:
    """Return the ``build_members`` rows whose natural key is not yet in the dimension."""
    members = build_members(batch, spec)
    existing_keys = dimension.select(*spec.keys)
    return members.join(existing_keys, spec.keys, "left_anti").select(*members.columns)


def add_members(dimension: DataFrame, batch: DataFrame, spec: Dimension) -> DataFrame:
    """Append a batch's new members and return the full dimension. The operation is idempotent."""
    return dimension.unionByName(
        find_new_members(dimension, batch, spec).select(*spec.columns)
    )


def normalized_keys(spec: Dimension) -> dict[str, Column]:
    """Return normalized natural key columns in which spelling variants compare equal."""
    return {
        f"_folded_{key}": (
            fold_spelling(col(key)) if spec.columns[key] == "string" else col(key)
        )
        for key in spec.keys
    }
