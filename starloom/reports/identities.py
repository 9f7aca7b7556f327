"""Entity resolution for people registered under multiple athlete ids.

Two ids belong to the same person if any of their versions match on name, sex and birth year,
ignoring case and padding. Matching is transitive, so name changes can link any number of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from starloom.functions.text import fold_case
from starloom.model import Store
from starloom.operators.components import connected_components, link_by_shared_values
from starloom.operators.conform import count_copies, drop_null_keys
from starloom.operators.joins import lookup
from starloom.reports.measures import valid_measure_or_null
from starloom.sources.filesystem import materialize, scratch

# Case-folded placeholder for athletes who requested anonymity. It does not identify a person.
_PLACEHOLDER_NAME = "name withheld"


def clusters(dimension: DataFrame, store: Store = materialize) -> DataFrame:
    """Return each athlete id with its cluster id (the person's lowest id) and cluster size."""
    versions = drop_null_keys(dimension, ["athlete_id"])
    aliases = _find_aliases(versions, store)
    alias_counts = count_copies(aliases.select("cluster_id"), "aliases")
    cluster_members = lookup(aliases, alias_counts, ["cluster_id"]).unionByName(
        alias_counts.withColumn("athlete_id", col("cluster_id"))
    )
    return (
        versions.select("athlete_id")
        .distinct()
        .join(cluster_members, "athlete_id", "left")
        .select(
            "athlete_id",
            coalesce("cluster_id", "athlete_id").alias("cluster_id"),
            (coalesce("aliases", lit(0)) + 1).alias("cluster_size"),
        )
    )


def master_records(dimension: DataFrame, store: Store = materialize) -> DataFrame:
    """Build one row per person, keyed by their lowest id, with each attribute's latest valid value.

    Attributes are resolved independently, so a missing value never overwrites an earlier valid one.
    """
    valid_values = {
        "full_name": when(_has_valid_name(), col("full_name")),
        "sex": nullif("sex", lit("")),
        "birth_year": col("birth_year"),
        "height": valid_measure_or_null(col("height")),
        "weight": valid_measure_or_null(col("weight")),
    }

    def latest_non_null(value: Column) -> Column:
        timestamped_value = struct("effective_from", value.alias("value"))
        return F.max(when(value.isNotNull(), timestamped_value))["value"]

    versions = drop_null_keys(dimension, ["athlete_id"])
    return (
        lookup(versions, _find_aliases(versions, store), ["athlete_id"], "left")
        .groupBy(coalesce("cluster_id", "athlete_id").alias("cluster_id"))
        .agg(
            *(
                latest_non_null(value).alias(name)
                for name, value in valid_values.items()
            ),
            F.min("effective_from").alias("first_seen"),
            count("*").alias("versions"),
            (F.min("athlete_id") < F.max("athlete_id")).alias("has_aliases"),
        )
    )


def _has_valid_name() -> Column:
    return ~fold_case(col("full_name")).isin("", _PLACEHOLDER_NAME)


def _find_aliases(versions: DataFrame, store: Store) -> DataFrame:
    """Map each ``athlete_id`` to the person's lowest id (``cluster_id``), omitting that id."""
    match_columns = ["full_name", "sex", "birth_year"]
    candidates_df = (
        versions.where(_has_valid_name() & isnotnull("birth_year"))
        .withColumns({name: fold_case(col(name)) for name in ("full_name", "sex")})
        .where(col("sex") != "")
        .select("athlete_id", *match_columns)
    )
    with scratch(versions.sparkSession) as checkpoint:
        edges = link_by_shared_values(
            checkpoint(candidates_df), "athlete_id", match_columns
        )
        return store(
            connected_components(edges, checkpoint).toDF("athlete_id", "cluster_id")
        )
