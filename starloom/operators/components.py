"""Connected components for grouping IDs that are transitively linked by shared values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, when

from starloom.model import Store
from starloom.operators.joins import lookup


def link_by_shared_values(
    df: DataFrame, node_col: str, match_columns: Sequence[str]
) -> DataFrame:
    """Build ``(node, parent)`` edges from each ID to the smallest ID sharing its ``match_columns``.

    A group of n IDs yields n - 1 edges, with the same connectivity as linking every pair.
    """
    group_parents = (
        df.groupBy(*match_columns)
        .agg(F.min(node_col).alias("parent"), F.max(node_col).alias("_greatest"))
        .where(col("parent") < col("_greatest"))
        .drop("_greatest")
    )
    edges = lookup(df, group_parents, match_columns).select(
        col(node_col).alias("node"), "parent"
    )
    return edges.where(col("node") > col("parent")).distinct()


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return each non-root ``node`` with its component's root (smallest ID) as ``parent``.

    ``edges`` must point from a larger ID to a smaller one. ``store`` truncates the lineage between
    iterations. This alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): the edge count never grows, and the number of
    iterations for a chain is roughly logarithmic in its length.
    """
    edges = store(edges)
    while True:
        edges = store(_small_star(_large_star(edges), keys_from=edges))
        if edges.where("moved").isEmpty():
            return edges.drop("moved")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's smallest parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup(edges, grandparents, ["parent"], "left").select(
        "node",
        coalesce("least", "parent").alias("parent"),
        isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame, keys_from: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and link its other parents to that one."""
    is_extra_parent = col("parent") != col("least")
    return (
        lookup(edges, _min_parents(edges), ["node"], keys_from=keys_from)
        .select(
            when(is_extra_parent, col("parent")).otherwise(col("node")).alias("node"),
            col("least").alias("parent"),
            (col("moved") | is_extra_parent).alias("moved"),
        )
        .groupBy("node", "parent")
        .agg(bool_or("moved").alias("moved"))
    )
