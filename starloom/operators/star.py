"""Join stored facts to their dimensions, matching both current and expired versions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starloom.model import Dimension, DimensionRows
from starloom.operators.conform import count_copies
from starloom.operators.joins import lookup


@dataclass(frozen=True, eq=False)
class Star:
    """The fact and dimension DataFrames of a star schema."""

    facts: DataFrame
    dimensions: DimensionRows

    def only(self, *specs: Dimension) -> Star:
        """Return a star with the same facts and only the given dimensions."""
        return Star(self.facts, {spec: self.dimensions[spec] for spec in specs})

    def where(self, condition: Column) -> Star:
        """Return a star with the facts filtered by ``condition`` and the same dimensions."""
        return Star(self.facts.where(condition), self.dimensions)

    def joined(self) -> DataFrame:
        """Inner join the facts to every dimension on its surrogate key."""
        df = self.facts
        for spec, dimension in self.dimensions.items():
            df = lookup(df, dimension, [spec.surrogate_key], keys_from=self.facts)
        return df

    def weighted(self, *attributes: str) -> DataFrame:
        """Return the facts with the given dimension ``attributes`` and a ``matches`` row weight.

        An alternative to ``joined`` for aggregations: duplicate dimension rows increase the weight
        instead of fanning out the facts.
        """
        df = self.facts.withColumn("matches", lit(1).cast("bigint"))
        for spec, dimension in self.dimensions.items():
            attribute_cols = [name for name in attributes if name in spec.columns]
            members = count_copies(
                dimension.select(spec.surrogate_key, *attribute_cols), "_copies"
            )
            df = lookup(df, members, [spec.surrogate_key], keys_from=self.facts)
            df = df.withColumn("matches", col("matches") * col("_copies")).drop(
                "_copies"
            )
        return df

    def aggregate(self, group_cols: Sequence[str], **measures: Column) -> DataFrame:
        """Compute ``measures`` over the joined rows, grouped by any fact or dimension columns."""
        aggregates = [measure.alias(name) for name, measure in measures.items()]
        return self.joined().groupBy(*group_cols).agg(*aggregates)
