"""Helpers for building column expressions and SQL fragments."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from starloom.model import Columns


def quoted(name: str) -> str:
    """Quote a column name so Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape text as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl(columns: Columns) -> str:
    """Return the DDL schema string for ``columns``."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true where all of the columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in column_names))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def sum_counts(counts: Column | str, where: Column | None = None) -> Column:
    """Sum pre-aggregated ``counts``. Like ``count``, this returns 0 for empty input."""
    counts = col(counts) if isinstance(counts, str) else counts
    return coalesce(F.sum(counts if where is None else when(where, counts)), lit(0))
