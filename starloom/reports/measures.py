"""Validation rules for medals and body measurements in the sports reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from starloom.sports import MEDALS


def is_medal() -> Column:
    """Return true if ``medal`` is exactly Gold, Silver or Bronze, otherwise false (never null)."""
    return coalesce(col("medal").isin(*MEDALS), lit(False))


def valid_measure_or_null(measure: Column) -> Column:
    """Return a height or weight if finite and positive, else null (e.g. for the sentinel -1)."""
    return when((measure > 0) & (measure < float("inf")), measure)
