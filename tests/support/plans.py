"""Reading physical plans."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffles(rows: DataFrame) -> int:
    """The number of shuffles planned for a frame that has not been run yet."""
    return len(re.findall(r"\bExchange ", get_physical_plan(rows)))
