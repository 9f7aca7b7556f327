"""SparkSession setup and helpers for running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from starloom.functions.columns import to_ddl
from starloom.model import Columns

T = TypeVar("T")

# These settings are optional, and the library never reconfigures a caller-provided session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs dozens of short plans, and a stream repeats them for every micro-batch. These two
    # settings let Spark compile the generated code only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Use a shuffled hash join to avoid sorting the facts when dimension partitions are this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Listing a few dozen partition folders on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a job session. Master and sizing come from ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, columns: Columns, rows: Sequence[Mapping[str, Any]] = ()
) -> DataFrame:
    """Create a small metadata DataFrame without using Python workers. Missing values are null."""
    if not rows:
        null_cols = [
            lit(None).cast(sql_type).alias(name) for name, sql_type in columns.items()
        ]
        return spark.range(0).select(*null_cols).where(lit(False))
    arrow_table = pa.table({name: [row.get(name) for row in rows] for name in columns})
    return spark.createDataFrame(arrow_table, to_ddl(columns))


def observe_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate ``metrics`` to ``df`` and return it with the Observation that collects them.

    Metrics are computed when an action runs, without a second scan. Observe after the plan's last
    shuffle: only there are retried tasks counted exactly once.
    """
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *aggregates), observation


def write_counting(
    write: Callable[[DataFrame], object], rows: DataFrame, **metrics: Column
) -> dict[str, Any]:
    """Run ``write(rows)`` and return the observed ``metrics`` plus the row count as ``rows``."""
    rows, observation = observe_metrics(rows, rows=count("*"), **metrics)
    write(rows)
    return observation.get
