"""Helpers for creating small DataFrames and CSV files, and collecting rows for comparison."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom import Feed, Lake
from starloom.model import Columns
from starloom.session import create_local_df


def day(day_of_month: int, second: int = 0) -> datetime:
    """Return midnight on the given day of January 2026, optionally offset by some seconds."""
    return datetime(2026, 1, day_of_month, second=second)


def create_df(
    spark: SparkSession, schema: Columns, rows: Iterable[Sequence]
) -> DataFrame:
    return create_local_df(
        spark, schema, [dict(zip(schema, row, strict=True)) for row in rows]
    )


def row_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Count each distinct row for unordered comparison, selecting any given DataFrame columns."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def land_csv(
    lake: Lake, feed: Feed, landed_at: datetime, *lines: str, header: str | None = None
) -> str:
    """Write a raw CSV file with CRLF line endings and no trailing newline, and return its name."""
    file_name = f"{feed.name}_{landed_at:%d-%m-%Y_%H_%M}.csv"
    write_file(
        lake,
        file_name,
        landed_at,
        "\r\n".join([header or ",".join(feed.columns), *lines]),
    )
    return file_name


def write_file(lake: Lake, file_name: str, landed_at: datetime, text: str) -> None:
    path = Path(lake.raw_folder, file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    epoch_seconds = landed_at.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (epoch_seconds, epoch_seconds))
