"""Fault injection helpers that simulate a cluster failure at a chosen table write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import DataFrame

from starloom.sources.tables import Table


def crash_while_writing(table_path: str) -> AbstractContextManager[None]:
    """Inject and expect a crash after data files are written to the table, before the commit."""
    return _inject_crash(table_path, finished=False)


def crash_after_writing(table_path: str) -> AbstractContextManager[None]:
    """Inject and expect a crash immediately after a write to the table completes."""
    return _inject_crash(table_path, finished=True)


@contextmanager
def _inject_crash(table_path: str, finished: bool) -> Iterator[None]:
    original_store = Table._store

    def store_or_crash(table: Table, df: DataFrame, folder: str) -> None:
        if not table.path.endswith(table_path):
            return original_store(table, df, folder)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", finished
        )
        writer.parquet(folder, "append", partitionBy=table.partition_by)
        raise RuntimeError("crashed on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_store", store_or_crash)
        with pytest.raises(Exception, match="crashed on purpose"):
            yield
