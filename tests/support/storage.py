"""Helpers for checking which partitions a job writes and verifying partition pruning."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from starloom.sources.tables import Table


def get_written_partitions(table: Table) -> list[set[str]]:
    """Return the names of the partition directories that each committed load wrote data to."""
    load_dirs = (Path(load.path.removeprefix("file:")) for load in table.loads())
    return [
        {file.parent.name for file in load_dir.rglob("*.parquet")}
        for load_dir in load_dirs
    ]


@contextmanager
def spoil_files(table: Table, *partitions: str) -> Iterator[None]:
    """Corrupt the data files of these partitions so that reads fail, and restore them on exit."""
    files = [
        file
        for file in Path(table.path).rglob("*.parquet")
        if file.parent.name in partitions
    ]
    original_bytes = {file: file.read_bytes() for file in files}
    assert original_bytes
    for file in files:
        file.write_bytes(bytes(len(original_bytes[file])))
    try:
        yield
    finally:
        for file in files:
            file.write_bytes(original_bytes[file])
