"""Parquet tables with atomic writes, so readers never see partial results.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Here every write (a
load) goes to a new subfolder instead, and is committed once Spark adds its ``_SUCCESS`` marker::

    fact_results/load=000001-replace-5f3a09c1/
    fact_results/load=000002-append-b27e44d0-<label>/

A table consists of its latest ``replace`` and all later loads. Files are immutable, so a job can
read a table while replacing it, and interrupted writes are ignored. Appends can run concurrently;
all other write modes require a single writer.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, pmod, when, xxhash64

from starloom.functions.columns import to_ddl, quoted
from starloom.model import Columns
from starloom.operators.conform import union_all
from starloom.session import create_local_df
from starloom.sources import filesystem, views

_LOAD_FOLDER_PATTERN = re.compile(
    r".*/load=(?P<number>\d+)-(?P<mode>[a-z]+)-\w+(?:-(?P<label>[\w.-]+))?"
)
_CURRENT_PARTITION = "/is_current=true"
_BUCKET_COLUMN = "key_part"


class MissingTableError(LookupError):
    """Raised when a table does not exist or the files of the requested snapshot are missing."""


@dataclass(frozen=True, order=True)
class Load:
    """A committed write to a table."""

    number: int
    path: str
    mode: str
    label: str | None


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table stored at ``path``.

    If ``columns`` is set, that schema is enforced on write. Otherwise the schema is inferred from
    the stored files and evolves as loads add columns. ``origin`` is existing Parquet data that
    seeds the table; it is read in place and never modified.
    """

    spark: SparkSession
    path: str
    columns: Columns | None = None
    partition_by: str | list[str] | None = None
    origin: str | None = None

    def exists(self) -> bool:
        return self.origin is not None or bool(self.loads())

    def create_if_absent(self) -> None:
        """Create an empty table with the declared schema if the table does not exist."""
        if not self.exists():
            self.append(create_local_df(self.spark, self.columns))

    def read(self, *, missing_ok: bool = False) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        loads = self.loads()
        if not (loads or self.origin or missing_ok):
            raise MissingTableError(f"No table at {self.path}")
        return self._rows(loads)

    def read_after(self, load_number: int) -> DataFrame:
        """Return the snapshot as of ``load_number``; 0 is the state before the first load."""
        active_loads = _loads_since_last(
            [load for load in self.loads() if load.number <= load_number], "replace"
        )
        first_number = (
            active_loads[0].number
            if active_loads and active_loads[0].mode == "replace"
            else 1
        )
        if {load.number for load in active_loads} != set(
            range(first_number, load_number + 1)
        ):
            raise MissingTableError(
                f"The files of {self.path} after write {load_number} are gone"
            )
        return self._rows(active_loads)

    def read_for(self, rows: DataFrame) -> DataFrame:
        """Read all stored rows that could match ``rows``, pruning where the layout allows."""
        return self.read(missing_ok=True)

    def replace_for(
        self, changes_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically replace ``read_for(changes_df)`` with the result of applying ``transform``."""
        self.replace(transform(self.read(missing_ok=True)))

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored.

        The write is skipped if ``label`` is already committed, which makes retries idempotent.
        """
        return self._write(rows, "replace", label)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` and return them as stored. ``label`` works as in ``replace``."""
        return self._write(rows, "append", label)

    def has_new_appends(self) -> bool:
        """Return whether the table has been appended to since it was created or last replaced."""
        return any(
            load.mode == "append"
            for load in _loads_since_last(self.loads(), "replace")[1:]
        )

    def compact(self) -> None:
        """Rewrite the table as one load of well-sized files, independent of ``origin``."""
        partition_cols = [self.partition_by] if self.partition_by else []
        self.replace(self.read().hint("rebalance", *partition_cols))

    def publish(self, view_name: str) -> None:
        """Register the table as a view in Spark's catalog, refreshed after every commit.

        For readers without a shared catalog, the view's SQL is also saved as JSON in the folder
        ``<path>.live``: the ``query`` with the highest ``version`` returns the current snapshot.
        """
        if not re.fullmatch(r"\w+(\.\w+)*", view_name):
            raise ValueError(f"Not a plain name for a view: {view_name}")
        filesystem.make_folder(self.spark, f"{self.path}/_views/{view_name}")
        self.refresh_views()

    def refresh_views(self) -> None:
        """Point the published views at the active folders."""
        markers = filesystem.find(self.spark, self.path, "_views/*")
        if not markers:
            return
        loads = self.loads()
        columns = self.columns or dict(self._rows(loads).dtypes)
        query = views.build_view_query(self.spark, columns, self._sources(loads))
        # Concurrent appends can share a load number, but each one increases the active load count.
        table_version = f"{loads[-1].number if loads else 0:012d}.{len(_loads_since_last(loads, 'replace')):012d}"
        views.save_query(self.spark, f"{self.path}.live", table_version, query)
        for marker in markers:
            views.create_or_replace_view(self.spark, marker.rpartition("/")[2], query)

    def written_as(self, label: str) -> DataFrame | None:
        """Return the rows committed under ``label``, or None if there is no such load."""
        paths = [load.path for load in self.loads() if load.label == label]
        return self._scan(paths) if paths else None

    def loads(self) -> list[Load]:
        """List the committed loads, oldest first."""
        markers = filesystem.find(self.spark, self.path, "load=*/_SUCCESS")
        matches = [
            _LOAD_FOLDER_PATTERN.fullmatch(marker.removesuffix("/_SUCCESS"))
            for marker in markers
        ]
        return sorted(
            Load(int(m["number"]), m[0], m["mode"], m["label"]) for m in matches
        )

    def superseded(self) -> list[str]:
        """List the folders superseded by a later ``replace``, for use by a retention policy."""
        loads = self.loads()
        return [
            load.path
            for load in loads[: len(loads) - len(_loads_since_last(loads, "replace"))]
        ]

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        label: str | None,
        subfolders: Sequence[str] = (),
    ) -> DataFrame:
        loads = self.loads()
        for load in loads:
            if label is not None and load.label == label:
                self.refresh_views()
                return self._scan([load.path])
        load_number = loads[-1].number + 1 if loads else 1
        suffix = "" if label is None else f"-{label}"
        folder = (
            f"{self.path}/load={load_number:06d}-{mode}-{uuid.uuid4().hex[:8]}{suffix}"
        )
        if not _LOAD_FOLDER_PATTERN.fullmatch(folder):
            raise ValueError(
                f"A label may only hold letters, digits, '_', '.' and '-': {label}"
            )
        if self.columns is not None:
            rows = rows.selectExpr(
                *(
                    f"CAST({quoted(name)} AS {sql_type})"
                    for name, sql_type in self.columns.items()
                )
            )
        filesystem.make_owned_folder(self.spark, folder)
        for name in subfolders:
            filesystem.make_folder(self.spark, f"{folder}/{name}")
        self._store(self._arranged(rows), folder)
        self.refresh_views()
        return self._scan([folder], dict(rows.dtypes))

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _store(self, rows: DataFrame, folder: str) -> None:
        # Some clusters disable the _SUCCESS marker, and without it no write would be committed.
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder, "append", partitionBy=self.partition_by)

    def _rows(self, loads: Sequence[Load]) -> DataFrame:
        folders_by_layout = defaultdict(list)
        for load, folders in self._live_folders(
            _loads_since_last(loads, "replace")
        ).items():
            for folder in folders:
                folders_by_layout[
                    re.sub("=[^/]*", "", folder.removeprefix(load.path))
                ].append(folder)
        reader = (
            self.spark.read.schema(to_ddl(self.columns))
            if self.columns
            else self.spark.read
        )
        origin = self._origin(loads).items()
        dfs = [
            reader.parquet(filesystem.literal(path)).where(predicate)
            for path, predicate in origin
        ]
        dfs += map(self._scan, folders_by_layout.values())
        return (
            union_all(dfs) if dfs else create_local_df(self.spark, self.columns or {})
        )

    def _sources(self, loads: Sequence[Load]) -> dict[str, str]:
        """Map each origin or load path with active rows to the SQL predicate that selects them."""
        sources = self._origin(loads)
        for load, folders in self._live_folders(
            _loads_since_last(loads, "replace")
        ).items():
            if folders and self._scan(folders).inputFiles():
                names = [folder.removeprefix(f"{load.path}/") for folder in folders]
                sources[load.path] = (
                    "true" if names == [load.path] else views.partition_predicate(names)
                )
        return sources

    def _origin(self, loads: Sequence[Load]) -> dict[str, str]:
        include_origin = self.origin is not None and all(
            load.mode != "replace" for load in loads
        )
        return {self.origin: "true"} if include_origin else {}

    def _live_folders(self, active_loads: Sequence[Load]) -> dict[Load, list[str]]:
        """Map each load to its own folder or to its partition folders that are still active."""
        return {load: [load.path] for load in active_loads}

    def _scan(
        self, folders: Sequence[str], columns: Columns | None = None
    ) -> DataFrame:
        columns = columns or self.columns
        reader = self.spark.read
        if self.partition_by is not None:
            reader = reader.option("basePath", self.path)
        paths = map(filesystem.literal, folders)
        if columns is None:
            df = reader.parquet(*paths, mergeSchema=True)
            return df if self.partition_by is None else df.drop("load")
        return (
            reader.schema(to_ddl(columns)).parquet(*paths).select(*map(quoted, columns))
        )


class PartitionedTable(Table):
    """A table whose partitions can be read and overwritten individually."""

    def read_for(self, rows: DataFrame) -> DataFrame:
        return self.read(missing_ok=True).where(self._is_in(self._partitions_of(rows)))

    def replace_for(
        self, changes_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        values = self._partitions_of(changes_df)
        existing_df = self.read(missing_ok=True).where(self._is_in(values))
        self.replace_partitions(transform(existing_df), values)

    def replace_partitions(
        self, rows: DataFrame, values: Sequence[int] | None = None
    ) -> None:
        """Overwrite the partitions in ``values``, by default those present in ``rows``.

        If the ``origin`` or an older load lacks this partitioning, its remaining rows are
        migrated to the partitioned layout in the same write.
        """
        loads = self.loads()
        active_folders = self._live_folders(_loads_since_last(loads, "replace"))
        if self._origin(loads) or not all(
            map(self._is_partition, chain(*active_folders.values()))
        ):
            is_replaced = self._is_in(
                self._partitions_of(rows) if values is None else values
            )
            self.replace(union_all([self._rows(loads).where(~is_replaced), rows]))
        else:
            # An empty partition folder acts as a tombstone for the partition's earlier rows.
            folders = [f"{self.partition_by}={value}" for value in values or ()]
            self._write(rows, "partitions", None, folders)

    def _partitions_of(self, rows: DataFrame) -> list:
        return [
            value
            for (value,) in rows.select(self.partition_by).dropna().distinct().collect()
        ]

    def _is_in(self, values: Sequence) -> Column:
        """Build a filter on literal partition values so that Spark can prune partitions."""
        return col(self.partition_by).isin(list(values)) & isnotnull(self.partition_by)

    def _is_partition(self, path: str) -> bool:
        return path.rpartition("/")[2].startswith(f"{self.partition_by}=")

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance to one file per small partition, not per task; large ones are still split."""
        return rows.hint("rebalance", self.partition_by)

    def _live_folders(self, active_loads: Sequence[Load]) -> dict[Load, list[str]]:
        folders, replaced = {}, set()
        for load in reversed(active_loads):
            paths = filesystem.find(self.spark, load.path, "[^_.]*")
            names = {path.rpartition("/")[2] for path in paths}
            if all("=" in name for name in names):
                folders[load] = [
                    f"{load.path}/{name}" for name in sorted(names - replaced)
                ]
            else:
                folders[load] = [load.path]
            if load.mode == "partitions":
                replaced |= names
        return folders


@dataclass(frozen=True, eq=False)
class HistoryTable(Table):
    """An SCD Type 2 dimension whose closed versions are written once and never rewritten.

    For small batches, current rows can be hash-partitioned by ``keys`` into ``parts`` buckets.
    """

    partition_by: str | list[str] | None = "is_current"
    keys: Sequence[str] = ()
    parts: int = 1

    def advance(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the current rows with ``rows``, which also include the newly closed versions.

        Versions are closed and opened atomically, at a cost independent of the closed history.
        """
        return self._write(rows, "advance", label)

    def current_for(self, rows: DataFrame) -> DataFrame:
        """Read the current rows; if bucketed, read only the buckets for the keys in ``rows``."""
        folders = self._current_parts()
        if folders is None:
            return self.read(missing_ok=True).where("is_current")
        buckets = {
            bucket for (bucket,) in rows.select(self._part()).distinct().collect()
        }
        folders = [folder for folder in folders if folder.rpartition("=")[2] in buckets]
        return (
            self._scan(folders)
            if folders
            else create_local_df(self.spark, self.columns)
        )

    def advance_for(
        self,
        changes_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Apply ``transform`` to ``current_for(changes_df)`` and write just those rows, bucketed."""
        mode = "split" if self._current_parts() is None else "parts"
        updated_df = transform(self.current_for(changes_df))
        replace(self, partition_by=["is_current", _BUCKET_COLUMN])._write(
            updated_df, mode, label
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        if self.partition_by == "is_current":
            return rows
        bucket = when(col("is_current"), self._part()).otherwise("closed")
        return rows.withColumn(_BUCKET_COLUMN, bucket).hint("rebalance", _BUCKET_COLUMN)

    def _part(self) -> Column:
        num_buckets = lit(self.parts)
        return concat_ws("of", pmod(xxhash64(*self.keys), num_buckets), num_buckets)

    def _current_parts(self) -> list[str] | None:
        """Return the current rows' folders if all use the declared bucket count, else None."""
        active_loads = _loads_since_last(self.loads(), "replace", "advance", "split")
        if not active_loads or active_loads[0].mode != "split":
            return None
        folders = [
            path
            for path in chain(*self._live_folders(active_loads).values())
            if _CURRENT_PARTITION in path
        ]
        return (
            folders
            if all(path.endswith(f"of{self.parts}") for path in folders)
            else None
        )

    def _origin(self, loads: Sequence[Load]) -> dict[str, str]:
        is_current_replaced = any(load.mode in ("advance", "split") for load in loads)
        return dict.fromkeys(
            super()._origin(loads), "NOT is_current" if is_current_replaced else "true"
        )

    def _live_folders(self, active_loads: Sequence[Load]) -> dict[Load, list[str]]:
        folders = {}
        replaced = set()
        is_current_replaced = False
        for load in reversed(active_loads):
            pattern = "is_current=*" + (
                f"/{_BUCKET_COLUMN}=*" if load.mode in ("split", "parts") else ""
            )
            paths = filesystem.find(self.spark, load.path, pattern)
            names = {path.removeprefix(load.path) for path in paths}
            current_partitions = {
                name for name in names if name.startswith(_CURRENT_PARTITION)
            }
            stale_partitions = current_partitions if is_current_replaced else replaced
            folders[load] = [
                load.path + name for name in sorted(names - stale_partitions)
            ]
            is_current_replaced |= load.mode in ("advance", "split")
            if load.mode == "parts":
                replaced |= current_partitions
        return folders


def _loads_since_last(loads: Sequence[Load], *modes: str) -> Sequence[Load]:
    """Return the latest load with one of ``modes`` and all later loads, or all if none matches."""
    start_indices = [index for index, load in enumerate(loads) if load.mode in modes]
    return loads[max(start_indices, default=0) :]
