"""Layout of a data lake's zones and tables under one base path."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import overload

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.functions.file_names import matches_feed
from starloom.model import (
    Columns,
    Dimension,
    DimensionRows,
    Fact,
    Feed,
    HistoryDimension,
)
from starloom.operators.star import Star
from starloom.sources import filesystem
from starloom.sources.deliveries import list_deliveries, read_deliveries
from starloom.sources.ledger import LEDGER_COLUMNS
from starloom.sources.tables import HistoryTable, PartitionedTable, Table

LEDGER = "processed_files"
# Unlike gold tables, tables in these zones can be read without a spec.
AUXILIARY_ZONES = ("silver", "marts", "quarantine", "checks", "control", "models")


@dataclass(frozen=True, eq=False)
class Lake:
    """Raw files and the tables derived from them, organized into zones under ``base_path``:

    ``raw``         immutable CSV deliveries
    ``uploads``     many small CSV files, pending or archived
    ``silver``      typed copies of deliveries
    ``gold``        dimensions and facts
    ``marts``       derived tables for downstream consumers
    ``quarantine``  rows and files rejected by a job
    ``checks``      results of checks, inspections and repairs
    ``control``     the ledger, journals and stream checkpoints
    ``models``      trained models

    ``origins`` maps table names to existing Parquet data that seeds those tables. Use it to migrate
    a warehouse, or test a job against one, without copying or modifying it. ``inventory`` is a
    listing of the raw folder (``file_name``, ``modified_at``), if the storage system provides one.
    """

    spark: SparkSession
    base_path: str
    origins: Mapping[str, str] = field(default_factory=dict)
    inventory: DataFrame | None = None

    def path(self, *segments: str) -> str:
        return "/".join([self.base_path.rstrip("/"), *segments])

    @property
    def raw_folder(self) -> str:
        return self.path("raw")

    def listing(self, feed: Feed | None = None) -> DataFrame:
        """List the deliveries in the raw folder, optionally for one feed."""
        if self.inventory is None:
            return list_deliveries(self.spark, self.raw_folder, feed)
        return self.inventory.where(
            matches_feed(col("file_name"), feed) if feed else lit(True)
        )

    def raw(self, feed: Feed) -> DataFrame:
        """Read all of the feed's delivered rows as strings."""
        return read_deliveries(self.spark, self.raw_folder, feed)

    def table(
        self,
        zone: str,
        name: str,
        columns: Columns | None = None,
        partition_by: str | None = None,
    ) -> Table:
        table_cls = Table if partition_by is None else PartitionedTable
        return table_cls(self.spark, self.path(zone, name), columns, partition_by)

    def ledger(self) -> Table:
        """Return the ledger table, which has one row per processed file."""
        path = self.path("control", LEDGER)
        return Table(self.spark, path, LEDGER_COLUMNS, origin=self.origins.get(LEDGER))

    def snapshot(self, feed: Feed) -> Table:
        """Return the silver table holding the typed rows of the feed's last loaded file."""
        return self.table("silver", f"{feed.name}_snapshot", feed.columns)

    @overload
    def gold(self, spec: HistoryDimension) -> HistoryTable: ...

    @overload
    def gold(self, spec: Dimension | Fact) -> Table: ...

    def gold(self, spec: Dimension | Fact) -> Table:
        """Return the gold table for a dimension or fact spec."""
        path = self.path("gold", spec.name)
        origin = self.origins.get(spec.name)
        if isinstance(spec, HistoryDimension):
            layout = {"keys": spec.keys, "parts": spec.parts}
            return HistoryTable(self.spark, path, spec.columns, origin=origin, **layout)
        if isinstance(spec, Fact) and spec.partition_by is not None:
            return PartitionedTable(
                self.spark, path, spec.columns, spec.partition_by, origin
            )
        return Table(self.spark, path, spec.columns, origin=origin)

    def quarantine(self, name: str) -> Table:
        return self.table("quarantine", name)

    def dimensions(self, spec: Fact) -> DimensionRows:
        """Read the dimensions of a fact table. Fails if any has never been loaded."""
        return {dimension: self.gold(dimension).read() for dimension in spec.dimensions}

    def star(self, spec: Fact) -> Star:
        return Star(self.gold(spec).read(), self.dimensions(spec))

    def tables_in(self, *zones: str) -> list[Table]:
        """Discover the tables stored in ``zones`` and return them without declared schemas."""
        return [
            self.table(
                zone, path.rpartition("/")[2], partition_by=self._partition_column(path)
            )
            for zone in zones
            for path in filesystem.find(self.spark, self.path(zone), "*")
        ]

    def _partition_column(self, path: str) -> str | None:
        partition_paths = filesystem.find(self.spark, path, "load=*/*=*")
        return (
            partition_paths[-1].rpartition("/")[2].partition("=")[0]
            if partition_paths
            else None
        )
