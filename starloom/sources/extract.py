"""Read a warehouse extract: a folder of plain Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.columns import to_ddl
from starloom.model import Columns, Dimension, DimensionRows, Fact, Feed
from starloom.operators.conform import conform
from starloom.operators.star import Star
from starloom.sources import filesystem
from starloom.sources.deliveries import LISTING_COLUMNS
from starloom.sources.lake import LEDGER, Lake
from starloom.sources.ledger import LEDGER_COLUMNS, is_latest_pending
from starloom.sources.uploads import UPLOAD_COLUMNS


@dataclass(frozen=True, eq=False)
class Extract:
    """Read-only access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            filesystem.literal(self.path(name))
        )

    def raw(self, feed: Feed) -> DataFrame:
        """Read all of the feed's delivered rows as strings."""
        return self.table(f"raw_{feed.name}", feed.raw_columns)

    def typed(self, feed: Feed) -> DataFrame:
        """Read all of the feed's delivered rows, cast to its schema."""
        return conform(self.raw(feed), feed)

    def newest_waiting(self, feed: Feed) -> DataFrame:
        """Read the typed rows of the feed's latest pending file, or no rows if none is pending."""
        return self.typed(feed).where(
            is_latest_pending(self.listing(), self.ledger(), feed)
        )

    def listing(self) -> DataFrame:
        """Read the file listing of the raw folder."""
        return self.table("batch_files", LISTING_COLUMNS)

    def ledger(self) -> DataFrame:
        return self.table(LEDGER, LEDGER_COLUMNS)

    def uploads(self) -> DataFrame:
        """Read the small, unparsed CSV uploads, one file per row."""
        return self.table("csv_uploads", UPLOAD_COLUMNS)

    def gold(self, spec: Dimension | Fact) -> DataFrame:
        return self.table(spec.name, spec.columns)

    def dimensions(self, spec: Fact) -> DimensionRows:
        return {dimension: self.gold(dimension) for dimension in spec.dimensions}

    def star(self, spec: Fact, *dimensions: Dimension) -> Star:
        """Build a Star from the fact table and the given ``dimensions`` (all by default)."""
        return Star(
            self.gold(spec),
            {dim: self.gold(dim) for dim in dimensions or spec.dimensions},
        )

    def new_lake(self, *tables: Dimension | Fact, ledger: bool = False) -> Lake:
        """Create a lake in shared scratch space, seeded with the given tables from this extract."""
        table_names = [spec.name for spec in tables] + ([LEDGER] if ledger else [])
        origins = {name: self.path(name) for name in table_names}
        return Lake(self.spark, filesystem.new_work_path(self.spark), origins)
