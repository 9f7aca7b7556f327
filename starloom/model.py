"""Feed, dimension and fact definitions. All loads take their column names from these."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

Columns = Mapping[str, str]
"""Column names and their Spark SQL types, in table order."""

Store = Callable[..., DataFrame]
"""Writes a DataFrame to shared storage and reads it back, truncating its lineage."""

DELIVERY_COLUMNS: Columns = {"file_name": "string", "landed_at": "timestamp_ntz"}
VALIDITY_COLUMNS: Columns = {
    "effective_from": "timestamp_ntz",
    "effective_to": "timestamp_ntz",
    "is_current": "boolean",
}


@dataclass(frozen=True, eq=False)
class Feed:
    """A source that delivers CSV files with a header row, named ``<name>_*.csv``.

    ``columns`` maps each CSV column to the type it is read as. A row is valid only if all of its
    ``keys`` are non-null.
    """

    name: str
    columns: Columns
    keys: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError(f"Feed {self.name} needs a key")
        self.require(*self.keys)

    def require(self, *column_names: str) -> None:
        """Raise ``ValueError`` if any of the given columns is missing from the feed."""
        missing = [name for name in column_names if name not in self.columns]
        if missing:
            raise ValueError(f"Feed {self.name} has no column {', '.join(missing)}")

    @property
    def text_columns(self) -> Columns:
        """The CSV columns as strings, before casting."""
        return dict.fromkeys(self.columns, "string")

    @property
    def raw_columns(self) -> Columns:
        """The raw archive schema: source file name, landing time and the unmodified CSV fields."""
        return {**DELIVERY_COLUMNS, **self.text_columns}


@dataclass(frozen=True, eq=False)
class Dimension:
    """An insert-only (SCD Type 0) dimension with one member per business key in its feed."""

    name: str
    surrogate_key: str
    feed: Feed

    @property
    def keys(self) -> list[str]:
        return list(self.feed.keys)

    @property
    def role(self) -> str:
        """The entity name used in reports: the surrogate key name without its ``_sk`` suffix."""
        return self.surrogate_key.removesuffix("_sk")

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.feed.columns if name not in self.feed.keys]

    @property
    def columns(self) -> Columns:
        return {self.surrogate_key: "bigint", **self.feed.columns}


@dataclass(frozen=True, eq=False)
class HistoryDimension(Dimension):
    """An SCD Type 2 dimension with one row per version, valid in ``[effective_from, effective_to)``.

    Only a change in a ``tracked`` column creates a new version. If a feed represents "unknown" as
    both null and a placeholder, set ``null_as`` to the placeholder so that switching between the
    two is not treated as a change. Rows with the same key and timestamp are deduplicated by keeping
    the greatest, ordered by ``precedence`` and then by the remaining attributes.

    Streaming loads partition the current rows by key into ``parts`` partitions and rewrite only
    those that a micro-batch changes. Use about one partition per few million members; the number
    can be changed later.
    """

    tracked: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    null_as: float | str | None = None
    parts: int = 16

    def __post_init__(self) -> None:
        if not self.tracked:
            raise ValueError(f"Dimension {self.name} needs a tracked column")
        self.feed.require(*self.tracked, *self.precedence)

    @property
    def untracked(self) -> list[str]:
        return [name for name in self.attributes if name not in self.tracked]

    @property
    def columns(self) -> Columns:
        return {**super().columns, **VALIDITY_COLUMNS}


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table whose feed contains the business keys of its ``dimensions`` under the same names.

    The dimension members and the ``details`` columns together define the grain. The ``values``
    columns hold the measures, which a later delivery may correct.

    ``partition_by`` may name the surrogate key of a small insert-only dimension. The table is then
    partitioned by that key, and a merge reads and writes only the partitions its batch affects.
    """

    name: str
    feed: Feed
    dimensions: tuple[Dimension, ...]
    details: tuple[str, ...]
    values: tuple[str, ...]
    partition_by: str | None = None

    def __post_init__(self) -> None:
        self.feed.require(*self.natural_grain, *self.values)
        if self.partition_by not in {
            None,
            *set(self.members) & set(self.surrogate_keys),
        }:
            raise ValueError(
                f"{self.partition_by} is not the key of an insert-only dimension"
            )

    @property
    def tables(self) -> tuple[Dimension | Fact, ...]:
        """All tables in the star schema, in load order."""
        return (*self.dimensions, self)

    @property
    def surrogate_keys(self) -> list[str]:
        return [dimension.surrogate_key for dimension in self.dimensions]

    @property
    def natural_grain(self) -> list[str]:
        """The natural key columns that identify a fact in the feed."""
        return [
            *(key for dimension in self.dimensions for key in dimension.keys),
            *self.details,
        ]

    @property
    def members(self) -> list[str]:
        """The key columns that identify a fact's dimension members across loads.

        SCD Type 2 dimensions use the business key, because each version gets a new surrogate key.
        """
        member_keys = [
            (
                dimension.keys
                if isinstance(dimension, HistoryDimension)
                else [dimension.surrogate_key]
            )
            for dimension in self.dimensions
        ]
        return [name for key_cols in member_keys for name in key_cols]

    @property
    def grain(self) -> list[str]:
        """The key columns that identify a fact across loads."""
        return [*self.members, *self.details]

    @property
    def columns(self) -> Columns:
        return {
            **dict.fromkeys(self.surrogate_keys, "bigint"),
            **{name: self.feed.columns[name] for name in (*self.details, *self.values)},
            "load_ts": "timestamp_ntz",
        }


DimensionRows = Mapping[Dimension, DataFrame]
"""Maps each dimension in a star schema to its DataFrame."""
