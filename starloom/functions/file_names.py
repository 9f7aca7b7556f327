"""Extract the feed and write timestamp from source file names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, when

from starloom.model import Feed

# dd-MM-yyyy_HH_mm directly before the final .csv.
_TIMESTAMPED_NAME = r"(?s)\A.*(\d\d)-(\d\d)-(?!0000)(\d{4})_(\d\d)_(\d\d)\.csv\z"


def matches_feed(file_name: Column, feed: Feed) -> Column:
    """Check whether the file name matches ``<feed>_*.csv`` (case-sensitive)."""
    return file_name.startswith(f"{feed.name}_") & file_name.endswith(".csv")


def feed_name(file_name: Column, feeds: Iterable[Feed]) -> Column:
    """Return the name of the first feed that matches the file, or null if none does."""
    return coalesce(*(when(matches_feed(file_name, feed), feed.name) for feed in feeds))


def written_at(file_name: Column) -> Column:
    """Parse the timestamp in the file name; null if it is missing or invalid."""
    iso_time = regexp_replace(file_name, _TIMESTAMPED_NAME, "$3-$2-$1 $4:$5:00")
    return when(file_name.rlike(_TIMESTAMPED_NAME), iso_time.try_cast("timestamp_ntz"))
