"""Helpers for timezone-naive timestamps (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``lit`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    expr,
    lit,
    make_date,
    month,
    unix_micros,
    when,
)

_EPOCH = "1970-01-01"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def moment(timestamp: datetime | str | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(None if timestamp is None else str(timestamp)).cast("timestamp_ntz")


def min_timestamp() -> Column:
    """Return a sentinel timestamp earlier than any in the data."""
    return moment("-100000-01-01")


def max_timestamp() -> Column:
    """Return a sentinel timestamp later than any in the data, for comparing open-ended ranges."""
    return moment("+100000-01-01")


def whole_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return min_timestamp() + (timestamp - min_timestamp()).cast("bigint").cast(
        "interval second"
    )


def reverse_time_key(timestamp: Column) -> Column:
    """Return a sort key that is larger for earlier timestamps, for mixed-direction ordering."""
    return max_timestamp() - timestamp


def to_utc(instant: Column) -> Column:
    """Convert a timezone-aware timestamp, such as a file's modification time, to naive UTC."""
    return moment(_EPOCH) + unix_micros(instant) * expr(_MICROSECOND)


def epoch_microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to integer microseconds since the Unix epoch."""
    return call_function("div", timestamp - moment(_EPOCH), expr(_MICROSECOND))


def mid_year(year: Column) -> Column:
    """Return midnight on 1 July, the default event time when only the year is known."""
    july_first = make_date(year, lit(7), lit(1))
    return when(year.between(1, 9999), july_first.cast("timestamp_ntz"))


def month_number(timestamp: Column) -> Column:
    """Return a sequential month index, for counting months and generating month ranges."""
    return F.year(timestamp) * 12 + month(timestamp) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index from ``month_number``."""
    return add_months(lit("0001-01-01").cast("date"), month_index - 12)
