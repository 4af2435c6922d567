"""Date arithmetic that does not depend on the session's time zone or locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    get,
    lit,
    make_date,
    month,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

from zoneload.config import MONTH_NAMES

_SECONDS_PER_DAY = 86_400


def month_name(day: Column) -> Column:
    """Return the full English month name for a date."""
    # Avoid element_at: Spark treats it as non-nullable on a literal array, so a null date would get a month name.
    return get(lit(list(MONTH_NAMES)), month(day) - 1)


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def to_month_index(day: Column) -> Column:
    """Convert a date to its month index: ``year * 12 + month - 1``."""
    return year(day) * 12 + month(day) - 1


def from_month_index(month_index: Column) -> Column:
    """Convert a month index to the first day of that month."""
    return make_date(
        floor(month_index / 12).cast("int"), (month_index % 12 + 1).cast("int"), lit(1)
    )


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * _SECONDS_PER_DAY)
