"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINUTE_US = 60_000_000
_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def _micros(col: Column | str) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def utc_day(col: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(_micros(col) / F.lit(_DAY_US)).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(_micros(col) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def ceil_minute(col: Column | str) -> Column:
    """Timestamp rounded up to a whole minute (unchanged when already whole)."""
    return F.timestamp_micros(F.ceil(_micros(col) / F.lit(_MINUTE_US)) * F.lit(_MINUTE_US))


def epoch_minutes(col: Column | str) -> Column:
    """Whole minutes since the epoch (floor)."""
    return F.floor(_micros(col) / F.lit(_MINUTE_US)).cast("long")
