"""Calendar parts of dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(c) -> Column:
    """Month of year, 1 to 12; NULL for a NULL date."""
    return F.month(_col(c))


def weekday_of(c) -> Column:
    """Day of week with Sunday = 1 through Saturday = 7."""
    return F.dayofweek(_col(c))


def month_start(c) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def hour_start(c) -> Column:
    """The timestamp truncated to its hour in UTC, whatever the session zone."""
    seconds = F.unix_seconds(_col(c))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
