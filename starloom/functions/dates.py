"""Conversions from epoch seconds to UTC dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_epoch_day(seconds_col: str) -> Column:
    """Convert epoch seconds to whole days since 1970-01-01."""
    return F.floor(F.col(seconds_col) / SECONDS_PER_DAY).try_cast("int")


def to_utc_date(seconds_col: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(to_epoch_day(seconds_col))


def to_week_start(seconds_col: str) -> Column:
    """Truncate epoch seconds to the Monday of the UTC week."""
    return F.trunc(to_utc_date(seconds_col), "week")


def to_month_start(seconds_col: str) -> Column:
    """Truncate epoch seconds to the first day of the UTC month."""
    return F.trunc(to_utc_date(seconds_col), "month")
