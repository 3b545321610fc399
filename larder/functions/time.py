"""Time-of-day expressions on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut_to_second(ts: Column) -> Column:
    """Drop the fraction of a second (never rounds up); null stays null."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def time_of_day(ts: Column) -> Column:
    """``HH:mm:ss`` text of a timestamp."""
    return F.date_format(ts, "HH:mm:ss")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day (as smallint), time of day and calendar date of ``ts``."""
    return {
        "year": F.year(ts).cast("smallint"),
        "month": F.month(ts).cast("smallint"),
        "day": F.dayofmonth(ts).cast("smallint"),
        "time": time_of_day(ts),
        "date": F.to_date(ts),
    }
