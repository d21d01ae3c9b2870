"""Partition stamp (year, month, date) of a daily snapshot.

The stamp takes midnight at the start of the run date as wall-clock time in the
session zone, converts that instant to the reporting zone and keeps its
wall-clock date. With a UTC session and a Los Angeles report zone this is the
day before the run date; year and month come from the shifted date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SESSION_TZ = "UTC"
DEFAULT_REPORT_TZ = "America/Los_Angeles"


def as_of_column(as_of: dt.date | str | Column | None) -> Column:
    """A date column for the run date; None means today's UTC date."""
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if as_of is None:
        as_of = today_utc()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(str(as_of)).cast("date")


def today_utc() -> dt.date:
    """Today's date in UTC, the default run date."""
    return dt.datetime.now(dt.timezone.utc).date()


def snapshot_date(as_of: dt.date | str | Column | None,
                  session_tz: str = DEFAULT_SESSION_TZ,
                  report_tz: str = DEFAULT_REPORT_TZ) -> Column:
    """The snapshot ``date`` column: run-date midnight in ``session_tz`` seen in ``report_tz``."""
    midnight = as_of_column(as_of).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.lit(session_tz), F.lit(report_tz), midnight))


def snapshot_stamp_columns(as_of: dt.date | str | Column | None,
                           session_tz: str = DEFAULT_SESSION_TZ,
                           report_tz: str = DEFAULT_REPORT_TZ) -> list[Column]:
    """``year`` (bigint), ``month`` (bigint) and ``date`` (date) columns for a snapshot."""
    day = snapshot_date(as_of, session_tz, report_tz)
    return [
        F.year(day).cast("bigint").alias("year"),
        F.month(day).cast("bigint").alias("month"),
        day.alias("date"),
    ]
