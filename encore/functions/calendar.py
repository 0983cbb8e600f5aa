"""Epoch conversion and calendar parts, independent of the session time zone.

Start times are ``timestamp_ntz`` values holding UTC wall-clock time in whole
seconds. Every part below is computed on that wall-clock value, so the result
never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.util import as_column

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ms_to_time(ts) -> Column:
    """Epoch milliseconds to a ``timestamp_ntz``: epoch plus ``ts div 1000`` seconds.

    The division is integral (truncating), so milliseconds are dropped rather
    than rounded.
    """
    seconds = F.call_function("div", as_column(ts), F.lit(1000))
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def hour_of(t) -> Column:
    """Hour of day, 0-23."""
    return F.hour(as_column(t))


def iso_week(t) -> Column:
    """ISO 8601 week number (2018-12-31 is week 1)."""
    return F.weekofyear(as_column(t))


def weekday_from_sunday(t) -> Column:
    """Weekday with Sunday 0 through Saturday 6."""
    return F.dayofweek(as_column(t)) - 1


def calendar_columns(t, prefix: str = "") -> list[Column]:
    """hour, day, week, month, year and weekday columns of a time column.

    ``year`` is the calendar year, stored beside the ISO week as the time
    dimension does (2018-12-31 is week 1 of year 2018).
    """
    c = as_column(t)
    return [
        hour_of(c).alias(f"{prefix}hour"),
        F.dayofmonth(c).alias(f"{prefix}day"),
        iso_week(c).alias(f"{prefix}week"),
        F.month(c).alias(f"{prefix}month"),
        F.year(c).alias(f"{prefix}year"),
        weekday_from_sunday(c).alias(f"{prefix}weekday"),
    ]
