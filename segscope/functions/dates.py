"""Refresh windows: the profile period and the previous one.

A refresh ending on ``end`` covers ``years`` of history, so its window starts
on ``end - years + 1 day``.  The previous refresh ended ``months`` earlier, on
the last day of that month.  Spark's ``add_months`` clamps a day that does not
exist in the target month to that month's last day, which is the rule wanted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from segscope.spec import HISTORY_YEARS, REFRESH_MONTHS


def window_start(end: Column, years: int = HISTORY_YEARS) -> Column:
    return F.date_add(F.add_months(end, -12 * years), 1)


def previous_end(end: Column, months: int = REFRESH_MONTHS) -> Column:
    return F.last_day(F.add_months(end, -months))


def refresh_window_columns(
    end: Column, months: int = REFRESH_MONTHS, years: int = HISTORY_YEARS
) -> list[Column]:
    prev = previous_end(end, months)
    return [
        window_start(end, years).alias("period_start"),
        window_start(prev, years).alias("prev_period_start"),
        prev.alias("prev_period_end"),
    ]


def _shift_months(d: dt.date, months: int) -> dt.date:
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def previous_period_end(end: dt.date, months: int = REFRESH_MONTHS) -> dt.date:
    """Driver-side twin of :func:`previous_end`, for choosing a previous snapshot."""
    shifted = _shift_months(end, -months)
    return _shift_months(shifted.replace(day=1), 1) - dt.timedelta(days=1)


def period_start(end: dt.date, years: int = HISTORY_YEARS) -> dt.date:
    return _shift_months(end, -12 * years) + dt.timedelta(days=1)
