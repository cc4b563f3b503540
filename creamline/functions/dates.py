"""Calendar arithmetic for the reporting periods.

``months_back_rolling`` keeps the day number and lets it roll forward into the
next month (31 May minus 3 months = 3 March). It bounds the window in which a
centre counts as current.

All helpers accept Python dates or date columns, so one formula serves a
single as-of date and a column of as-of dates.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = Column | str | dt.date


def as_date_col(d: DateLike) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, dt.date):
        return F.lit(d)
    return F.col(d)


def month_start(d: DateLike) -> Column:
    return F.trunc(as_date_col(d), "MM").cast("date")


def month_length(d: DateLike) -> Column:
    return F.dayofmonth(F.last_day(as_date_col(d)))


def months_back_rolling(d: DateLike, months: int) -> Column:
    c = as_date_col(d)
    return F.date_add(F.add_months(month_start(c), -months), F.dayofmonth(c) - 1)


def utc_date(ts: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def ym_index(yr: Column, mth: Column) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return yr * 12 + (mth - 1)


def ym_number(yr: Column, mth: Column) -> Column:
    """yyyymm as an integer, e.g. 202506."""
    return yr * 100 + mth


def py_month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def py_add_months(d: dt.date, months: int) -> dt.date:
    """Python twin of add_months: move whole months, clamp the day."""
    m = d.month - 1 + months
    y = d.year + m // 12
    m = m % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def py_prev_month(yr: int, mth: int, back: int = 1) -> tuple[int, int]:
    m = yr * 12 + (mth - 1) - back
    return m // 12, m % 12 + 1


def within_months(df, lo: dt.date, hi: dt.date | None = None):
    """Rows of ``df`` whose month lies in [month of lo, month of hi].

    Tables partitioned by ``yr, mth`` get the filter on those columns, which
    prunes whole partitions at the scan; other frames are returned as is
    (callers still filter on the date itself).
    """
    if "yr" not in df.columns or "mth" not in df.columns:
        return df
    ym = F.col("yr") * 100 + F.col("mth")
    cond = ym >= F.lit(lo.year * 100 + lo.month)
    if hi is not None:
        cond = cond & (ym <= F.lit(hi.year * 100 + hi.month))
    return df.filter(cond)
