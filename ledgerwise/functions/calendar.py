"""Calendar-month expressions: buckets, labels and "this month" tests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: Column | str) -> Column:
    """First day of the date's month (the month bucket)."""
    return F.trunc(_col(d), "month")


def month_end(d: Column | str) -> Column:
    return F.last_day(_col(d))


def month_label(d: Column | str) -> Column:
    """``yyyy-MM`` text of the date's month."""
    return F.date_format(_col(d), "yyyy-MM")


def month_number(d: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    c = _col(d)
    return F.year(c) * 12 + F.month(c) - 1


def as_date(value: _dt.date | str | None) -> _dt.date:
    """A report day: a date, an ISO text, or None for today."""
    if value is None:
        return _dt.date.today()
    if isinstance(value, str):
        return _dt.date.fromisoformat(value)
    return value


def month_bounds(as_of: _dt.date | str | None, months_back: int = 0) -> tuple[_dt.date, _dt.date]:
    """First day of as_of's month (shifted back by ``months_back``) and of the next.

    Computed on the driver once per query, so the filter is a plain date
    range that Catalyst folds and can push to the scan.
    """
    day = as_date(as_of)
    index = day.year * 12 + day.month - 1 - months_back
    start = _dt.date(index // 12, index % 12 + 1, 1)
    nxt = index + 1
    end = _dt.date(nxt // 12, nxt % 12 + 1, 1)
    return start, end


def in_month(d: Column | str, as_of: _dt.date | str | None, months_back: int = 0) -> Column:
    """The date lies in the calendar month of ``as_of`` (any day of it)."""
    start, end = month_bounds(as_of, months_back)
    c = _col(d)
    return (c >= F.lit(start)) & (c < F.lit(end))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
