"""Investment return expressions: earnings, ROI, holding period, annual rate.

Ratios are doubles. A metric is NULL when an input is NULL, a divisor is zero,
the amount ratio is negative or the result is not finite, so no expression
divides by zero under ANSI mode or leaks NaN and infinity into a report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def is_active(closing_date: Column | str) -> Column:
    """A position is open while it has no closing date; the amount is ignored."""
    return _col(closing_date).isNull()


def earnings(opening: Column | str, closing: Column | str) -> Column:
    return _col(closing) - _col(opening)


def roi(opening: Column | str, closing: Column | str) -> Column:
    """Earnings as a fraction of the opening amount."""
    o = _col(opening).cast("double")
    c = _col(closing).cast("double")
    return _finite(F.when(o != 0, (c - o) / o))


def months_held(opening_date: Column | str, closing_date: Column | str) -> Column:
    """Whole days held divided by 30: the 30-day months of a 360-day year."""
    return F.datediff(_col(closing_date), _col(opening_date)).cast("double") / F.lit(30.0)


def annual_rate(opening: Column | str, closing: Column | str, months: Column) -> Column:
    """(closing / opening) ^ (12 / months) - 1."""
    o = _col(opening).cast("double")
    c = _col(closing).cast("double")
    ratio = F.when(o != 0, c / o)
    ok = ratio.isNotNull() & (ratio >= 0) & months.isNotNull() & (months != 0)
    return _finite(F.when(ok, F.pow(ratio, F.lit(12.0) / months) - F.lit(1.0)))
