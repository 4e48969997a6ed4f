"""Column expressions for sums, signs and money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum0(c: Column | str) -> Column:
    """Sum that skips NULLs and gives 0 when nothing is left, as spreadsheets do.

    The sum of decimal(18,2) money is decimal(28,2); coalescing with an
    integer zero keeps that type.
    """
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def expense_part(amount: Column | str) -> Column:
    """The amount when it is an expense (below zero), else NULL."""
    a = _col(amount)
    return F.when(a < 0, a)


def signed_amount(amount: Column | str, is_income: Column) -> Column:
    """Typed amount for income, its negation for an expense.

    A typed negative expense therefore becomes positive, as the entry form does.
    """
    a = _col(amount)
    return F.when(is_income, a).otherwise(-a)


def format_money(value: Column | str, symbol: Column | str) -> Column:
    """Currency symbol, then the value rounded half-even to whole units with
    thousands grouped and the minus after the symbol: ``€1,260``, ``$-250``.

    Decimal money has no negative zero, so a value that rounds to zero
    prints as ``0``.
    """
    return F.concat(_col(symbol), F.format_number(F.bround(_col(value), 0), 0))


def format_fixed(value: Column | str, decimals: int) -> Column:
    """An exact decimal rounded half-even to so many decimals, ungrouped: ``-1260.5``.

    Decimals have no negative zero, so what rounds to zero prints without a minus."""
    return F.bround(_col(value), decimals).cast(f"decimal(38,{decimals})").cast("string")


def format_pct(value: Column | str) -> Column:
    """Percentage text with exactly one decimal, rounded half-even: ``12.5%``.

    ``bround`` rounds first, because ``format_string`` on a double rounds
    half-up; a value that rounds to zero prints as ``0.0%``, never ``-0.0%``.
    Any finite double is accepted, however large.
    """
    v = F.bround(_col(value), 1)
    v = F.when(v == 0, F.lit(0.0)).otherwise(v)
    return F.when(v.isNotNull(), F.concat(F.format_string("%.1f", v), F.lit("%")))


def mask_factor(salt: str, key: Column | str) -> Column:
    """A stable pseudo-random factor in [0, 1) for each key.

    The first 32 bits of ``md5(salt:key)`` divided by 2^32: the same salt and key
    give the same factor on every run and partitioning, and any engine with
    md5 computes the same factor.
    """
    digest = F.md5(F.concat_ws(":", F.lit(salt), _col(key).cast("string")))
    high = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return high / F.lit(4294967296.0)
