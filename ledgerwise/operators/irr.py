"""Money-weighted annual return of each portfolio.

The rate ``r`` solves ``sum(amount * (1 + r) ** (-t / 365)) = 0`` over the
book's position cash flows, ``t`` in days from its first flow. Flows are
first summed per book and day in Spark (partial aggregation, so a busy book
shrinks before the shuffle); a book then holds at most one row per calendar
day of its history, whatever the number of positions, and a grouped Pandas
function finds the root on that bounded series.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions import as_date
from ledgerwise.operators.ingest import books_of_kind

LOWEST_RATE = -0.99
HIGHEST_RATE = 100.0
_GRID_POINTS = 2048
_BISECTIONS = 80

RESULT_SCHEMA = "ledger_id string, rate double"


def position_flows(positions: DataFrame, as_of: _dt.date | str | None) -> DataFrame:
    """Two flows per position opened by ``as_of`` with an opening amount:
    minus the opening amount on the opening day, then plus the closing amount
    on the closing day when it closed by ``as_of``, else plus the opening
    amount (valued at cost) on ``as_of``."""
    day = F.lit(as_date(as_of))
    held = positions.where(
        F.col("opening_date").isNotNull()
        & (F.col("opening_date") <= day)
        & F.col("amount_opening").isNotNull()
    )
    closed = (
        F.col("closing_date").isNotNull()
        & F.col("amount_closing").isNotNull()
        & (F.col("closing_date") <= day)
    )
    flows = F.array(
        F.struct(F.col("opening_date").alias("day"), (-F.col("amount_opening")).alias("amount")),
        F.struct(
            F.when(closed, F.col("closing_date")).otherwise(day).alias("day"),
            F.when(closed, F.col("amount_closing")).otherwise(F.col("amount_opening")).alias("amount"),
        ),
    )
    return held.select("ledger_id", F.explode(flows).alias("f")).select("ledger_id", "f.day", "f.amount")


def _root_nearest_zero(days: np.ndarray, amounts: np.ndarray) -> float | None:
    """The root of the discounted sum nearest 0 within the search range."""
    t = (days - days.min()) / 365.0
    lo, hi = np.log1p(LOWEST_RATE), np.log1p(HIGHEST_RATE)

    def npv(g: np.ndarray) -> np.ndarray:
        # g = log(1 + r); discount factor (1 + r) ** -t = exp(-t * g).
        return np.exp(-np.outer(g, t)) @ amounts

    grid = np.unique(np.concatenate([np.linspace(lo, hi, _GRID_POINTS), [0.0]]))
    values = npv(grid)
    zero_at = np.flatnonzero(values == 0.0)
    candidates = [float(np.expm1(grid[i])) for i in zero_at]
    change = np.flatnonzero(np.sign(values[:-1]) * np.sign(values[1:]) < 0)
    # Only the sign changes closest to r = 0 on either side can hold the
    # root nearest 0.
    below = change[grid[change + 1] <= 0.0]
    above = change[grid[change] >= 0.0]
    for pick in ([below[-1]] if below.size else []) + ([above[0]] if above.size else []):
        a, b = grid[pick], grid[pick + 1]
        fa = values[pick]
        for _ in range(_BISECTIONS):
            mid = 0.5 * (a + b)
            fm = npv(np.array([mid]))[0]
            if fm == 0.0:
                a = b = mid
                break
            if np.sign(fm) == np.sign(fa):
                a, fa = mid, fm
            else:
                b = mid
        candidates.append(float(np.expm1(0.5 * (a + b))))
    if not candidates:
        return None
    return min(candidates, key=abs)


def _solve_book(pdf: pd.DataFrame) -> pd.DataFrame:
    days = pd.to_datetime(pdf["day"]).to_numpy("datetime64[D]").astype(np.int64).astype(float)
    exact_total = sum(pdf["amount"])
    if exact_total == 0:
        # Flows summing to exactly zero make r = 0 a root, the one nearest 0.
        rate: float | None = 0.0
    else:
        rate = _root_nearest_zero(days, pdf["amount"].astype(float).to_numpy())
    return pd.DataFrame({"ledger_id": [pdf["ledger_id"].iloc[0]], "rate": [rate]})


def money_weighted_return(positions: DataFrame, books: DataFrame, as_of: _dt.date | str | None) -> DataFrame:
    """One row per portfolio: its number of flows and its money-weighted rate
    (NULL without flows or without a root in [-0.99, 100])."""
    flows = position_flows(positions, as_of)
    daily = flows.groupBy("ledger_id", "day").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")
    )
    counts = daily.groupBy("ledger_id").agg(F.sum("n").alias("n_flows"))
    rates = daily.select("ledger_id", "day", "amount").groupBy("ledger_id").applyInPandas(
        _solve_book, RESULT_SCHEMA
    )
    return (
        books_of_kind(books, "positions")
        .join(counts, "ledger_id", "left")
        .join(rates, "ledger_id", "left")
        .select(
            "ledger_id",
            F.coalesce(F.col("n_flows"), F.lit(0)).cast("bigint").alias("n_flows"),
            "rate",
        )
    )
