"""Spending forecasts against plain Python, and against repeating the last month."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from ledgerwise.operators.forecast import forecast_spending
from ledgerwise.plans import history
from tests.conftest import data_dir

CUT = dt.date(2025, 3, 1)
KIND = "ledger_id string, category string, month date, expenses decimal(28,2)"


def month(age):
    k = CUT.year * 12 + CUT.month - 1 - age
    return dt.date(k // 12, k % 12 + 1, 1)


def series(level, seed, ages=range(-6, 30)):
    rng = random.Random(seed)
    return {a: Decimal(round(100 * level(a) * rng.uniform(0.7, 1.3))) / 100 for a in ages}


def forecast(spark, spending):
    rows = [(b, c, month(a), -x) for (b, c), s in spending.items() for a, x in s.items()]
    return {(r.ledger_id, r.category, r.month): (r.spent, r.predicted) for r in forecast_spending(spark.createDataFrame(rows, KIND), CUT).collect()}


def test_level_series_get_the_median_of_a_span(spark):
    spending = {("a", f"c{i}"): series(lambda _: 50, i) for i in range(30)}
    spending |= {("a", "old"): {40: Decimal(9)}, ("b", "gaps"): {1: Decimal(8), 3: Decimal(4), 20: Decimal(5), -2: Decimal(7)}, ("b", "new"): {0: Decimal(3)}}
    found = forecast(spark, spending)
    assert len(found) == 6 * (len(spending) - 1) and not any(c == "new" for _, c, _ in found)

    def guess(s, n, end=1):
        return float(median(s.get(a, 0) for a in range(end, end + n)))

    steady = [s for (_, c), s in spending.items() if c.startswith("c")]
    def error(n):
        return median(abs(guess(s, n, 7) - float(s[a])) / guess(s, 12, 7) for s in steady for a in range(1, 7))

    best = min((12, 6, 3, 1), key=error)
    assert best != 1
    for (book, category), s in spending.items():
        for k in range(6) if category != "new" else ():
            spent, predicted = found[book, category, month(-k)]
            assert spent == s.get(-k, 0) and abs(predicted - guess(s, best)) < 1e-9


def test_seasons_are_seen_and_later_months_change_nothing(spark):
    spending = {("a", f"c{i}"): series(lambda a: 10 + 90 * (month(a).month % 2), i) for i in range(30)}
    found = forecast(spark, spending)
    for (book, category), s in spending.items():
        assert all(found[book, category, month(-k)][1] == float(s[12 - k]) for k in range(6))
    earlier = forecast(spark, {key: {a: x for a, x in s.items() if a > 0} for key, s in spending.items()})
    assert {k: v[1] for k, v in earlier.items()} == {k: v[1] for k, v in found.items()}
    assert all(v[0] == 0 for v in earlier.values())


def test_nothing_to_judge_or_to_forecast(spark):
    assert {v[1] for v in forecast(spark, {("a", "x"): {1: Decimal(5)}}).values()} == {0.0}
    assert forecast_spending(spark.createDataFrame([], KIND), CUT).count() == 0


def test_better_than_repeating_the_last_month(spark):
    cut = "2026-01-01"
    found = history.forecast_category_spending(spark, data_dir("sf0.01"), cut)
    totals = history.cashflow.expense_category_month_totals(history.kept_rows(spark, data_dir("sf0.01")))
    year = totals.where(F.col("month").between(F.add_months(F.lit(cut), -12), F.add_months(F.lit(cut), -1))).groupBy("ledger_id", "category").agg(
        F.collect_list("expenses").alias("year"), F.max_by("expenses", "month").alias("last"))
    rows = found.join(year.where(F.size("year") == 12), ["ledger_id", "category"]).collect()
    usual = [-float(median(r.year)) for r in rows]
    assert len(rows) >= 100
    ours = median(abs(r.predicted - float(r.spent)) / u for r, u in zip(rows, usual, strict=True))
    naive = median(abs(-float(r["last"]) - float(r.spent)) / u for r, u in zip(rows, usual, strict=True))
    print(len(rows), ours, naive)
    assert ours < naive
