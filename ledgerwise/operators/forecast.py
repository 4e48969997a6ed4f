"""Forecasts of monthly spending, with the method chosen on months held back.

A series is what one book spends on one category a month. Every method
predicts a month from earlier ones: a repeat of the last month, the median of
the last few, or the same month a year before. Each first predicts the
``AHEAD`` months before the cut from those before them, and the method with
the smallest median error there makes the forecast. Movements after the
cut are only shown next to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions import month_number

AHEAD = 6
YEAR = 12
# The numbers of months whose median is tried; the first wins a tie, and also where no series can be judged.
SPANS = (12, 6, 3, 1)


def _median(values: Column) -> Column:
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _before(end: int, n: int) -> Column:
    """Spending in the ``n`` months up to ``end`` months before the cut."""
    return F.transform(F.sequence(F.lit(end), F.lit(end + n - 1)), lambda age: F.coalesce(F.col("by_age")[age], F.lit(0.0)))


def _at(age: int) -> Column:
    return F.coalesce(F.col("by_age")[F.lit(age)], F.lit(0.0))


def _methods(end: int, age: int) -> Column:
    """What each method says about the month ``age`` months before the cut, from those up to ``end``."""
    guesses = [_median(_before(end, n)) for n in SPANS] + [_at(age + YEAR)]
    return F.array(*(F.greatest(g, F.lit(0.0)) for g in guesses))


def forecast_spending(expenses: DataFrame, cut: dt.date | str) -> DataFrame:
    """Spending on each category of a book in the ``AHEAD`` months from ``cut`` on, a month's first day.

    ``expenses`` has one row per book, category and month with expenses, as negative sums. Series
    that start at the cut or later have no forecast. A month without expenses counts as 0.
    """
    cut = F.lit(str(cut)).cast("date")
    age = (month_number(cut) - month_number("month")).cast("int")
    spent = expenses.select("ledger_id", "category", age.alias("age"), (-F.col("expenses")).cast("decimal(28,2)").alias("spent"))
    # Older months only show that a series exists, so a series stays small however long its history.
    used = F.when((F.col("age") > -AHEAD) & (F.col("age") <= AHEAD + YEAR), F.struct("age", "spent"))
    series = spent.groupBy("ledger_id", "category").agg(
        F.map_from_entries(F.collect_list(used)).alias("exact"), F.max("age").alias("oldest")
    ).where("oldest > 0").withColumn("by_age", F.transform_values("exact", lambda _, x: x.cast("double")))

    # Months held back: judged like the forecast, relative to the median of the year before them.
    steady = F.forall(F.sequence(F.lit(AHEAD + 1), F.lit(AHEAD + YEAR)), lambda a: F.col("by_age")[a] > 0)
    held_back = F.array(*(F.struct(_at(a).alias("spent"), _methods(AHEAD + 1, a).alias("guesses")) for a in range(1, AHEAD + 1)))
    judged = series.where(steady).select(_median(_before(AHEAD + 1, YEAR)).alias("usual"), F.explode(held_back).alias("h"))
    errors = judged.select(F.posexplode("h.guesses").alias("method", "guess"), "h.spent", "usual")
    scores = errors.groupBy("method").agg(F.percentile_approx(F.abs(F.col("guess") - F.col("spent")) / F.col("usual"), 0.5, 10000).alias("error"))
    # One row, whatever the input.
    best = scores.agg(F.coalesce(F.min(F.struct("error", "method"))["method"], F.lit(0)).alias("method"))

    ahead = F.array(*(
        F.struct(F.lit(k).alias("k"), F.coalesce(F.col("exact")[F.lit(-k)], F.lit(0)).cast("decimal(28,2)").alias("spent"), _methods(1, -k).alias("guesses"))
        for k in range(AHEAD)))
    guesses = series.select("ledger_id", "category", F.explode(ahead).alias("m")).select(
        "ledger_id", "category", F.add_months(cut, F.col("m.k")).alias("month"), "m.spent", F.posexplode("m.guesses").alias("method", "predicted"))
    return guesses.join(F.broadcast(best), "method").select("ledger_id", "category", "month", "spent", "predicted")
