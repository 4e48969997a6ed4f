"""Cash reports over the clean ledger, for every book at once.

Every aggregate is keyed by ``ledger_id``: amounts are in each book's own
currency and are never added across books. Aggregations are plain
``groupBy``/``agg`` on built-in functions, so Spark plans them as partial
aggregation before the shuffle and a hot book shrinks to one row per task
before it moves. Windows only ever run over already aggregated months.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions import (
    expense_part,
    in_month,
    month_end,
    month_label,
    month_number,
    month_start,
    sum0,
)
from ledgerwise.operators.ingest import books_of_kind

DEFAULT_RECURRENT = (True, False)
DEFAULT_INCLUDE = (True,)

# The type of summed money, also where rows were summed before.
TOTAL = "decimal(28,2)"


def _isin(col: str, values: Iterable[bool]) -> F.Column:
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(col).isin(values)


def flag_filter(
    ledger: DataFrame,
    recurrent: Iterable[bool] = DEFAULT_RECURRENT,
    include: Iterable[bool] = DEFAULT_INCLUDE,
) -> DataFrame:
    """Rows whose recurrent and include flags both lie in the chosen sets.

    A NULL flag is in no set, so such rows never pass; an empty set passes
    nothing.
    """
    return ledger.where(_isin("is_recurrent", recurrent) & _isin("is_included", include))


def rows_in_month(ledger: DataFrame, as_of: _dt.date | str | None, months_back: int = 0) -> DataFrame:
    """Rows dated in the calendar month of ``as_of`` (later days included)."""
    return ledger.where(in_month("txn_date", as_of, months_back))


def expense_rows(ledger: DataFrame) -> DataFrame:
    """Rows whose amount is below zero, judged row by row."""
    return ledger.where(F.col("amount") < 0)


def month_headline(
    kept: DataFrame, books: DataFrame, as_of: _dt.date | str | None, months_back: int = 0
) -> DataFrame:
    """Spending (positive) and balance of each cash book in one calendar month.

    Refunds never reduce spending; a book with no rows in the month gets 0
    and 0. Uncategorised rows count.
    """
    month_rows = rows_in_month(kept, as_of, months_back)
    sums = month_rows.groupBy("ledger_id").agg(
        F.sum(expense_part("amount")).alias("_neg"),
        F.sum("amount").alias("_net"),
    )
    return books_of_kind(books, "cash").join(sums, "ledger_id", "left").select(
        "ledger_id",
        (-F.coalesce(F.col("_neg"), F.lit(0))).cast(TOTAL).alias("spent"),
        F.coalesce(F.col("_net"), F.lit(0)).cast(TOTAL).alias("balance"),
    )


def dated(kept: DataFrame) -> DataFrame:
    return kept.where(F.col("txn_date").isNotNull())


def month_sums(kept: DataFrame) -> DataFrame:
    """Dated rows summed by book, month and whether they are expenses.

    The sums have the columns of rows dated on the first of their month, so month reports
    give the same for them as for the rows.
    """
    sums = dated(kept).groupBy("ledger_id", month_start("txn_date").alias("txn_date"), (F.col("amount") < 0).alias("_expense"))
    return sums.agg(F.sum("amount").alias("amount")).drop("_expense")


def monthly_balance(kept: DataFrame) -> DataFrame:
    """Net per book and month that has rows, uncategorised rows included."""
    return (
        dated(kept)
        .groupBy("ledger_id", month_start("txn_date").alias("month"))
        .agg(sum0("amount").cast(TOTAL).alias("net"))
    )


def monthly_net_series(kept: DataFrame) -> DataFrame:
    """Net per book for every month from its first to its last, gaps as 0.

    Each observed month also yields the empty months up to the next one, so
    the sheets are read once and nothing is joined back.
    """
    following = F.lead("month").over(Window.partitionBy("ledger_id").orderBy("month"))
    observed = monthly_balance(kept).withColumn("_next", following)
    last = F.coalesce(F.add_months("_next", -1), F.col("month"))
    months = F.posexplode(F.sequence("month", last, F.expr("INTERVAL 1 MONTH"))).alias("_gap", "month")
    return observed.select("ledger_id", "net", months).select(
        "ledger_id",
        "month",
        month_label("month").alias("month_label"),
        F.when(F.col("_gap") == 0, F.col("net")).otherwise(F.lit(0)).alias("net"),
    )


def monthly_spending(kept: DataFrame) -> DataFrame:
    """Spending (positive) and balance per book for every month of ``monthly_net_series``."""
    spent = dated(expense_rows(kept)).groupBy("ledger_id", month_start("txn_date").alias("month")).agg((-F.sum("amount")).alias("spent"))
    return monthly_net_series(kept).join(spent, ["ledger_id", "month"], "left").select(
        "ledger_id", "month", F.coalesce("spent", F.lit(0)).alias("spent"), F.col("net").alias("balance"))


def monthly_net_by_include(ledger: DataFrame) -> DataFrame:
    """Net per book, month end and include flag, over rows with both flags set."""
    rows = ledger.where(
        F.col("is_recurrent").isNotNull() & F.col("is_included").isNotNull() & F.col("txn_date").isNotNull()
    )
    return rows.groupBy(
        "ledger_id", month_end("txn_date").alias("month_end"), "is_included"
    ).agg(sum0("amount").alias("net"))


def _categorised(kept: DataFrame) -> DataFrame:
    return dated(kept).where(F.col("category").isNotNull())


def monthly_summary(kept: DataFrame) -> DataFrame:
    """Balance and expenses of categorised rows per book and month, latest first.

    ``expenses`` stays negative and is NULL in a month without any expense.
    ``recency`` is 1 for a book's latest month.
    """
    sums = _categorised(kept).groupBy("ledger_id", month_start("txn_date").alias("month")).agg(
        sum0("amount").alias("balance"),
        F.sum(expense_part("amount")).alias("expenses"),
    )
    latest_first = Window.partitionBy("ledger_id").orderBy(F.desc("month"))
    return sums.select(
        "ledger_id",
        "month",
        F.row_number().over(latest_first).alias("recency"),
        "balance",
        "expenses",
    )


def running_balance(kept: DataFrame) -> DataFrame:
    """Cumulative balance of each book at the end of every month with rows."""
    upto = (
        Window.partitionBy("ledger_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly_balance(kept).withColumn("cumulative", F.sum("net").over(upto))


def monthly_average_spending(kept: DataFrame) -> DataFrame:
    """Average monthly spending and net over each book's active span.

    The span runs from the month of the first to that of the last dated row,
    so idle months inside it count as zero.
    """
    sums = dated(kept).groupBy("ledger_id").agg(
        F.min("txn_date").alias("_first"),
        F.max("txn_date").alias("_last"),
        sum0(expense_part("amount")).alias("_neg"),
        sum0("amount").alias("_net"),
    )
    months = (month_number("_last") - month_number("_first") + 1).cast("int")
    return sums.select(
        "ledger_id",
        months.alias("months"),
        ((-F.col("_neg")).cast("double") / months).alias("avg_spent"),
        (F.col("_net").cast("double") / months).alias("avg_net"),
    )


def category_month_totals(kept: DataFrame) -> DataFrame:
    """Net per book, month and exact category text, in long form."""
    return (
        _categorised(kept)
        .groupBy("ledger_id", month_start("txn_date").alias("month"), "category")
        .agg(sum0("amount").alias("net"))
    )


def expense_category_month_totals(kept: DataFrame) -> DataFrame:
    """Expenses (negative) per book, month and category, expense rows only."""
    return (
        _categorised(expense_rows(kept))
        .groupBy("ledger_id", month_start("txn_date").alias("month"), "category")
        .agg(F.sum("amount").alias("expenses"))
    )


def category_with_balance(kept: DataFrame) -> DataFrame:
    """Each month-and-category net next to the whole month's balance.

    The balance also counts uncategorised rows, so it can differ from the sum
    of the month's category nets.
    """
    cells = (
        dated(kept)
        .groupBy("ledger_id", month_start("txn_date").alias("month"), "category")
        .agg(sum0("amount").alias("net"))
    )
    balance = F.sum("net").over(Window.partitionBy("ledger_id", "month")).cast("decimal(28,2)")
    return cells.withColumn("month_balance", balance).where(F.col("category").isNotNull())


def heatmap_cells(cells: DataFrame, value: str = "net") -> DataFrame:
    """Place each cell on its book's min-max scale: 0 at the minimum, 1 at the
    maximum, NULL when the book's cells are all equal.

    The per-book range is an aggregate joined back, not a window, so a book
    with many cells is not gathered into one task.
    """
    scale = cells.groupBy("ledger_id").agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    span = (F.col("_hi") - F.col("_lo")).cast("double")
    return (
        cells.join(scale, "ledger_id")
        .withColumn(
            "scaled",
            F.when(F.col("_hi") != F.col("_lo"), (F.col(value) - F.col("_lo")).cast("double") / span),
        )
        .drop("_lo", "_hi")
    )


PIVOT_KEYS = ("ledger_id", "month", "cells", "row_total")


def pivot_column_names(categories: list[str]) -> list[str]:
    """Column names for category values that stay distinct when compared
    without case, as Spark resolves names: later clashes, and categories called
    like one of the matrix's own columns, get ``#2``, ``#3``."""
    seen: dict[str, int] = dict.fromkeys(PIVOT_KEYS, 1)
    names = []
    for c in categories:
        name = c
        while name.lower() in seen:
            seen[c.lower()] = seen.get(c.lower(), 1) + 1
            name = f"{c} #{seen[c.lower()]}"
        seen[name.lower()] = 1
        names.append(name)
    return names


def category_pivot(totals: DataFrame, value: str, categories: Iterable[str] = ()) -> DataFrame:
    """Month-by-category matrix from long-form totals, one row per book and month.

    ``cells`` maps each category seen that month to its value, so categories
    need not be known beforehand and may be any number; ``row_total`` is their
    sum. Each of ``categories`` also gets a column of its own, NULL where the
    month lacks it, named by ``pivot_column_names``.
    """
    categories = list(categories)
    cells = F.map_from_entries(F.sort_array(F.collect_list(F.struct("category", value))))
    own = [F.max(F.when(F.col("category") == c, F.col(value))).alias(f"_{i}") for i, c in enumerate(categories)]
    wide = totals.groupBy("ledger_id", "month").agg(cells.alias("cells"), sum0(value).alias("row_total"), *own)
    return wide.toDF(*PIVOT_KEYS, *pivot_column_names(categories))


def recurring_spend_share(kept: DataFrame) -> DataFrame:
    """Expenses of recurring and one-off movements per book and month with at
    least one expense, both as positive amounts, and the recurring share of
    their total (NULL when the total is 0)."""
    spent = dated(expense_rows(kept)).groupBy("ledger_id", month_start("txn_date").alias("month")).agg(
        (-sum0(F.when(F.col("is_recurrent"), F.col("amount")))).alias("recurring"),
        (-sum0(F.when(~F.col("is_recurrent"), F.col("amount")))).alias("one_off"),
    )
    total = (F.col("recurring") + F.col("one_off")).cast("double")
    return spent.withColumn(
        "recurring_share", F.when(total != 0, F.col("recurring").cast("double") / total)
    )
