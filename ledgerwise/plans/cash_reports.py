"""Cash report queries: each reads a data folder and returns a DataFrame.

``kept`` rows are the clean ledger rows that pass the dashboard's flag
filter (recurrent in {true, false}, include in {true} by default).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions import format_money, month_bounds
from ledgerwise.operators import cashflow, ingest
from ledgerwise.plans.inputs import clean_ledger, parsed_cash
from ledgerwise.sources import tables


def kept_rows(
    spark: SparkSession,
    data_dir: str,
    recurrent: Iterable[bool] = cashflow.DEFAULT_RECURRENT,
    include: Iterable[bool] = cashflow.DEFAULT_INCLUDE,
) -> DataFrame:
    return cashflow.flag_filter(clean_ledger(spark, data_dir), recurrent, include)


def ingest_cash_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated ledger: one row per accepted raw cash row."""
    return clean_ledger(spark, data_dir)


def cash_sheet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank raw cash rows the ingest rejects, with the first reason."""
    return ingest.cash_rejects(parsed_cash(spark, data_dir))


def flag_filter(
    spark: SparkSession,
    data_dir: str,
    recurrent: Iterable[bool] = cashflow.DEFAULT_RECURRENT,
    include: Iterable[bool] = cashflow.DEFAULT_INCLUDE,
) -> DataFrame:
    """Clean rows whose two flags lie in the chosen sets."""
    return kept_rows(spark, data_dir, recurrent, include)


def current_month_rows(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Clean rows dated in the calendar month of ``as_of`` (today by default)."""
    return cashflow.rows_in_month(clean_ledger(spark, data_dir), as_of)


def expense_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with an amount below zero."""
    return cashflow.expense_rows(clean_ledger(spark, data_dir))


def cash_month_headline(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None
) -> DataFrame:
    """Each cash book's spending and balance in the month of ``as_of``."""
    return cashflow.month_headline(kept_rows(spark, data_dir), tables.books(spark, data_dir), as_of)


def previous_month_headline(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None
) -> DataFrame:
    """Each cash book's spending and balance in the month before ``as_of``'s."""
    return cashflow.month_headline(
        kept_rows(spark, data_dir), tables.books(spark, data_dir), as_of, months_back=1
    )


def cash_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.date | str | None = None,
    recurrent: Iterable[bool] = cashflow.DEFAULT_RECURRENT,
    include: Iterable[bool] = cashflow.DEFAULT_INCLUDE,
) -> DataFrame:
    """Headline numbers of every cash book with their display text."""
    return cash_headline(kept_rows(spark, data_dir, recurrent, include), tables.books(spark, data_dir), as_of)


def cash_headline(kept: DataFrame, books: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """The same for given rows and books."""
    start, _ = month_bounds(as_of)
    headline = cashflow.month_headline(kept, books, as_of)
    symbols = books.select("ledger_id", "currency")
    return headline.join(symbols, "ledger_id", "left").select(
        "ledger_id",
        F.lit(start).alias("month"),
        "spent",
        "balance",
        format_money("spent", "currency").alias("spent_text"),
        format_money("balance", "currency").alias("balance_text"),
    )


def monthly_net_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.monthly_net_series(kept_rows(spark, data_dir))


def monthly_net_by_include(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.monthly_net_by_include(clean_ledger(spark, data_dir))


def monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.monthly_balance(kept_rows(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.monthly_summary(kept_rows(spark, data_dir))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.running_balance(kept_rows(spark, data_dir))


def monthly_average_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.monthly_average_spending(kept_rows(spark, data_dir))


def category_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.category_month_totals(kept_rows(spark, data_dir))


def expense_category_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.expense_category_month_totals(kept_rows(spark, data_dir))


def category_with_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.category_with_balance(kept_rows(spark, data_dir))


def category_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow.heatmap_cells(cashflow.category_month_totals(kept_rows(spark, data_dir)))


def category_month_pivot(spark: SparkSession, data_dir: str, categories: Iterable[str] = ()) -> DataFrame:
    """Month-by-category matrix of net amounts: a map from category to amount and its
    total per book and month, with a column for each of ``categories``."""
    return cashflow.category_pivot(category_month_totals(spark, data_dir), "net", categories)


def expense_month_pivot(spark: SparkSession, data_dir: str, categories: Iterable[str] = ()) -> DataFrame:
    """The same matrix of expenses; months without expenses are absent."""
    return cashflow.category_pivot(expense_category_month_totals(spark, data_dir), "expenses", categories)


def recurring_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring and one-off spending per book and month, and the recurring share."""
    return cashflow.recurring_spend_share(kept_rows(spark, data_dir))
