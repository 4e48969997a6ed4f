"""Queries over whole histories: restated months, capital held, overruns, payees and grid text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions import format_fixed
from ledgerwise.operators import cashflow, entries, forecast, history
from ledgerwise.plans.cash_reports import kept_rows
from ledgerwise.plans.inputs import clean_ledger, clean_positions
from ledgerwise.sources import tables


def restated_months(spark: SparkSession, data_dir: str, first: dt.datetime | str, second: dt.datetime | str) -> DataFrame:
    """Reported months whose net changed between two report instants (UTC), through late
    submissions and edits."""
    instants = [dt.datetime.fromisoformat(x) if isinstance(x, str) else x for x in (first, second)]
    books, categories = tables.books(spark, data_dir), tables.book_categories(spark, data_dir)
    validated = entries.validate_cash_entries(tables.cash_entries(spark, data_dir), books, categories)
    appended = entries.cash_entries_to_rows(validated.where("reason IS NULL").drop("reason"), categories, "entered_at")
    return history.restated_months(clean_ledger(spark, data_dir), appended, tables.cash_edits(spark, data_dir), books, *instants)


def portfolio_value_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each portfolio's open positions and capital at cost at the end of every month."""
    return history.portfolio_value_series(clean_positions(spark, data_dir))


def budget_overrun_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a book spent more on a category than its median of the year before."""
    return history.budget_overruns(cashflow.expense_category_month_totals(kept_rows(spark, data_dir)))


def forecast_category_spending(spark: SparkSession, data_dir: str, cut: dt.date | str) -> DataFrame:
    """Each book's monthly spending per category for the six months from ``cut`` on, next to what was spent."""
    return forecast.forecast_spending(cashflow.expense_category_month_totals(kept_rows(spark, data_dir)), cut)


def top_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten payees on which each cash book spent most, whatever the spelling of their names."""
    return history.top_payees(kept_rows(spark, data_dir), tables.books(spark, data_dir))


def edit_grid_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number cells of the edit grids as text: amounts with one decimal, opening and closing
    amounts with none, and months held."""
    symbols = tables.books(spark, data_dir).select("ledger_id", "currency")
    money = lambda amount, decimals: F.concat("currency", F.lit(" "), format_fixed(amount, decimals))
    none = lambda name: F.lit(None).cast("string").alias(name)

    def months(opening: str, closing: str) -> Column:
        return format_fixed(F.datediff(closing, opening).cast("decimal(10,0)") / F.lit(30), 1)

    movements = clean_ledger(spark, data_dir).join(symbols, "ledger_id").select(
        "ledger_id", F.col("txn_id").alias("row_id"), money("amount", 1).alias("amount_text"),
        none("opening_text"), none("closing_text"), none("months_text"))
    positions = clean_positions(spark, data_dir).join(symbols, "ledger_id").select(
        "ledger_id", F.col("position_id").alias("row_id"), none("amount_text"), money("amount_opening", 0).alias("opening_text"),
        money("amount_closing", 0).alias("closing_text"), months("opening_date", "closing_date").alias("months_text"))
    return movements.unionByName(positions)
