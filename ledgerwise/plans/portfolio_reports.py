"""Portfolio report queries: each reads a data folder and returns a DataFrame."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions import format_money, month_bounds
from ledgerwise.operators import ingest, portfolio
from ledgerwise.plans.inputs import clean_positions, parsed_holdings
from ledgerwise.sources import tables


def ingest_holding_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated positions: one row per accepted raw position row."""
    return clean_positions(spark, data_dir)


def holding_sheet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank raw position rows the ingest rejects, with the first reason."""
    return ingest.holding_rejects(parsed_holdings(spark, data_dir))


def holding_month_flows(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    return portfolio.month_flows(clean_positions(spark, data_dir), tables.books(spark, data_dir), as_of)


def monthly_investment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.monthly_flows(clean_positions(spark, data_dir))


def position_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.position_metrics(clean_positions(spark, data_dir))


def active_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.active_positions(clean_positions(spark, data_dir))


def active_total(spark: SparkSession, data_dir: str) -> DataFrame:
    active = portfolio.active_positions(clean_positions(spark, data_dir))
    return portfolio.active_total(active, tables.books(spark, data_dir))


def active_type_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.active_type_order(portfolio.active_positions(clean_positions(spark, data_dir)))


def positions_with_type_index(spark: SparkSession, data_dir: str) -> DataFrame:
    active = portfolio.active_positions(clean_positions(spark, data_dir))
    return portfolio.with_type_index(active, portfolio.active_type_order(active))


def portfolio_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    active = portfolio.active_positions(clean_positions(spark, data_dir))
    totals = portfolio.active_total(active, tables.books(spark, data_dir))
    return portfolio.portfolio_shares(active, totals)


def portfolio_shares_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.shares_text(portfolio_shares(spark, data_dir))


def investment_dashboard(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None
) -> DataFrame:
    """This month's money invested and received and the capital still open,
    with display text, for every portfolio."""
    return investment_headline(clean_positions(spark, data_dir), tables.books(spark, data_dir), as_of)


def investment_headline(positions: DataFrame, books: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """The same for given positions and books."""
    start, _ = month_bounds(as_of)
    flows = portfolio.month_flows(positions, books, as_of)
    totals = portfolio.active_total(portfolio.active_positions(positions), books)
    return (
        flows.join(totals, "ledger_id")
        .join(books.select("ledger_id", "currency"), "ledger_id", "left")
        .select(
            "ledger_id",
            F.lit(start).alias("month"),
            "invested",
            "received",
            "active_total",
            format_money("invested", "currency").alias("invested_text"),
            format_money("received", "currency").alias("received_text"),
            format_money("active_total", "currency").alias("active_total_text"),
        )
    )
