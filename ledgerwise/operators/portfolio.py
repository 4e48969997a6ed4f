"""Portfolio reports over the clean positions, for every portfolio at once.

Monthly flows and open capital are conditional sums keyed by ``ledger_id``.
Per-book totals are joined back to positions instead of being computed with
a window, so a portfolio with many positions is never gathered into a
single task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions import (
    annual_rate,
    earnings,
    format_pct,
    in_month,
    is_active,
    month_start,
    months_held,
    roi,
    sum0,
)
from ledgerwise.operators.ingest import books_of_kind


def month_flows(positions: DataFrame, books: DataFrame, as_of: _dt.date | str | None) -> DataFrame:
    """Money put into positions opened, and proceeds of positions closed, in
    the calendar month of ``as_of``; 0 for a portfolio with neither."""
    sums = positions.groupBy("ledger_id").agg(
        F.sum(F.when(in_month("opening_date", as_of), F.col("amount_opening"))).alias("_in"),
        F.sum(F.when(in_month("closing_date", as_of), F.col("amount_closing"))).alias("_out"),
    )
    return books_of_kind(books, "positions").join(sums, "ledger_id", "left").select(
        "ledger_id",
        F.coalesce(F.col("_in"), F.lit(0)).alias("invested"),
        F.coalesce(F.col("_out"), F.lit(0)).alias("received"),
    )


def monthly_flows(positions: DataFrame) -> DataFrame:
    """Per portfolio and month with an opening or a closing: money invested in
    positions opened and proceeds of positions closed."""
    opened = positions.where(F.col("opening_date").isNotNull()).select(
        "ledger_id",
        month_start("opening_date").alias("month"),
        F.col("amount_opening").alias("_in"),
        F.lit(None).cast("decimal(18,2)").alias("_out"),
    )
    closed = positions.where(F.col("closing_date").isNotNull()).select(
        "ledger_id",
        month_start("closing_date").alias("month"),
        F.lit(None).cast("decimal(18,2)").alias("_in"),
        F.col("amount_closing").alias("_out"),
    )
    return (
        opened.unionByName(closed)
        .groupBy("ledger_id", "month")
        .agg(sum0("_in").alias("invested"), sum0("_out").alias("received"))
    )


def position_metrics(positions: DataFrame) -> DataFrame:
    """Status, earnings, return, holding period and equivalent annual rate."""
    held = months_held("opening_date", "closing_date")
    return positions.select(
        "ledger_id",
        "position_id",
        is_active("closing_date").alias("is_active"),
        earnings("amount_opening", "amount_closing").alias("earnings"),
        roi("amount_opening", "amount_closing").alias("roi"),
        held.alias("months_held"),
        annual_rate("amount_opening", "amount_closing", held).alias("annual_rate"),
    )


def active_positions(positions: DataFrame) -> DataFrame:
    """Open positions (no closing date, whatever the closing amount)."""
    return positions.where(is_active("closing_date")).select(
        "ledger_id",
        "position_id",
        "investment",
        "platform",
        "asset_type",
        "amount_opening",
        "opening_date",
    )


def active_total(active: DataFrame, books: DataFrame) -> DataFrame:
    """Capital at cost in each portfolio's open positions, and their count."""
    sums = active.groupBy("ledger_id").agg(
        F.sum("amount_opening").alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    return books_of_kind(books, "positions").join(sums, "ledger_id", "left").select(
        "ledger_id",
        F.coalesce(F.col("_total"), F.lit(0)).alias("active_total"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_open"),
    )


def active_type_order(active: DataFrame) -> DataFrame:
    """Distinct asset types of open positions, indexed from 0 in order of
    their smallest position id (first seen). NULL is a type of its own.

    The window runs over one row per book and type, never over positions.
    """
    firsts = active.groupBy("ledger_id", "asset_type").agg(
        F.min("position_id").alias("first_position_id")
    )
    order = Window.partitionBy("ledger_id").orderBy("first_position_id")
    return firsts.select(
        "ledger_id",
        "asset_type",
        (F.row_number().over(order) - 1).cast("int").alias("type_index"),
        "first_position_id",
    )


def with_type_index(active: DataFrame, type_order: DataFrame) -> DataFrame:
    """Each open position with its type's legend index; NULL types match the
    book's NULL entry."""
    a = active.alias("a")
    o = type_order.alias("o")
    cond = (F.col("a.ledger_id") == F.col("o.ledger_id")) & F.col("a.asset_type").eqNullSafe(
        F.col("o.asset_type")
    )
    return a.join(o, cond, "left").select(
        F.col("a.ledger_id").alias("ledger_id"),
        F.col("a.position_id").alias("position_id"),
        F.col("a.investment").alias("investment"),
        F.col("a.asset_type").alias("asset_type"),
        F.col("a.amount_opening").alias("amount_opening"),
        F.col("o.type_index").alias("type_index"),
    )


def portfolio_shares(active: DataFrame, totals: DataFrame) -> DataFrame:
    """Each open position's percentage of its book's open capital.

    A NULL amount counts as 0 and a negative one gives its signed share; the
    share is NULL when the book's total is 0.
    """
    joined = active.join(totals.select("ledger_id", "active_total"), "ledger_id", "left")
    amount = F.coalesce(F.col("amount_opening"), F.lit(0)).cast("double")
    total = F.col("active_total").cast("double")
    return joined.select(
        "ledger_id",
        "position_id",
        "investment",
        F.when(total != 0, F.lit(100.0) * amount / total).alias("share_pct"),
    )


def shares_text(shares: DataFrame) -> DataFrame:
    """Display text of each share: one decimal, half-even, then ``%``."""
    return shares.select("ledger_id", "position_id", format_pct("share_pct").alias("share_text"))
