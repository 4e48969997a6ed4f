"""Analytical queries: spending quantiles, payee counts, money-weighted
returns, category suggestions and masked exports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.operators import irr, masking, sketches, suggest
from ledgerwise.plans.cash_reports import kept_rows
from ledgerwise.plans.inputs import clean_ledger, clean_positions
from ledgerwise.session import reliable
from ledgerwise.sources import tables


def spend_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of expense size per book and category."""
    return sketches.spend_quantiles(kept_rows(spark, data_dir))


def approx_distinct_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and approximate distinct descriptions (payees) per cash book."""
    return sketches.distinct_descriptions(clean_ledger(spark, data_dir))


def book_money_weighted_return(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None
) -> DataFrame:
    """Money-weighted annual return of every portfolio as of a day (today by default)."""
    return irr.money_weighted_return(clean_positions(spark, data_dir), tables.books(spark, data_dir), as_of)


def suggest_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """A category from the book's domain for each uncategorised or off-domain
    movement, learnt from the book's categorised movements."""
    # Training, scoring and the list of targets all read the same rows, so
    # the parsed columns they need are stored once.
    rows = reliable(clean_ledger(spark, data_dir).select("ledger_id", "txn_id", "category", "description"))
    return suggest.suggest_categories(rows, tables.book_categories(spark, data_dir))


def masked_share_export(spark: SparkSession, data_dir: str, salt: str) -> DataFrame:
    """The clean ledger with amounts scaled by stable salted factors and no descriptions."""
    return masking.mask_ledger(clean_ledger(spark, data_dir), salt)
