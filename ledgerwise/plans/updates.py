"""Queries over submissions, edit logs, display order and data quality.

Each reads a data folder and returns a DataFrame; nothing is written. The
jobs that store their results are in ``ledgerwise.plans.jobs``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators import catalog, edits, entries, ingest, ordering, quality
from ledgerwise.plans.inputs import clean_ledger, clean_positions, parsed_cash, parsed_holdings
from ledgerwise.sources import tables


def cash_entries_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.cash_entries_to_rows(
        tables.cash_entries(spark, data_dir), tables.book_categories(spark, data_dir)
    )


def holding_entries_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.holding_entries_to_rows(tables.holding_entries(spark, data_dir))


def cash_entry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = entries.validate_cash_entries(
        tables.cash_entries(spark, data_dir),
        tables.books(spark, data_dir),
        tables.book_categories(spark, data_dir),
    )
    return entries.cash_entry_rejects(validated)


def holding_entry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = entries.validate_holding_entries(
        tables.holding_entries(spark, data_dir),
        tables.books(spark, data_dir),
        tables.book_categories(spark, data_dir),
    )
    return entries.holding_entry_rejects(validated)


def apply_cash_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows the accepted submissions append (each entry id once)."""
    return entries.accepted_cash_rows(
        tables.cash_entries(spark, data_dir),
        tables.books(spark, data_dir),
        tables.book_categories(spark, data_dir),
        clean_ledger(spark, data_dir),
    )


def apply_holding_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open positions the accepted submissions append (each entry id once)."""
    return entries.accepted_position_rows(
        tables.holding_entries(spark, data_dir),
        tables.books(spark, data_dir),
        tables.book_categories(spark, data_dir),
        clean_positions(spark, data_dir),
    )


def apply_cash_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ledger after merging the cash edit log."""
    return edits.apply_cash_changes(clean_ledger(spark, data_dir), tables.cash_edits(spark, data_dir))


def apply_holding_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """All positions after merging the portfolio edit log."""
    return edits.apply_holding_changes(
        clean_positions(spark, data_dir), tables.holding_edits(spark, data_dir)
    )


def cash_edit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return edits.change_outcomes(clean_ledger(spark, data_dir), tables.cash_edits(spark, data_dir), "txn_id")


def holding_edit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return edits.change_outcomes(
        clean_positions(spark, data_dir), tables.holding_edits(spark, data_dir), "position_id"
    )


def median_edit_seq(spark: SparkSession, data_dir: str) -> int:
    """The lower median of the distinct change numbers of the cash edit log.

    The exact median by rank: the log's distinct seqs are counted, then the
    one with ``count(seq' <= seq) = ceil(n / 2)`` is found with a range
    partitioned numbering, never by collecting the log.
    """
    seqs = tables.cash_edits(spark, data_dir).select("seq").distinct()
    numbered = ordering.number_within_book(
        seqs.withColumn("ledger_id", F.lit("")), [F.col("seq").asc()], "_rank"
    )
    n = seqs.count()
    row = numbered.where(F.col("_rank") == (n + 1) // 2).select("seq").first()
    return int(row[0]) if row else 0


def ledger_as_of_seq(spark: SparkSession, data_dir: str, upto_seq: int | None = None) -> DataFrame:
    """The ledger as it stood after the changes numbered up to ``upto_seq``
    (the median change of the log when not given)."""
    if upto_seq is None:
        upto_seq = median_edit_seq(spark, data_dir)
    log = edits.changes_upto(tables.cash_edits(spark, data_dir), upto_seq)
    return edits.apply_cash_changes(clean_ledger(spark, data_dir), log)


def ledger_display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger as the edit grid shows it: newest first, missing flags as true."""
    shown = clean_ledger(spark, data_dir).withColumns(
        {
            "is_recurrent": F.coalesce(F.col("is_recurrent"), F.lit(True)),
            "is_included": F.coalesce(F.col("is_included"), F.lit(True)),
        }
    )
    ranked = ordering.newest_first(shown, "txn_date", "txn_id", "display_rank")
    return ranked.select(
        "ledger_id",
        "display_rank",
        "txn_id",
        "txn_date",
        "amount",
        "category",
        "description",
        "is_recurrent",
        "is_included",
    )


def holding_display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions as the edit grid shows them: most recently opened first."""
    ranked = ordering.newest_first(clean_positions(spark, data_dir), "opening_date", "position_id")
    return ranked.select(
        "ledger_id",
        "display_rank",
        "position_id",
        "investment",
        "asset_type",
        "opening_date",
        "amount_opening",
        "closing_date",
        "amount_closing",
    )


def invalid_cash_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    bad = catalog.off_domain(clean_ledger(spark, data_dir), tables.book_categories(spark, data_dir), "category")
    return bad.select("ledger_id", "txn_id", "category")


def invalid_asset_types(spark: SparkSession, data_dir: str) -> DataFrame:
    bad = catalog.off_domain(
        clean_positions(spark, data_dir), tables.book_categories(spark, data_dir), "asset_type"
    )
    return bad.select("ledger_id", "position_id", "asset_type")


def book_category_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.category_lists(tables.books(spark, data_dir), tables.book_categories(spark, data_dir))


def resolve_books(spark: SparkSession, data_dir: str, labels: Iterable[str]) -> DataFrame:
    """Books with one of the given display labels; an unknown label fails."""
    return catalog.resolve_books(tables.books(spark, data_dir), labels)


def suspected_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.suspected_double_entries(clean_ledger(spark, data_dir))


def late_entries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_entries(tables.cash_entries(spark, data_dir))


def book_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = tables.book_categories(spark, data_dir)
    cash = parsed_cash(spark, data_dir)
    held = parsed_holdings(spark, data_dir)
    cash_off = catalog.off_domain(ingest.clean_cash_rows(cash), categories, "category")
    held_off = catalog.off_domain(ingest.clean_holding_rows(held), categories, "asset_type")
    return quality.book_profile(
        tables.books(spark, data_dir),
        tables.cash_rows(spark, data_dir),
        cash,
        cash_off,
        tables.holding_rows(spark, data_dir),
        held,
        held_off,
    )
