"""Scheduled jobs that store their results: ingest, nightly refreshes, saving
edited books, incremental monthly totals and masked exports.

Each job reads the source tables of a data folder, writes its tables under
``out_dir`` and returns the main table as read back from storage. Without
``out_dir`` a job writes to a new folder under the session's checkpoint
folder. Every table is either rebuilt from the sources or replaced book by
book with staged writes, so rerunning a job after a failure or a stop gives
the same tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise import schemas
from ledgerwise.functions import month_start
from ledgerwise.operators import cashflow, catalog, edits, entries, ingest, masking, ordering, portfolio
from ledgerwise.plans import cash_reports, portfolio_reports
from ledgerwise.plans.inputs import clean_ledger, clean_positions, parsed_cash, parsed_holdings
from ledgerwise.session import reliable, run_folder
from ledgerwise.sources import sinks, tables


# Schemas of the stored monthly totals and masked copies.
TOTALS = "ledger_id string, month date, net decimal(28,2)"
MASKED = (
    "ledger_id string, txn_id bigint, txn_date date, amount double, category string, "
    "is_recurrent boolean, is_included boolean"
)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A stored clean ledger, columns in ledger order.

    The declared schema also types the book folders' names, so a book id that
    looks like a number stays text.
    """
    return sinks.stored_rows(spark.read.schema(schemas.LEDGER).parquet(path)).select(*schemas.LEDGER_COLUMNS)


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    return sinks.stored_rows(spark.read.schema(schemas.POSITIONS).parquet(path)).select(*schemas.POSITION_COLUMNS)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or run_folder(spark, name)).rstrip("/")


def ingest_cash_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean ledger partitioned by book and the rejected rows, with
    their reason, to a quarantine table; return the stored ledger.

    Each write parses the sheets as it reads them: keeping all parsed rows for the second
    one costs more time than parsing again, and memory that grows with the sheets.
    """
    out = _out(spark, out_dir, "ingest-cash")
    parsed = parsed_cash(spark, data_dir)
    sinks.write_table(ingest.clean_cash_rows(parsed), f"{out}/ledger", books=tables.books(spark, data_dir))
    sinks.write_table(ingest.cash_rejects(parsed), f"{out}/cash_quarantine", partition_by_book=False)
    return read_ledger(spark, f"{out}/ledger")


def ingest_holding_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean positions partitioned by book and the quarantined rows."""
    out = _out(spark, out_dir, "ingest-holdings")
    parsed = parsed_holdings(spark, data_dir)
    sinks.write_table(ingest.clean_holding_rows(parsed), f"{out}/positions", books=tables.books(spark, data_dir))
    sinks.write_table(ingest.holding_rejects(parsed), f"{out}/holding_quarantine", partition_by_book=False)
    return read_positions(spark, f"{out}/positions")


SHEET_LEDGER = (
    "ledger_id string, sheet_row bigint, txn_date date, amount decimal(18,2), category string, "
    "description string, is_recurrent boolean, is_included boolean"
)


def ingest_sheet_files(spark: SparkSession, sheets: str, books: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Load cash books from exported sheet files, in which a row's id is its place in its sheet.

    Writes the clean ledger by book and the rejected rows with their reason; a rerun replaces both."""
    out = _out(spark, out_dir, "ingest-sheets")
    lines = tables.read_sheets(spark, sheets, schemas.CASH_CELLS).withColumnRenamed("sheet_row", "txn_id")
    parsed = ingest.parse_cash_rows(lines, books)
    clean = ingest.clean_cash_rows(parsed).withColumnRenamed("txn_id", "sheet_row")
    sinks.write_table(clean, f"{out}/sheet_ledger", books=books)
    rejects = ingest.cash_rejects(parsed).withColumnRenamed("txn_id", "sheet_row")
    sinks.write_table(rejects, f"{out}/sheet_quarantine", partition_by_book=False)
    return sinks.stored_rows(spark.read.schema(SHEET_LEDGER).parquet(f"{out}/sheet_ledger")).select(
        "ledger_id", "sheet_row", "txn_date", "amount", "category", "description", "is_recurrent", "is_included"
    )


def nightly_cash_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw sheets, append accepted submissions, merge the edit log,
    save the ledger partitioned by book and its monthly reports.

    Rejected sheet rows and submissions go to quarantine tables. The monthly
    reports are computed from the stored ledger, so the merge runs once.
    """
    out = _out(spark, out_dir, "nightly-cash")
    books = tables.books(spark, data_dir)
    categories = tables.book_categories(spark, data_dir)
    parsed = parsed_cash(spark, data_dir)
    clean = ingest.clean_cash_rows(parsed)
    sinks.write_table(ingest.cash_rejects(parsed), f"{out}/cash_sheet_quarantine", partition_by_book=False)
    submitted = tables.cash_entries(spark, data_dir)
    validated = entries.validate_cash_entries(submitted, books, categories)
    sinks.write_table(entries.cash_entry_rejects(validated), f"{out}/cash_entry_quarantine", partition_by_book=False)
    # Of the sheets, only rows with a submission's id can hold it already, so only those are parsed for that.
    same_id = tables.cash_rows(spark, data_dir).join(submitted.select(F.col("entry_id").alias("txn_id")), "txn_id", "left_semi")
    held = ingest.clean_cash_rows(ingest.parse_cash_rows(same_id, books))
    appended = entries.accepted_cash_rows(submitted, books, categories, held)
    final = edits.apply_cash_changes(clean.unionByName(appended), tables.cash_edits(spark, data_dir))
    sinks.write_table(final, f"{out}/ledger", books=books)
    stored = read_ledger(spark, f"{out}/ledger")
    kept = cashflow.flag_filter(stored)
    sinks.write_table(cashflow.monthly_balance(kept), f"{out}/monthly_balance", books=books)
    sinks.write_table(cashflow.monthly_summary(kept), f"{out}/monthly_summary", books=books)
    return stored


def nightly_portfolio_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw portfolio sheets, append accepted submissions, merge the
    edit log, save the positions partitioned by book, their metrics and shares."""
    out = _out(spark, out_dir, "nightly-portfolio")
    books = tables.books(spark, data_dir)
    categories = tables.book_categories(spark, data_dir)
    parsed = parsed_holdings(spark, data_dir)
    clean = ingest.clean_holding_rows(parsed)
    sinks.write_table(ingest.holding_rejects(parsed), f"{out}/holding_sheet_quarantine", partition_by_book=False)
    validated = entries.validate_holding_entries(tables.holding_entries(spark, data_dir), books, categories)
    sinks.write_table(
        entries.holding_entry_rejects(validated), f"{out}/holding_entry_quarantine", partition_by_book=False
    )
    appended = entries.accepted_position_rows(tables.holding_entries(spark, data_dir), books, categories, clean)
    final = edits.apply_holding_changes(clean.unionByName(appended), tables.holding_edits(spark, data_dir))
    sinks.write_table(final, f"{out}/positions", books=books)
    stored = read_positions(spark, f"{out}/positions")
    sinks.write_table(portfolio.position_metrics(stored), f"{out}/position_metrics", books=books)
    active = portfolio.active_positions(stored)
    shares = portfolio.portfolio_shares(active, portfolio.active_total(active, books))
    sinks.write_table(shares, f"{out}/portfolio_shares", books=books)
    return stored


def _saved_books(spark: SparkSession, path: str) -> DataFrame:
    saved = sinks.stored_rows(spark.read.schema(sinks.SAVED_BOOKS).parquet(path))
    return saved.select(
        "ledger_id", "row_order", "txn_id", "date", "amount", "category", "description", "recurrent", "include"
    )


def _saved_portfolios(spark: SparkSession, path: str) -> DataFrame:
    saved = sinks.stored_rows(spark.read.schema(sinks.SAVED_PORTFOLIOS).parquet(path))
    return saved.select(
        "ledger_id",
        "row_order",
        "position_id",
        "investment",
        "platform",
        "asset_type",
        "opening_date",
        "amount_opening",
        "closing_date",
        "amount_closing",
        "comments",
    )


def save_edited_books(spark: SparkSession, store: str, log: DataFrame) -> DataFrame:
    """Apply a cash edit log to books saved in storage form at ``store``,
    rewriting only the books it changes and clearing books left empty."""
    saved = sinks.ledger_from_storage(_saved_books(spark, store))
    touched = reliable(edits.touched_books(saved, log, "txn_id"))
    merged = edits.books_after(saved, log, "txn_id", touched)
    rows = sinks.ledger_storage_form(ordering.oldest_first(merged, "txn_date", "txn_id"))
    sinks.save_books(spark, rows, store, touched)
    return _saved_books(spark, store)


def rewrite_books(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save every clean book in storage form (oldest movement first, ISO dates,
    1/0 flags), then save the books the cash edit log changes; return the
    books as they read back."""
    out = _out(spark, out_dir, "books")
    store = f"{out}/books"
    first = sinks.ledger_storage_form(ordering.oldest_first(clean_ledger(spark, data_dir), "txn_date", "txn_id"))
    sinks.write_table(first, store, books=tables.books(spark, data_dir))
    return save_edited_books(spark, store, tables.cash_edits(spark, data_dir))


def save_edited_portfolios(spark: SparkSession, store: str, log: DataFrame) -> DataFrame:
    saved = sinks.positions_from_storage(_saved_portfolios(spark, store))
    touched = reliable(edits.touched_books(saved, log, "position_id"))
    merged = edits.books_after(saved, log, "position_id", touched)
    rows = sinks.positions_storage_form(ordering.oldest_first(merged, "opening_date", "position_id"))
    sinks.save_books(spark, rows, store, touched)
    return _saved_portfolios(spark, store)


def rewrite_portfolios(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save every clean portfolio in storage form (oldest opening first, ISO
    dates), then save the portfolios the edit log changes."""
    out = _out(spark, out_dir, "portfolios")
    store = f"{out}/portfolios"
    first = sinks.positions_storage_form(
        ordering.oldest_first(clean_positions(spark, data_dir), "opening_date", "position_id")
    )
    sinks.write_table(first, store, books=tables.books(spark, data_dir))
    return save_edited_portfolios(spark, store, tables.holding_edits(spark, data_dir))


def touched_months(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """(book, month) pairs an edit log changes: the months of the old rows of
    the changed ids and the months of their new rows."""
    winners = edits.latest_changes(log, "txn_id")
    old = ledger.join(winners.select("txn_id"), "txn_id", "left_semi").select(
        "ledger_id", month_start("txn_date").alias("month")
    )
    new = winners.where(F.col("op") != "delete").select("ledger_id", month_start("txn_date").alias("month"))
    return old.unionByName(new).where(F.col("month").isNotNull()).distinct()


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    return sinks.stored_rows(spark.read.schema(TOTALS).parquet(path)).select("ledger_id", "month", "net")


def refresh_monthly_totals(spark: SparkSession, ledger_path: str, log: DataFrame, totals_path: str) -> DataFrame:
    """Merge an edit log into a stored ledger and bring its stored monthly totals up to date,
    recomputing only the book-months that the log touches.

    Other books' files are left alone, and a month whose rows all went away disappears. The
    totals are saved before the ledger: after a stop in between, a rerun finds the same old rows,
    hence the same months. So logs may follow one another.
    """
    ledger = read_ledger(spark, ledger_path)
    # Stored, since both tables below are replaced by what these are computed from.
    books = reliable(edits.touched_books(ledger, log, "txn_id"))
    merged = reliable(edits.books_after(ledger, log, "txn_id", books))
    touched = reliable(touched_months(ledger, log).join(F.broadcast(books), "ledger_id", "left_semi"))
    fresh = cashflow.monthly_balance(cashflow.flag_filter(merged)).join(touched, ["ledger_id", "month"], "left_semi")
    stored = read_totals(spark, totals_path).join(F.broadcast(books), "ledger_id", "left_semi")
    unchanged = stored.join(touched, ["ledger_id", "month"], "left_anti")
    sinks.save_books(spark, unchanged.unionByName(fresh), totals_path, books)
    sinks.save_books(spark, merged, ledger_path, books)
    return read_totals(spark, totals_path)


def incremental_monthly_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clean ledger and its monthly totals, then merge the cash edit log into both,
    recomputing only the touched book-months."""
    out = _out(spark, out_dir, "monthly-totals")
    totals_path = f"{out}/monthly_totals"
    ledger = ingest_cash_sheets(spark, data_dir, out)
    sinks.write_table(cashflow.monthly_balance(cashflow.flag_filter(ledger)), totals_path, books=tables.books(spark, data_dir))
    return refresh_monthly_totals(spark, f"{out}/ledger", tables.cash_edits(spark, data_dir), totals_path)


def export_masked_ledger(
    spark: SparkSession, ledger: DataFrame, salt: str, out_path: str, source_path: str | None = None, books: DataFrame | None = None
) -> DataFrame:
    """Write a masked copy of a ledger to its own folder, never over the source."""
    if source_path is not None and out_path.rstrip("/") == source_path.rstrip("/"):
        raise ValueError("the masked copy must not be written over the source ledger")
    sinks.write_table(masking.mask_ledger(ledger, salt), out_path, books=books)
    return sinks.stored_rows(spark.read.schema(MASKED).parquet(out_path)).select(
        "ledger_id", "txn_id", "txn_date", "amount", "category", "is_recurrent", "is_included"
    )


def stored_ledger(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The ledger stored under ``out``, ingested from the cash sheets if there is no complete one."""
    if not tables.is_complete(spark, f"{out}/ledger"):
        ingest_cash_sheets(spark, data_dir, out)
    return read_ledger(spark, f"{out}/ledger")


def stored_positions(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The positions stored under ``out``, ingested from the portfolio sheets if there is no complete table."""
    if not tables.is_complete(spark, f"{out}/positions"):
        ingest_holding_sheets(spark, data_dir, out)
    return read_positions(spark, f"{out}/positions")


def _append_new(spark: SparkSession, rows: DataFrame, path: str, key: str, partitioned: bool = True) -> DataFrame:
    """Append the rows whose key isn't stored yet, and return them."""
    existing = tables.read_if_present(spark, path)
    existing = sinks.stored_rows(existing) if existing is not None and partitioned else existing
    fresh = reliable(rows if existing is None else entries.not_yet_present(rows, existing, key))
    if partitioned:
        sinks.append_table(fresh, path)
    else:
        fresh.write.mode("append").parquet(path)
    return fresh


def append_cash_entries(spark: SparkSession, data_dir: str, ledger_path: str, quarantine_path: str) -> DataFrame:
    """Append accepted submissions to the stored ledger and rejected ones to
    the quarantine, each entry id once; a rerun appends nothing."""
    books = tables.books(spark, data_dir)
    categories = tables.book_categories(spark, data_dir)
    submitted = tables.cash_entries(spark, data_dir)
    validated = entries.validate_cash_entries(submitted, books, categories)
    rows = entries.cash_entries_to_rows(validated.where("reason IS NULL").drop("reason"), categories)
    appended = _append_new(spark, rows, ledger_path, "txn_id")
    _append_new(spark, entries.cash_entry_rejects(validated), quarantine_path, "entry_id", partitioned=False)
    return appended


def apply_cash_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the accepted submissions to the stored ledger, each id once, and
    return the rows appended. Without a stored ledger, ingest the cash sheets first."""
    out = _out(spark, out_dir, "cash-entries")
    stored_ledger(spark, data_dir, out)
    appended = append_cash_entries(spark, data_dir, f"{out}/ledger", f"{out}/cash_entry_quarantine")
    return appended.select(*schemas.LEDGER_COLUMNS)


def append_holding_entries(spark: SparkSession, data_dir: str, positions_path: str, quarantine_path: str) -> DataFrame:
    books = tables.books(spark, data_dir)
    categories = tables.book_categories(spark, data_dir)
    validated = entries.validate_holding_entries(tables.holding_entries(spark, data_dir), books, categories)
    rows = entries.holding_entries_to_rows(validated.where("reason IS NULL").drop("reason"))
    appended = _append_new(spark, rows, positions_path, "position_id")
    _append_new(spark, entries.holding_entry_rejects(validated), quarantine_path, "entry_id", partitioned=False)
    return appended


def apply_holding_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the accepted submissions to the stored positions as open ones, each id
    once, and return the rows appended. Without stored positions, ingest the sheets first."""
    out = _out(spark, out_dir, "holding-entries")
    stored_positions(spark, data_dir, out)
    appended = append_holding_entries(spark, data_dir, f"{out}/positions", f"{out}/holding_entry_quarantine")
    return appended.select(*schemas.POSITION_COLUMNS)


def merge_cash_log(spark: SparkSession, ledger_path: str, log: DataFrame) -> DataFrame:
    """Merge an edit log into a stored ledger, rewriting only the books it
    changes and clearing books left empty; the log itself is not written."""
    stored = read_ledger(spark, ledger_path)
    touched = reliable(edits.touched_books(stored, log, "txn_id"))
    merged = edits.books_after(stored, log, "txn_id", touched)
    sinks.save_books(spark, merged, ledger_path, touched)
    return read_ledger(spark, ledger_path)


def apply_cash_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the cash edit log into the stored ledger, ingesting the sheets first if there is none."""
    out = _out(spark, out_dir, "cash-edits")
    stored_ledger(spark, data_dir, out)
    return merge_cash_log(spark, f"{out}/ledger", tables.cash_edits(spark, data_dir))


def merge_holding_log(spark: SparkSession, positions_path: str, log: DataFrame) -> DataFrame:
    stored = read_positions(spark, positions_path)
    touched = reliable(edits.touched_books(stored, log, "position_id"))
    merged = edits.books_after(stored, log, "position_id", touched)
    sinks.save_books(spark, merged, positions_path, touched)
    return read_positions(spark, positions_path)


def apply_holding_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the portfolio edit log into the stored positions, ingesting the sheets first if there are none."""
    out = _out(spark, out_dir, "holding-edits")
    stored_positions(spark, data_dir, out)
    return merge_holding_log(spark, f"{out}/positions", tables.holding_edits(spark, data_dir))


def cash_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    recurrent=cashflow.DEFAULT_RECURRENT,
    include=cashflow.DEFAULT_INCLUDE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the cash headline table and the monthly net series; return the headline.

    Both are sums by month, so the sheets are read once, for the sums that they share."""
    out, books = _out(spark, out_dir, "cash-dashboard"), tables.books(spark, data_dir)
    sums = reliable(cashflow.month_sums(cash_reports.kept_rows(spark, data_dir, recurrent, include)))
    sinks.write_table(cash_reports.cash_headline(sums, books, as_of), f"{out}/cash_headline", partition_by_book=False)
    sinks.write_table(cashflow.monthly_net_series(sums), f"{out}/monthly_net_series", books=books)
    return spark.read.parquet(f"{out}/cash_headline")


def investment_dashboard(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Write the investment headline, position metrics and shares; return the headline."""
    out = _out(spark, out_dir, "investment-dashboard")
    sinks.write_table(portfolio_reports.investment_dashboard(spark, data_dir, as_of), f"{out}/investment_headline",
                      partition_by_book=False)
    sinks.write_table(portfolio_reports.position_metrics(spark, data_dir), f"{out}/position_metrics", books=tables.books(spark, data_dir))
    sinks.write_table(portfolio_reports.portfolio_shares(spark, data_dir), f"{out}/portfolio_shares", books=tables.books(spark, data_dir))
    return spark.read.parquet(f"{out}/investment_headline")


def chosen_books_report(
    spark: SparkSession,
    data_dir: str,
    labels: Iterable[str],
    as_of=None,
    recurrent=cashflow.DEFAULT_RECURRENT,
    include=cashflow.DEFAULT_INCLUDE,
    out_dir: str | None = None,
) -> DataFrame:
    """The monthly history of the books with the given labels; their headlines are stored too.

    Only the folders of the chosen books are read from the stored ledger and positions, which are
    ingested first if there are none. An unknown label fails before anything is written."""
    chosen = catalog.resolve_books(tables.books(spark, data_dir), labels)
    # The ids of the books that somebody named, so that their folders can be picked.
    own: dict[str, list[str]] = {"cash": [], "positions": []}
    for row in chosen.select("ledger_id", "kind").collect():
        own[row.kind].append(row.ledger_id)
    out, histories = _out(spark, out_dir, "chosen-books"), []
    if own["cash"]:
        ledger = stored_ledger(spark, data_dir, out).where(F.col("ledger_id").isin(own["cash"]))
        kept = cashflow.flag_filter(ledger, recurrent, include)
        sinks.write_table(cash_reports.cash_headline(kept, chosen, as_of), f"{out}/chosen_cash_headline", partition_by_book=False)
        histories.append(cashflow.monthly_spending(kept))
    if own["positions"]:
        positions = stored_positions(spark, data_dir, out).where(F.col("ledger_id").isin(own["positions"]))
        headline = portfolio_reports.investment_headline(positions, chosen, as_of)
        sinks.write_table(headline, f"{out}/chosen_investment_headline", partition_by_book=False)
        histories.append(portfolio.monthly_flows(positions))
    history = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), histories)
    missing = {c: F.lit(None) for c in ("spent", "balance", "invested", "received") if c not in history.columns}
    money = [F.col(c).cast("decimal(28,2)").alias(c) for c in ("spent", "balance", "invested", "received")]
    return history.withColumns(missing).join(chosen, "ledger_id").select("ledger_id", "label", "kind", "currency", "month", *money)


def masked_share_export(spark: SparkSession, data_dir: str, salt: str, out_dir: str | None = None) -> DataFrame:
    """Write a masked copy of the clean ledger to its own folder and return it."""
    out = _out(spark, out_dir, "masked-export")
    return export_masked_ledger(spark, clean_ledger(spark, data_dir), salt, f"{out}/masked_ledger", books=tables.books(spark, data_dir))
