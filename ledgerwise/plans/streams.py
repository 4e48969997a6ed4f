"""Streaming runs over a data folder: each starts the stored tables it needs,
streams a source table through to its end and returns the stored result.

The source tables are read as file streams, so files added to a source
folder later are picked up by the next run from the same checkpoint.
A run on a folder that already has its tables goes on from them.
Without ``out_dir`` a run keeps its tables and checkpoints in a new folder
under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerwise import schemas
from ledgerwise.functions import month_bounds
from ledgerwise.plans import jobs
from ledgerwise.session import run_folder
from ledgerwise.sources import sinks, tables
from ledgerwise.streaming import edits as edit_streams
from ledgerwise.streaming import entries as entry_streams
from ledgerwise.streaming import monthly


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or run_folder(spark, name)).rstrip("/")


def _appended(spark: SparkSession, stored: DataFrame, ids_path: str, key: str) -> DataFrame:
    """The stored rows whose ids the stream recorded as its own."""
    ids = tables.read_if_present(spark, ids_path, f"{key} bigint")
    return stored.limit(0) if ids is None else stored.join(ids.distinct(), key, "left_semi")


def stream_cash_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the cash sheets (unless they are stored already), then stream the submissions
    into the ledger; return the rows the stream appended."""
    out = _out(spark, out_dir, "stream-cash-entries")
    jobs.stored_ledger(spark, data_dir, out)
    source = source or tables.stream_source(data_dir, "cash_entries")
    entry_streams.stream_cash_entries(
        spark, source, tables.books(spark, data_dir), tables.book_categories(spark, data_dir),
        f"{out}/ledger", f"{out}/cash_entry_quarantine", f"{out}/checkpoints/cash_entries",
        files_per_batch=files_per_batch, appended_path=f"{out}/cash_entries_appended",
    )
    appended = _appended(spark, jobs.read_ledger(spark, f"{out}/ledger"), f"{out}/cash_entries_appended", "txn_id")
    return appended.select(*schemas.LEDGER_COLUMNS)


def stream_holding_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the portfolio sheets (unless they are stored already), then stream the
    submissions in as open positions; return the positions the stream appended."""
    out = _out(spark, out_dir, "stream-holding-entries")
    jobs.stored_positions(spark, data_dir, out)
    source = source or tables.stream_source(data_dir, "holding_entries")
    entry_streams.stream_holding_entries(
        spark, source, tables.books(spark, data_dir), tables.book_categories(spark, data_dir),
        f"{out}/positions", f"{out}/holding_entry_quarantine", f"{out}/checkpoints/holding_entries",
        files_per_batch=files_per_batch, appended_path=f"{out}/holding_entries_appended",
    )
    appended = _appended(spark, jobs.read_positions(spark, f"{out}/positions"), f"{out}/holding_entries_appended", "position_id")
    return appended.select(*schemas.POSITION_COLUMNS)


def stream_cash_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the cash sheets (unless they are stored already), then stream the edit log into the stored ledger."""
    out = _out(spark, out_dir, "stream-cash-edits")
    jobs.stored_ledger(spark, data_dir, out)
    edit_streams.stream_cash_edits(
        spark, source or tables.stream_source(data_dir, "cash_edits"), f"{out}/ledger",
        f"{out}/cash_edit_state", f"{out}/checkpoints/cash_edits", files_per_batch=files_per_batch,
    )
    return jobs.read_ledger(spark, f"{out}/ledger")


def stream_holding_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the portfolio sheets (unless they are stored already), then stream the edit log into the stored positions."""
    out = _out(spark, out_dir, "stream-holding-edits")
    jobs.stored_positions(spark, data_dir, out)
    edit_streams.stream_holding_edits(
        spark, source or tables.stream_source(data_dir, "holding_edits"), f"{out}/positions",
        f"{out}/holding_edit_state", f"{out}/checkpoints/holding_edits", files_per_batch=files_per_batch,
    )
    return jobs.read_positions(spark, f"{out}/positions")


def stream_monthly_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the raw cash sheets into stored monthly net totals."""
    out = _out(spark, out_dir, "stream-monthly-balance")
    monthly.stream_monthly_balance(
        spark, source or tables.stream_source(data_dir, "cash_rows"), tables.books(spark, data_dir),
        f"{out}/monthly_balance", f"{out}/checkpoints/monthly_balance", files_per_batch=files_per_batch,
    )
    return sinks.stored_rows(spark.read.schema(monthly.TOTALS_SCHEMA).parquet(f"{out}/monthly_balance")).select(
        "ledger_id", "month", "net"
    )


def stream_month_headline(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, out_dir: str | None = None,
    source: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the cash sheets (unless they are stored already), then keep the month's
    headline current while the submissions stream in.

    Every month has its own headline and progress, so a run in the next month starts afresh."""
    out = _out(spark, out_dir, "stream-month-headline")
    month = month_bounds(as_of)[0].strftime("%Y-%m")
    ledger = jobs.stored_ledger(spark, data_dir, out)
    monthly.stream_month_headline(
        spark, source or tables.stream_source(data_dir, "cash_entries"), ledger, tables.books(spark, data_dir),
        tables.book_categories(spark, data_dir), as_of, f"{out}/month_headline/{month}",
        f"{out}/checkpoints/month_headline/{month}", files_per_batch=files_per_batch,
    )
    return sinks.stored_rows(spark.read.schema(monthly.HEADLINE_SCHEMA).parquet(f"{out}/month_headline/{month}")).select(
        "ledger_id", "spent", "balance"
    )
