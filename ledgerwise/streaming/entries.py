"""Append form submissions to the stored tables as they arrive, exactly once.

Each micro-batch is validated and signed like the batch job, then only the
ids not yet stored are appended, to the table and to its quarantine. The
write is therefore idempotent: a batch that runs again after a stop finds
its rows already stored and appends nothing, and a submission repeated in a
later batch is skipped. The stream's checkpoint records which input files
were read, so a restart neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwise import schemas
from ledgerwise.operators import entries
from ledgerwise.sources import sinks
from ledgerwise.sources.tables import read_if_present
from ledgerwise.streaming.runner import file_stream, run_to_end, start_batches


def _append_new(spark: SparkSession, rows: DataFrame, path: str, key: str, partitioned: bool, ids_path: str | None = None) -> None:
    """Append the rows whose key isn't stored yet. Their keys go to ``ids_path`` first, so a batch
    that is stopped in between and run again still appends and records all of them."""
    existing = read_if_present(spark, path)
    existing = sinks.stored_rows(existing) if existing is not None and partitioned else existing
    fresh = rows if existing is None else entries.not_yet_present(rows, existing, key)
    if ids_path is not None:
        fresh.select(key).write.mode("append").parquet(ids_path)
    if partitioned:
        sinks.append_table(fresh, path)
    else:
        fresh.write.mode("append").parquet(path)


def stream_cash_entries(
    spark: SparkSession,
    entries_path: str,
    books: DataFrame,
    categories: DataFrame,
    ledger_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
    appended_path: str | None = None,
):
    """Append accepted cash submissions to the ledger at ``ledger_path`` and
    rejected ones to ``quarantine_path``, each entry id once. The ids of appended
    rows are kept at ``appended_path``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        validated = entries.validate_cash_entries(batch, books, categories).persist()
        accepted = validated.where("reason IS NULL").drop("reason")
        rows = entries.cash_entries_to_rows(accepted, categories)
        _append_new(spark, rows, ledger_path, "txn_id", partitioned=True, ids_path=appended_path)
        _append_new(spark, entries.cash_entry_rejects(validated), quarantine_path, "entry_id", partitioned=False)
        validated.unpersist()
        batch.unpersist()

    stream = file_stream(spark, entries_path, schemas.CASH_ENTRIES, files_per_batch)
    query = start_batches(stream, handle, checkpoint, until_caught_up)
    if until_caught_up:
        run_to_end(query)
    return query


def stream_holding_entries(
    spark: SparkSession,
    entries_path: str,
    books: DataFrame,
    categories: DataFrame,
    positions_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
    appended_path: str | None = None,
):
    """Append accepted position submissions as open positions, each id once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        validated = entries.validate_holding_entries(batch, books, categories).persist()
        accepted = validated.where("reason IS NULL").drop("reason")
        rows = entries.holding_entries_to_rows(accepted)
        _append_new(spark, rows, positions_path, "position_id", partitioned=True, ids_path=appended_path)
        _append_new(
            spark, entries.holding_entry_rejects(validated), quarantine_path, "entry_id", partitioned=False
        )
        validated.unpersist()
        batch.unpersist()

    stream = file_stream(spark, entries_path, schemas.HOLDING_ENTRIES, files_per_batch)
    query = start_batches(stream, handle, checkpoint, until_caught_up)
    if until_caught_up:
        run_to_end(query)
    return query

