"""Monthly totals and the month headline kept current by streaming aggregation.

Running sums live in Spark's state store, inside the stream's checkpoint,
so a restart resumes them without counting any input twice. No watermark is
set: a row for a long-past month still updates that month. Each micro-batch
emits the changed groups with their full current values, which replace the
stored rows book by book, so writing a batch again is harmless.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise import schemas
from ledgerwise.functions import expense_part, in_month, month_start
from ledgerwise.operators import cashflow, entries, ingest
from ledgerwise.operators.ingest import books_of_kind
from ledgerwise.sources import sinks
from ledgerwise.sources.tables import is_complete
from ledgerwise.streaming.runner import file_stream, run_to_end


TOTALS_SCHEMA = "ledger_id string, month date, net decimal(28,2)"
HEADLINE_SCHEMA = "ledger_id string, spent decimal(28,2), balance decimal(28,2)"


def _upsert_by_book(spark: SparkSession, updated: DataFrame, path: str, keys: list[str], schema: str) -> None:
    """Replace the stored rows of the updated groups, rewriting only their books."""
    # Kept, since every use would run the batch again.
    updated = updated.persist()
    try:
        books = updated.select("ledger_id").distinct()
        stored = sinks.stored_rows(spark.read.schema(schema).parquet(path))
        columns = stored.columns
        unchanged = stored.join(F.broadcast(books), "ledger_id", "left_semi").join(updated.select(*keys), keys, "left_anti")
        sinks.save_books(spark, unchanged.unionByName(updated.select(*columns)), path, books)
    finally:
        updated.unpersist()


def stream_monthly_balance(
    spark: SparkSession,
    rows_path: str,
    books: DataFrame,
    totals_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
):
    """Net per book and month of the kept, dated rows of streaming raw cash
    sheets, stored at ``totals_path`` partitioned by book."""
    raw = file_stream(spark, rows_path, schemas.RAW_CASH, files_per_batch)
    kept = cashflow.dated(cashflow.flag_filter(ingest.clean_cash_rows(ingest.parse_cash_rows(raw, books))))
    sums = kept.groupBy("ledger_id", month_start("txn_date").alias("month")).agg(
        F.sum("amount").alias("_sum")
    )
    if not is_complete(spark, totals_path):
        sinks.write_table(spark.createDataFrame([], TOTALS_SCHEMA), totals_path, books=books)

    def handle(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select("ledger_id", "month", F.coalesce(F.col("_sum"), F.lit(0)).alias("net"))
        _upsert_by_book(spark, updated, totals_path, ["ledger_id", "month"], TOTALS_SCHEMA)

    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        run_to_end(query)
    return query


def stream_month_headline(
    spark: SparkSession,
    entries_path: str,
    ledger: DataFrame,
    books: DataFrame,
    categories: DataFrame,
    as_of: _dt.date | str | None,
    headline_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
):
    """This month's spending and balance of every cash book, starting from the
    stored ledger and adding each accepted submission once as it streams in.

    The starting headline is written first; streamed sums of the month's
    accepted, kept submissions are added to it for the books they change.
    """
    base = cashflow.month_headline(cashflow.flag_filter(ledger), books, as_of)
    base_path = headline_path.rstrip("/") + "_start"
    if not is_complete(spark, base_path):
        sinks.write_table(base, base_path, books=books)
    if not is_complete(spark, headline_path):
        start = sinks.stored_rows(spark.read.schema(HEADLINE_SCHEMA).parquet(base_path))
        sinks.write_table(start, headline_path, books=books)
    stored_ids = ledger.select("txn_id").withColumn("_stored", F.lit(True))
    stream = file_stream(spark, entries_path, schemas.CASH_ENTRIES, files_per_batch).dropDuplicates(["entry_id"])
    cash_books = books_of_kind(books, "cash").withColumn("_book", F.lit(True))
    domain = categories.select("ledger_id", "category").distinct().withColumn("_allowed", F.lit(True))
    accepted = (
        stream.join(cash_books, "ledger_id", "left")
        .join(domain, ["ledger_id", "category"], "left")
        .where(F.col("_book").isNotNull() & F.col("_allowed").isNotNull())
        .drop("_book", "_allowed")
    )
    rows = entries.cash_entries_to_rows(accepted, categories)
    fresh = rows.join(stored_ids, "txn_id", "left").where(F.col("_stored").isNull()).drop("_stored")
    month_rows = cashflow.flag_filter(fresh).where(in_month("txn_date", as_of))
    sums = month_rows.groupBy("ledger_id").agg(
        F.sum(expense_part("amount")).alias("_neg"), F.sum("amount").alias("_net")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = sinks.stored_rows(spark.read.schema(HEADLINE_SCHEMA).parquet(base_path))
        updated = batch.join(start, "ledger_id").select(
            "ledger_id",
            (F.col("spent") - F.coalesce(F.col("_neg"), F.lit(0))).cast("decimal(28,2)").alias("spent"),
            (F.col("balance") + F.coalesce(F.col("_net"), F.lit(0))).cast("decimal(28,2)").alias("balance"),
        )
        _upsert_by_book(spark, updated, headline_path, ["ledger_id"], HEADLINE_SCHEMA)

    writer = sums.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        run_to_end(query)
    return query
