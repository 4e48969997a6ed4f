"""Apply an edit log to a stored table continuously, the highest seq winning.

Durable state is a table of the winning change per key (tombstones for
deletes included), stored next to the table and partitioned by book. For
each micro-batch:

1. the batch's latest change per key is compared with the stored winner of
   the same key; only strictly newer changes go on, so a change arriving
   after a higher seq for its key was applied cannot undo it;
2. the books those changes touch are rewritten with the changes applied
   (staged, book by book; books left empty are cleared);
3. the winners of those books are rewritten in the state table.

Every step is idempotent: a batch that runs again after a stop between steps
computes the same newer changes and writes the same books. The outcome is
the same for any batching, arrival order or number of restarts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwise import schemas
from ledgerwise.operators import edits
from ledgerwise.sources import sinks
from ledgerwise.sources.tables import read_if_present
from ledgerwise.streaming.runner import file_stream, run_to_end, start_batches


def newer_changes(batch: DataFrame, state: DataFrame | None, key: str) -> DataFrame:
    """The batch's latest change per key, kept only when its seq is above the
    stored winner's."""
    latest = edits.latest_changes(batch, key)
    if state is None:
        return latest
    stored = state.join(latest.select(key), key, "left_semi").select(key, F.col("seq").alias("_stored_seq"))
    return (
        latest.join(stored, key, "left")
        .where(F.col("_stored_seq").isNull() | (F.col("seq") > F.col("_stored_seq")))
        .drop("_stored_seq")
    )


def apply_batch(
    spark: SparkSession,
    batch: DataFrame,
    key: str,
    table_schema: StructType,
    true_by_default: tuple[str, ...],
    table_path: str,
    state_path: str,
) -> None:
    """Apply one batch of changes to the table and the winners' state."""
    columns = tuple(f.name for f in table_schema.fields)
    state = read_if_present(spark, state_path, batch.schema)
    state = None if state is None else sinks.stored_rows(state)
    newer = newer_changes(batch, state, key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if newer.isEmpty():
            return
        table = sinks.stored_rows(spark.read.schema(table_schema).parquet(table_path)).select(*columns)
        keys = newer.select(key)
        held = table.join(keys, key, "left_semi").select("ledger_id")
        named = newer.select("ledger_id")
        touched = named.unionByName(held)
        if state is not None:
            touched = touched.unionByName(state.join(keys, key, "left_semi").select("ledger_id"))
        # The books are fixed before either table is rewritten.
        touched = touched.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        touched.count()
        among = F.broadcast(touched)
        merged = edits.apply_changes(
            table.join(among, "ledger_id", "left_semi"), newer, key, columns, true_by_default
        )
        sinks.save_books(spark, merged, table_path, touched)
        winners = newer.select(*batch.columns)
        if state is not None:
            kept = state.join(among, "ledger_id", "left_semi").join(keys, key, "left_anti")
            winners = kept.select(*batch.columns).unionByName(winners)
        sinks.save_books(spark, winners, state_path, touched)
        touched.unpersist()
    finally:
        newer.unpersist()


def _stream_edits(
    spark: SparkSession,
    edits_path: str,
    schema: StructType,
    key: str,
    table_schema: StructType,
    true_by_default: tuple[str, ...],
    table_path: str,
    state_path: str,
    checkpoint: str,
    files_per_batch: int | None,
    until_caught_up: bool,
):
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, key, table_schema, true_by_default, table_path, state_path)

    stream = file_stream(spark, edits_path, schema, files_per_batch)
    query = start_batches(stream, handle, checkpoint, until_caught_up)
    if until_caught_up:
        run_to_end(query)
    return query


def stream_cash_edits(
    spark: SparkSession,
    edits_path: str,
    ledger_path: str,
    state_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
):
    """Keep the ledger at ``ledger_path`` merged with a streaming cash edit log."""
    return _stream_edits(
        spark, edits_path, schemas.CASH_EDITS, edits.CASH_KEY, schemas.LEDGER,
        ("is_recurrent", "is_included"), ledger_path, state_path, checkpoint, files_per_batch, until_caught_up,
    )


def stream_holding_edits(
    spark: SparkSession,
    edits_path: str,
    positions_path: str,
    state_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
):
    """Keep the positions at ``positions_path`` merged with a streaming portfolio edit log."""
    return _stream_edits(
        spark, edits_path, schemas.HOLDING_EDITS, edits.HOLDING_KEY, schemas.POSITIONS,
        (), positions_path, state_path, checkpoint, files_per_batch, until_caught_up,
    )
