"""Starting streams over table folders and running them to the end of their input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files of a folder (or one file), in arrival order.

    New files dropped into the folder are picked up by later batches; the
    checkpoint remembers which files were read.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    until_caught_up: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` on each micro-batch.

    ``until_caught_up`` processes everything available now and stops, which
    suits scheduled runs; otherwise the stream keeps running.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` stream has read all its input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
