"""Readers for the stored tables and for sheet exports.

Each table is read with its declared schema, so no job infers types from the
data and a column missing from a file reads as NULL instead of failing late.
Parquet is the storage format; CSV sheet exports are read with an all-text
schema so that junk cells reach the ingest rules instead of a parser error.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerwise import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_source(data_dir: str, name: str) -> str:
    """A stream source for a stored table, whether it is one file or a folder
    of files: a glob on its name (file stream sources need a folder or a glob)."""
    return table_path(data_dir, name) + "*"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the stored source tables with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_sheets(spark: SparkSession, folder: str, cells: tuple[str, ...]) -> DataFrame:
    """CSV sheets stored as ``<folder>/ledger_id=<book>/<file>.csv``, one row per sheet line.

    ``sheet_row`` is a line's place in its book's sheet, from 1 after the header. A sheet may span
    several files, each with a header; they follow each other in the order of their names. A quoted
    cell may hold commas and line breaks, so one task reads a file as a whole. Cells stay text, and
    empty ones are NULL; surplus columns are ignored.
    """
    text = StructType([StructField(name, StringType()) for name in (*cells, "ledger_id")])
    lines = (
        spark.read.schema(text)
        .options(header=True, enforceSchema=True, mode="PERMISSIVE", multiLine=True, escape='"', emptyValue="")
        .csv(folder)
        .select("ledger_id", *(F.nullif(c, F.lit("")).alias(c) for c in cells), F.col("_metadata.file_name").alias("_file"),
                F.monotonically_increasing_id().alias("_line"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Ids grow with the lines of a file, so its first one turns them into places.
    files = lines.groupBy("ledger_id", "_file").agg(F.min("_line").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("ledger_id").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0))).drop("_lines")
    place = F.col("_line") - F.col("_first") + F.col("_before") + 1
    # One short row per file, so that a large sheet's lines needn't meet in one task.
    return lines.join(F.broadcast(starts), ["ledger_id", "_file"]).select("ledger_id", place.alias("sheet_row"), *cells)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write of the whole table has ended: Spark then leaves a success marker.

    A table without one was stopped midway and has to be built again."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


SCAN_PARTITIONS = "spark.ledgerwise.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal raw rows over as many partitions as the session's ``SCAN_PARTITIONS`` says.

    Without that setting the scan stays as it is. The setting pays only where
    an export is one file with one row group, which a single task would parse.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "books")


def book_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_categories")


def cash_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cash_rows")


def holding_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holding_rows")


def cash_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cash_entries")


def holding_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holding_entries")


def cash_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cash_edits")


def holding_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holding_edits")


def read_if_present(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The stored table at ``path``, or None before its first write."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
