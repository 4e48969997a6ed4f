"""The clean inputs every report starts from, read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.operators import ingest
from ledgerwise.sources import tables


def parsed_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.spread(tables.cash_rows(spark, data_dir))
    return ingest.parse_cash_rows(raw, tables.books(spark, data_dir))


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, validated ledger built from the raw cash sheets."""
    return ingest.clean_cash_rows(parsed_cash(spark, data_dir))


def parsed_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.spread(tables.holding_rows(spark, data_dir))
    return ingest.parse_holding_rows(raw, tables.books(spark, data_dir))


def clean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, validated positions built from the raw portfolio sheets."""
    return ingest.clean_holding_rows(parsed_holdings(spark, data_dir))
