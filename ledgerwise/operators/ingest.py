"""Ingest of raw sheet exports: drop blank lines, type the cells, quarantine junk.

One pass over the raw rows produces a *parsed* frame holding both the typed
columns and the first failing check (``reason``). Clean rows are those with
no reason; rejects are the rest. Both come from the same plan, so a job that
writes both shares one scan and one join to the book catalog.

The join to ``books`` is left to Catalyst: a catalog small enough is
broadcast (its size is checked against ``autoBroadcastJoinThreshold``), a
large one is shuffled, and adaptive execution splits a skewed book.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise import schemas
from ledgerwise.functions.cells import (
    all_blank,
    amount_from_text,
    date_from_text,
    date_part_text,
    flag_from_text,
    trimmed,
)

CASH_REASONS = ("unknown_book", "bad_date", "bad_amount", "bad_flag")
HOLDING_REASONS = ("unknown_book", "bad_date", "bad_amount")


def books_of_kind(books: DataFrame, kind: str) -> DataFrame:
    """Ledger ids of the books of one kind (``cash`` or ``positions``)."""
    return books.where(F.col("kind") == kind).select("ledger_id").distinct()


def _with_known_book(raw: DataFrame, books: DataFrame, kind: str) -> DataFrame:
    known = books_of_kind(books, kind).withColumn("_known_book", F.lit(True))
    return raw.join(known, "ledger_id", "left")


def _with_values(text: DataFrame, **values: Column) -> DataFrame:
    """Add the typed cells, each parsed once per row.

    As plain columns they would be parsed again for every use, since Catalyst copies their
    expressions into filters on ``reason``. It doesn't do that with the columns of a generator.
    """
    return text.select("*", F.inline(F.array(F.struct(*(value.alias(name) for name, value in values.items())))))


def parse_cash_rows(raw: DataFrame, books: DataFrame) -> DataFrame:
    """Non-blank raw cash rows with typed cells and the first failing check.

    ``reason`` is NULL for an accepted row, else one of ``CASH_REASONS`` in
    that order of precedence.
    """
    cells = schemas.CASH_CELLS
    rows = _with_known_book(raw.where(~all_blank(*cells)), books, "cash")
    # Trim each typed cell once; the parsers then read plain columns, which
    # keeps the generated code small.
    text = rows.withColumns({f"_{c}": trimmed(c) for c in ("date", "amount", "recurrent", "include")})
    text = text.withColumn("_date_ymd", date_part_text("_date"))
    typed = _with_values(
        text,
        txn_date=date_from_text("_date_ymd"),
        amount_value=amount_from_text("_amount"),
        is_recurrent=flag_from_text("_recurrent"),
        is_included=flag_from_text("_include"),
    )

    def bad(cell: str, value: str) -> F.Column:
        return F.col(f"_{cell}").isNotNull() & F.col(value).isNull()

    reason = (
        F.when(F.col("_known_book").isNull(), "unknown_book")
        .when(bad("date", "txn_date"), "bad_date")
        .when(bad("amount", "amount_value"), "bad_amount")
        .when(bad("recurrent", "is_recurrent") | bad("include", "is_included"), "bad_flag")
    )
    return typed.withColumn("reason", reason).drop(*(c for c in typed.columns if c.startswith("_")))


def clean_cash_rows(parsed: DataFrame) -> DataFrame:
    """Accepted rows of ``parse_cash_rows`` in the typed ledger schema."""
    return parsed.where(F.col("reason").isNull()).select(
        "ledger_id",
        "txn_id",
        "txn_date",
        F.col("amount_value").alias("amount"),
        "category",
        "description",
        "is_recurrent",
        "is_included",
    )


def cash_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected rows of ``parse_cash_rows`` with their reason and raw cells."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "txn_id",
        "ledger_id",
        "reason",
        F.col("date").alias("raw_date"),
        F.col("amount").alias("raw_amount"),
    )


def parse_holding_rows(raw: DataFrame, books: DataFrame) -> DataFrame:
    """Non-blank raw position rows with typed cells and the first failing check."""
    cells = schemas.HOLDING_CELLS
    rows = _with_known_book(raw.where(~all_blank(*cells)), books, "positions")
    typed_cells = ("opening_date", "closing_date", "amount_opening", "amount_closing")
    text = rows.withColumns({f"_{c}": trimmed(c) for c in typed_cells})
    text = text.withColumns(
        {
            "_opening_ymd": date_part_text("_opening_date"),
            "_closing_ymd": date_part_text("_closing_date"),
        }
    )
    typed = _with_values(
        text,
        opening_value=date_from_text("_opening_ymd"),
        closing_value=date_from_text("_closing_ymd"),
        amount_opening_value=amount_from_text("_amount_opening"),
        amount_closing_value=amount_from_text("_amount_closing"),
    )

    def bad(cell: str, value: str) -> F.Column:
        return F.col(f"_{cell}").isNotNull() & F.col(value).isNull()

    reason = (
        F.when(F.col("_known_book").isNull(), "unknown_book")
        .when(bad("opening_date", "opening_value") | bad("closing_date", "closing_value"), "bad_date")
        .when(
            bad("amount_opening", "amount_opening_value") | bad("amount_closing", "amount_closing_value"),
            "bad_amount",
        )
    )
    return typed.withColumn("reason", reason).drop(*(c for c in typed.columns if c.startswith("_")))


def clean_holding_rows(parsed: DataFrame) -> DataFrame:
    """Accepted rows of ``parse_holding_rows`` in the typed positions schema."""
    return parsed.where(F.col("reason").isNull()).select(
        "ledger_id",
        "position_id",
        "investment",
        "platform",
        "asset_type",
        F.col("opening_value").alias("opening_date"),
        F.col("amount_opening_value").alias("amount_opening"),
        F.col("closing_value").alias("closing_date"),
        F.col("amount_closing_value").alias("amount_closing"),
        "comments",
    )


def holding_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("position_id", "ledger_id", "reason")
