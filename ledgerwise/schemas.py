"""Declared schemas of the stored tables.

Every source is read with its schema declared up front: raw sheet exports as
text cells, form submissions and edit logs as typed rows, and the clean
tables in their typed storage form.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BOOKS = _struct(
    ("ledger_id", StringType()),
    ("label", StringType()),
    ("kind", StringType()),
    ("n_cols", IntegerType()),
    ("currency", StringType()),
)

BOOK_CATEGORIES = _struct(
    ("ledger_id", StringType()),
    ("category", StringType()),
    ("ordinal", IntegerType()),
    ("default_income", BooleanType()),
)

# The six cells of a cash sheet, in sheet order.
CASH_CELLS = ("date", "amount", "category", "description", "recurrent", "include")

RAW_CASH = _struct(
    ("txn_id", LongType()),
    ("ledger_id", StringType()),
    *((name, StringType()) for name in CASH_CELLS),
    ("extra", StringType()),
)

# The eight cells of a portfolio sheet, in sheet order.
HOLDING_CELLS = (
    "investment",
    "platform",
    "asset_type",
    "opening_date",
    "amount_opening",
    "closing_date",
    "amount_closing",
    "comments",
)

RAW_HOLDINGS = _struct(
    ("position_id", LongType()),
    ("ledger_id", StringType()),
    *((name, StringType()) for name in HOLDING_CELLS),
)

LEDGER = _struct(
    ("ledger_id", StringType()),
    ("txn_id", LongType()),
    ("txn_date", DateType()),
    ("amount", MONEY),
    ("category", StringType()),
    ("description", StringType()),
    ("is_recurrent", BooleanType()),
    ("is_included", BooleanType()),
)
LEDGER_COLUMNS = tuple(f.name for f in LEDGER.fields)

POSITIONS = _struct(
    ("ledger_id", StringType()),
    ("position_id", LongType()),
    ("investment", StringType()),
    ("platform", StringType()),
    ("asset_type", StringType()),
    ("opening_date", DateType()),
    ("amount_opening", MONEY),
    ("closing_date", DateType()),
    ("amount_closing", MONEY),
    ("comments", StringType()),
)
POSITION_COLUMNS = tuple(f.name for f in POSITIONS.fields)

CASH_ENTRIES = _struct(
    ("entry_id", LongType()),
    ("ledger_id", StringType()),
    ("entered_at", TimestampType()),
    ("txn_date", DateType()),
    ("amount", MONEY),
    ("category", StringType()),
    ("description", StringType()),
    ("direction", StringType()),
    ("is_recurrent", BooleanType()),
    ("is_included", BooleanType()),
)

HOLDING_ENTRIES = _struct(
    ("entry_id", LongType()),
    ("ledger_id", StringType()),
    ("entered_at", TimestampType()),
    ("investment", StringType()),
    ("platform", StringType()),
    ("asset_type", StringType()),
    ("opening_date", DateType()),
    ("amount_opening", MONEY),
    ("comments", StringType()),
)

CASH_EDITS = _struct(
    ("seq", LongType()),
    ("ledger_id", StringType()),
    ("txn_id", LongType()),
    ("op", StringType()),
    ("edited_at", TimestampType()),
    ("txn_date", DateType()),
    ("amount", MONEY),
    ("category", StringType()),
    ("description", StringType()),
    ("is_recurrent", BooleanType()),
    ("is_included", BooleanType()),
)

HOLDING_EDITS = _struct(
    ("seq", LongType()),
    ("ledger_id", StringType()),
    ("position_id", LongType()),
    ("op", StringType()),
    ("edited_at", TimestampType()),
    ("investment", StringType()),
    ("platform", StringType()),
    ("asset_type", StringType()),
    ("opening_date", DateType()),
    ("amount_opening", MONEY),
    ("closing_date", DateType()),
    ("amount_closing", MONEY),
    ("comments", StringType()),
)

# Stored name of each source table and its declared schema.
TABLES = {
    "books": BOOKS,
    "book_categories": BOOK_CATEGORIES,
    "cash_rows": RAW_CASH,
    "holding_rows": RAW_HOLDINGS,
    "cash_entries": CASH_ENTRIES,
    "holding_entries": HOLDING_ENTRIES,
    "cash_edits": CASH_EDITS,
    "holding_edits": HOLDING_EDITS,
}
