"""Form submissions: turn them into ledger or position rows, validate, append once.

A submission may be delivered several times under one ``entry_id``; the copies
are identical, so one representative per id is kept. Validation is two
left joins to the book catalog and the category domain, which Catalyst
broadcasts when the dimensions are small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise import schemas
from ledgerwise.functions import signed_amount
from ledgerwise.operators.ingest import books_of_kind


def distinct_submissions(entries: DataFrame) -> DataFrame:
    """One row per ``entry_id`` (repeated deliveries are identical copies)."""
    return entries.dropDuplicates(["entry_id"])


def category_domain(categories: DataFrame) -> DataFrame:
    """Distinct (ledger_id, category) pairs with the category's income default."""
    return categories.groupBy("ledger_id", "category").agg(
        F.max(F.col("default_income").cast("int")).cast("boolean").alias("default_income")
    )


def cash_entries_to_rows(entries: DataFrame, categories: DataFrame, *further: str) -> DataFrame:
    """Signed ledger rows for every submission, without validating it, with any ``further`` columns.

    Direction is the stored one, else income when the book lists the category
    with ``default_income``, else expense. An expense negates the typed
    amount, so a typed negative expense becomes positive. Missing flags
    become true.
    """
    subs = distinct_submissions(entries)
    defaults = category_domain(categories)
    joined = subs.join(defaults, ["ledger_id", "category"], "left")
    direction = F.lower(F.col("direction"))
    income = (
        F.when(direction == "income", F.lit(True))
        .when(direction == "expense", F.lit(False))
        .otherwise(F.coalesce(F.col("default_income"), F.lit(False)))
    )
    return joined.select(
        "ledger_id",
        F.col("entry_id").alias("txn_id"),
        "txn_date",
        signed_amount("amount", income).cast("decimal(18,2)").alias("amount"),
        "category",
        "description",
        F.coalesce(F.col("is_recurrent"), F.lit(True)).alias("is_recurrent"),
        F.coalesce(F.col("is_included"), F.lit(True)).alias("is_included"),
        *further,
    )


def holding_entries_to_rows(entries: DataFrame) -> DataFrame:
    """Open position rows for every submission, without validating it."""
    return distinct_submissions(entries).select(
        "ledger_id",
        F.col("entry_id").alias("position_id"),
        "investment",
        "platform",
        "asset_type",
        "opening_date",
        "amount_opening",
        F.lit(None).cast("date").alias("closing_date"),
        F.lit(None).cast(schemas.MONEY).alias("amount_closing"),
        "comments",
    )


def _validated(subs: DataFrame, books: DataFrame, categories: DataFrame, kind: str, field: str,
               bad_reason: str) -> DataFrame:
    known = books_of_kind(books, kind).withColumn("_book", F.lit(True))
    domain = (
        categories.select("ledger_id", F.col("category").alias(field))
        .distinct()
        .withColumn("_allowed", F.lit(True))
    )
    joined = subs.join(known, "ledger_id", "left").join(domain, ["ledger_id", field], "left")
    reason = F.when(F.col("_book").isNull(), "unknown_book").when(F.col("_allowed").isNull(), bad_reason)
    return joined.withColumn("reason", reason).drop("_book", "_allowed")


def validate_cash_entries(entries: DataFrame, books: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct submissions with ``reason``: NULL when accepted, else
    ``unknown_book`` (not a cash book) or ``bad_category`` (not exactly one of
    the book's categories)."""
    return _validated(distinct_submissions(entries), books, categories, "cash", "category", "bad_category")


def validate_holding_entries(entries: DataFrame, books: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct submissions with ``reason``: ``unknown_book`` or ``bad_type``."""
    return _validated(
        distinct_submissions(entries), books, categories, "positions", "asset_type", "bad_type"
    )


def cash_entry_rejects(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("entry_id", "ledger_id", "category", "reason")


def holding_entry_rejects(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(
        "entry_id", "ledger_id", "asset_type", "reason"
    )


def not_yet_present(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not already stored.

    The stored table is only probed for the incoming keys (a semi join with
    the incoming side as build side), so appending a small batch reads one
    column of the stored table and never shuffles it.
    """
    present = existing.select(key).join(rows.select(key), key, "left_semi")
    return rows.join(present, key, "left_anti").select(*rows.columns)


def accepted_cash_rows(entries: DataFrame, books: DataFrame, categories: DataFrame,
                       ledger: DataFrame) -> DataFrame:
    """Rows to append to the ledger: accepted submissions, signed, with
    default flags, and not yet present in the ledger."""
    validated = validate_cash_entries(entries, books, categories)
    accepted = validated.where(F.col("reason").isNull()).drop("reason")
    rows = cash_entries_to_rows(accepted, categories)
    return not_yet_present(rows, ledger, "txn_id")


def accepted_position_rows(entries: DataFrame, books: DataFrame, categories: DataFrame,
                           positions: DataFrame) -> DataFrame:
    """Open positions to append: accepted submissions not yet present."""
    validated = validate_holding_entries(entries, books, categories)
    accepted = validated.where(F.col("reason").isNull()).drop("reason")
    rows = holding_entries_to_rows(accepted)
    return not_yet_present(rows, positions, "position_id")
