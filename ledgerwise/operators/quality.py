"""Data-quality reports: double entries, late submissions, per-book profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise import schemas
from ledgerwise.functions import all_blank, month_number, utc_date

DOUBLE_ENTRY_FIELDS = ("ledger_id", "txn_date", "amount", "category", "description")


def suspected_double_entries(ledger: DataFrame) -> DataFrame:
    """Groups of rows equal in book, date, amount, category and description
    (NULL equals NULL, text compared exactly) under two or more row ids.

    Grouping keys treat NULLs as equal. The id list of a group is built by a
    grouped aggregate; a group is one movement typed again, so its size is
    the number of copies, not the size of a book.
    """
    groups = ledger.groupBy(*DOUBLE_ENTRY_FIELDS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_list("txn_id")).alias("txn_ids"),
    )
    return groups.where(F.col("n_rows") >= 2)


def late_entries(entries: DataFrame) -> DataFrame:
    """Submissions recorded in a later calendar month (UTC) than their
    movement's date; ``months_late`` is at least 1."""
    subs = entries.dropDuplicates(["entry_id"])
    late = (month_number(utc_date("entered_at")) - month_number("txn_date")).cast("int")
    return subs.select("entry_id", "ledger_id", "txn_date", "entered_at", late.alias("months_late")).where(
        F.col("months_late") >= 1
    )


def book_profile(
    books: DataFrame,
    raw_cash: DataFrame,
    parsed_cash: DataFrame,
    cash_off_domain: DataFrame,
    raw_holdings: DataFrame,
    parsed_holdings: DataFrame,
    holding_off_domain: DataFrame,
) -> DataFrame:
    """Raw, blank, rejected and clean row counts, clean date range and
    off-domain rows of every book; cash books are measured on the cash
    sheets, portfolios on the portfolio sheets."""

    def measure(kind: str, raw: DataFrame, cells: tuple[str, ...], parsed: DataFrame, date_col: str,
                off: DataFrame) -> DataFrame:
        raw_counts = raw.groupBy("ledger_id").agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count(F.when(all_blank(*cells), 1)).alias("blank_rows"),
        )
        parsed_counts = parsed.groupBy("ledger_id").agg(
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_rows"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("clean_rows"),
            F.min(F.when(F.col("reason").isNull(), F.col(date_col))).alias("first_date"),
            F.max(F.when(F.col("reason").isNull(), F.col(date_col))).alias("last_date"),
        )
        off_counts = off.groupBy("ledger_id").agg(F.count(F.lit(1)).alias("off_domain_rows"))
        mine = books.where(F.col("kind") == kind).select("ledger_id", "kind")
        return (
            mine.join(raw_counts, "ledger_id", "left")
            .join(parsed_counts, "ledger_id", "left")
            .join(off_counts, "ledger_id", "left")
        )

    cash = measure("cash", raw_cash, schemas.CASH_CELLS, parsed_cash, "txn_date", cash_off_domain)
    held = measure(
        "positions", raw_holdings, schemas.HOLDING_CELLS, parsed_holdings, "opening_value", holding_off_domain
    )
    other = books.where(~F.col("kind").isin("cash", "positions")).select("ledger_id", "kind")
    counts = ("raw_rows", "blank_rows", "rejected_rows", "clean_rows")
    both = cash.unionByName(held).unionByName(other, allowMissingColumns=True)
    return both.select(
        "ledger_id",
        "kind",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "first_date",
        "last_date",
        F.coalesce(F.col("off_domain_rows"), F.lit(0)).cast("bigint").alias("off_domain_rows"),
    )
