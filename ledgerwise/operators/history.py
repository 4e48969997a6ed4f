"""Reports over the whole history of a book: restatements, capital held, unusual months, payees.

Windows run over months or over the few best payees only, never over raw rows.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerwise.functions import month_number, month_start, sum0, trimmed
from ledgerwise.operators.ingest import books_of_kind

_STATE = ("ledger_id", "txn_date", "amount", "is_recurrent", "is_included")


def _before(column: str, instant: dt.datetime) -> Column:
    """The stored instant is earlier than this one, whatever the session's time zone."""
    utc = instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)
    return F.unix_micros(column) < F.lit((utc - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))


def restated_months(ledger: DataFrame, appended: DataFrame, edits: DataFrame, books: DataFrame,
                    first: dt.datetime, second: dt.datetime) -> DataFrame:
    """Months that had ended by ``first`` and whose net differs in the ledger known at ``second``.

    ``appended`` holds ledger rows from submissions with their ``entered_at``. Stored rows,
    submissions and changes are versions of a row; the highest one known at an instant counts: a
    change beats a stored row, which beats a submission. One shuffle finds both states of every row.
    """
    state = F.struct(*_STATE).alias("state")
    always = F.lit(True)
    kept = F.struct("ledger_id", "txn_date", "amount", *(F.coalesce(c, F.lit(True)).alias(c) for c in _STATE[3:]))
    versions = (
        appended.select("txn_id", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("seq"), state,
                        _before("entered_at", first).alias("early"), _before("entered_at", second).alias("late"))
        .unionByName(ledger.select("txn_id", F.lit(1).alias("kind"), F.lit(0).cast("long").alias("seq"), state,
                                   always.alias("early"), always.alias("late")))
        .unionByName(edits.select("txn_id", F.lit(2).alias("kind"), "seq", F.when(F.col("op") != "delete", kept).alias("state"),
                                  _before("edited_at", first).alias("early"), _before("edited_at", second).alias("late")))
    )
    latest = lambda known: F.max_by("state", F.when(F.col(known), F.struct("kind", "seq")))
    rows = versions.groupBy("txn_id").agg(latest("early").alias("early"), latest("late").alias("late"))
    states = (F.struct(F.lit(x).alias("known"), F.col(x).alias("row")) for x in ("early", "late"))
    both = rows.select(F.explode(F.array(*states)).alias("v"))
    kept_rows = both.select("v.known", "v.row.*").where("is_recurrent IS NOT NULL AND is_included AND txn_date IS NOT NULL")
    net = lambda known: F.coalesce(F.sum(F.when(F.col("known") == known, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    nets = kept_rows.groupBy("ledger_id", month_start("txn_date").alias("month")).agg(
        net("early").alias("net_first"), net("late").alias("net_second"))
    ended = F.add_months("month", 1) <= F.lit(first.astimezone(dt.timezone.utc).date() if first.tzinfo else first.date())
    return nets.where(ended & (F.col("net_first") != F.col("net_second"))).join(
        books_of_kind(books, "cash"), "ledger_id", "left_semi"
    ).select("ledger_id", "month", "net_first", "net_second", (F.col("net_second") - F.col("net_first")).alias("change"))


def portfolio_value_series(positions: DataFrame) -> DataFrame:
    """Positions held and their capital at cost at the end of every month of a portfolio.

    A position adds its amount in the month that it opens and takes it back in the month that
    it closes. One that closes in its opening month or earlier never counts.
    """
    opened, closed = month_start("opening_date"), month_start("closing_date")
    dated = positions.where("opening_date IS NOT NULL").select(
        "ledger_id", opened.alias("opened"), closed.alias("closed"), F.coalesce("amount_opening", F.lit(0)).alias("amount"))
    held = F.col("closed").isNull() | (F.col("closed") > F.col("opened"))
    event = lambda month, sign: F.struct(
        F.col(month).alias("month"), F.when(held, sign).otherwise(0).alias("n"), F.when(held, sign * F.col("amount")).otherwise(0).alias("amount"))
    events = dated.select("ledger_id", F.explode(F.array(event("opened", 1), event("closed", -1))).alias("e"), "opened").where("e.month >= opened")
    months = events.groupBy("ledger_id", "e.month").agg(F.sum("e.n").alias("n"), F.sum("e.amount").alias("amount"))
    by_month = Window.partitionBy("ledger_id").orderBy("month")
    totals = months.select(
        "ledger_id", "month", F.sum("n").over(by_month).alias("n_open"), F.sum("amount").over(by_month).cast("decimal(28,2)").alias("capital"),
        F.lead("month").over(by_month).alias("following"))
    last = F.coalesce(F.add_months("following", -1), F.col("month"))
    return totals.select("ledger_id", F.explode(F.sequence("month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"), "n_open", "capital")


def budget_overruns(expenses: DataFrame) -> DataFrame:
    """Months in which a category cost more than its exact median over the twelve months before.

    ``expenses`` has one row per book, category and month with expenses, as negative sums."""
    year_before = Window.partitionBy("ledger_id", "category").orderBy(month_number("month")).rangeBetween(-12, -1)
    spent = expenses.select("ledger_id", "category", "month", (-F.col("expenses")).cast("decimal(28,2)").alias("spent"))
    before = spent.withColumn("before", F.sort_array(F.collect_list("spent").over(year_before))).where(F.size("before") > 0)
    middle = lambda k: F.get("before", F.floor((F.size("before") - k) / 2).cast("int"))
    median = ((middle(1) + middle(0)) * F.lit(Decimal("0.5"))).cast("decimal(30,3)")
    return before.select("ledger_id", "category", "month", "spent", median.alias("trailing_median")).where("spent > trailing_median")


@F.arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text in composed Unicode form (NFC), for which Spark has no function."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def top_payees(kept: DataFrame, books: DataFrame, best: int = 10) -> DataFrame:
    """The payees on which each cash book spent most; equal sums share a rank.

    Amounts are summed by exact text first, so each spelling is composed once."""
    spending = kept.where((F.col("amount") < 0) & trimmed("description").isNotNull())
    spellings = spending.groupBy("ledger_id", "description").agg(F.sum("amount").alias("amount"), F.count("*").alias("n"))
    payees = spellings.groupBy("ledger_id", F.lower(trimmed(composed("description"))).alias("payee")).agg(
        (-F.sum("amount")).cast("decimal(28,2)").alias("spent"), F.sum("n").alias("n_rows"))
    rank = F.rank().over(Window.partitionBy("ledger_id").orderBy(F.desc("spent")))
    ranked = payees.withColumn("payee_rank", rank).where(F.col("payee_rank") <= best)
    return ranked.join(books_of_kind(books, "cash"), "ledger_id", "left_semi").select("ledger_id", "payee", "payee_rank", "spent", "n_rows")
