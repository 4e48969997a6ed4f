"""The book catalog and category domains: label lookup, domain lists, checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UnknownLabelError(ValueError):
    """A requested display label names no book."""


def resolve_books(books: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Books whose label equals one of ``labels`` exactly (case and spaces
    count); a label shared by several books returns all of them.

    Raises ``UnknownLabelError`` naming the labels that match no book, so a
    typo fails the job instead of silently reporting nothing.
    """
    wanted = list(dict.fromkeys(labels))
    found = books.where(F.col("label").isin(wanted))
    # The requested labels are a short caller-supplied list; only the labels
    # that matched come back to check it.
    matched = {row[0] for row in found.select("label").distinct().collect()}
    missing = [label for label in wanted if label not in matched]
    if missing:
        raise UnknownLabelError(f"no book has the label(s) {missing!r}")
    return found.select("ledger_id", "label", "kind", "n_cols", "currency")


def category_lists(books: DataFrame, categories: DataFrame) -> DataFrame:
    """Each book's categories in display order, and those that default to income.

    ``sort_array`` over (ordinal, category) structs orders each list inside
    one aggregate; a book's list is its domain, a handful of names.
    """
    domain = categories.dropDuplicates(["ledger_id", "category"])
    lists = domain.groupBy("ledger_id").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "category", "default_income"))).alias("_d")
    )
    return books.select("ledger_id", "kind").join(lists, "ledger_id", "left").select(
        "ledger_id",
        "kind",
        F.coalesce(F.transform("_d", lambda x: x["category"]), F.array().cast("array<string>")).alias(
            "categories"
        ),
        F.coalesce(
            F.transform(F.filter("_d", lambda x: x["default_income"]), lambda x: x["category"]),
            F.array().cast("array<string>"),
        ).alias("income_categories"),
    )


def off_domain(rows: DataFrame, categories: DataFrame, field: str) -> DataFrame:
    """Rows whose ``field`` is NULL or not exactly one of their own book's
    categories. A category allowed only in another book is off-domain."""
    domain = categories.select("ledger_id", F.col("category").alias(field)).distinct()
    return rows.join(domain, ["ledger_id", field], "left_anti")
