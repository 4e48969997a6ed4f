"""Cash queries against independent DuckDB SQL, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerwise.operators import cashflow
from ledgerwise.plans import cash_reports, cash_reports_sql
from tests.compare import assert_same, duck_rows, rows_of, with_params
from tests.conftest import data_dir, duck_for

AS_OF = "2025-06-15"

CASES = [
    ("ingest_cash_sheets", {}),
    ("cash_sheet_rejects", {}),
    ("flag_filter", {}),
    ("current_month_rows", {"as_of": AS_OF}),
    ("expense_rows", {}),
    ("cash_month_headline", {"as_of": AS_OF}),
    ("previous_month_headline", {"as_of": AS_OF}),
    ("cash_dashboard", {"as_of": AS_OF}),
    ("monthly_balance", {}),
    ("monthly_net_series", {}),
    ("monthly_net_by_include", {}),
    ("monthly_summary", {}),
    ("running_balance", {}),
    ("monthly_average_spending", {}),
    ("category_month_totals", {}),
    ("expense_category_month_totals", {}),
    ("category_with_balance", {}),
    ("category_heatmap_cells", {}),
    ("recurring_spend_share", {}),
]

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,params", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, params):
    path = data_dir(folder)
    actual = rows_of(getattr(cash_reports, name)(spark, path, **params))
    sql = with_params(getattr(cash_reports_sql, name.upper()), **params)
    expected = duck_rows(duck_for(path), sql)
    assert_same(actual, expected)


def test_month_reports_are_the_same_for_month_sums(spark):
    day = lambda month, number: dt.date(2025, month, number)
    rows = [("a", day(6, 1), "-5.10"), ("a", day(6, 30), "7.00"), ("a", day(6, 9), "-1.00"), ("a", day(3, 2), None), ("a", None, "9.00"),
            ("b", day(5, 31), "-2.00"), ("b", day(6, 2), None), (None, day(6, 3), "4.00")]
    kept = spark.createDataFrame([(book, date, amount and Decimal(amount)) for book, date, amount in rows],
                                 "ledger_id string, txn_date date, amount decimal(18,2)")
    books = spark.createDataFrame([("a", "cash"), ("b", "cash"), ("c", "cash")], "ledger_id string, kind string")
    sums = cashflow.month_sums(kept)
    for report in (cashflow.monthly_net_series, lambda df: cashflow.month_headline(df, books, AS_OF)):
        assert report(sums).dtypes == report(kept).dtypes
        assert_same(rows_of(report(sums)), rows_of(report(kept)))
