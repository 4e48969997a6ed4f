"""Portfolio queries against independent DuckDB SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerwise.plans import portfolio_reports, portfolio_reports_sql
from tests.compare import assert_same, duck_rows, rows_of, with_params
from tests.conftest import data_dir, duck_for

AS_OF = "2025-06-15"

CASES = [
    ("ingest_holding_sheets", {}),
    ("holding_sheet_rejects", {}),
    ("holding_month_flows", {"as_of": AS_OF}),
    ("monthly_investment_flows", {}),
    ("position_metrics", {}),
    ("active_positions", {}),
    ("active_total", {}),
    ("active_type_order", {}),
    ("positions_with_type_index", {}),
    ("portfolio_shares", {}),
    ("portfolio_shares_text", {}),
    ("investment_dashboard", {"as_of": AS_OF}),
]

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,params", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, params):
    path = data_dir(folder)
    actual = rows_of(getattr(portfolio_reports, name)(spark, path, **params))
    sql = with_params(getattr(portfolio_reports_sql, name.upper()), **params)
    expected = duck_rows(duck_for(path), sql)
    assert_same(actual, expected)
