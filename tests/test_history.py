"""History queries against independent DuckDB SQL, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerwise.operators import history
from ledgerwise.plans import history as queries
from ledgerwise.plans import history_sql
from tests.compare import assert_same, duck_rows, rows_of, with_params
from tests.conftest import data_dir, duck_for

INSTANTS = {"first": "2025-07-01 00:00:00+00:00", "second": "2026-01-01 00:00:00+00:00"}
CASES = [("restated_months", INSTANTS), ("portfolio_value_series", {}), ("budget_overrun_months", {}), ("top_payees", {}), ("edit_grid_text", {})]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,params", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, params):
    path = data_dir(folder)
    actual = rows_of(getattr(queries, name)(spark, path, **params))
    expected = duck_rows(duck_for(path), with_params(getattr(history_sql, name.upper()), **params))
    assert actual
    assert_same(actual, expected)


def test_equal_instants_restate_nothing(spark):
    at = INSTANTS["first"]
    assert queries.restated_months(spark, data_dir("sf0.001"), at, at).count() == 0


def test_last_capital_is_that_of_open_positions(spark):
    rows = [("a", dt.date(2024, 1, 5), Decimal("10.00"), dt.date(2024, 4, 1)), ("a", dt.date(2024, 2, 1), Decimal("5.50"), None),
            ("a", dt.date(2024, 2, 9), Decimal("7.00"), dt.date(2024, 2, 20)), ("a", dt.date(2024, 3, 1), Decimal("1.00"), dt.date(2023, 1, 1)),
            ("a", None, Decimal("99.00"), None), ("b", dt.date(2024, 2, 1), None, None)]
    positions = spark.createDataFrame(rows, "ledger_id string, opening_date date, amount_opening decimal(18,2), closing_date date")
    found = sorted((r.ledger_id, r.month.month, r.n_open, r.capital) for r in history.portfolio_value_series(positions).collect())
    assert found == [("a", 1, 1, 10), ("a", 2, 2, Decimal("15.50")), ("a", 3, 2, Decimal("15.50")), ("a", 4, 1, Decimal("5.50")), ("b", 2, 1, 0)]
