"""Cells are parsed once per row, whatever reads the clean rows."""

from __future__ import annotations

import pytest

from ledgerwise.plans import cash_reports, jobs
from ledgerwise.plans.inputs import clean_ledger, clean_positions
from tests.conftest import data_dir


@pytest.mark.parametrize(("rows", "dates"), [(clean_ledger, 1), (clean_positions, 2)])
def test_each_date_cell_is_parsed_once(spark, rows, dates):
    plan = rows(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as date)") == dates


def test_the_dashboard_reads_the_sheets_once(spark, scratch_dir, monkeypatch):
    read, calls = cash_reports.kept_rows, []
    monkeypatch.setattr(cash_reports, "kept_rows", lambda *args: calls.append(args) or read(*args))
    jobs.cash_dashboard(spark, data_dir("sf0.001"), "2025-06-15", out_dir=scratch_dir)
    assert len(calls) == 1
