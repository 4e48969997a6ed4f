"""Submission, edit-log, ordering and quality queries against independent DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from ledgerwise.operators.catalog import UnknownLabelError
from ledgerwise.plans import updates, updates_sql
from tests.compare import assert_same, duck_rows, rows_of
from tests.conftest import data_dir, duck_for

LABELS = ("Household shared book", "Family portfolio")

CASES = [
    ("cash_entries_to_rows", {}),
    ("cash_entry_rejects", {}),
    ("apply_cash_entries", {}),
    ("holding_entries_to_rows", {}),
    ("holding_entry_rejects", {}),
    ("apply_holding_entries", {}),
    ("apply_cash_edits", {}),
    ("apply_holding_edits", {}),
    ("cash_edit_outcomes", {}),
    ("holding_edit_outcomes", {}),
    ("ledger_display_order", {}),
    ("holding_display_order", {}),
    ("invalid_cash_categories", {}),
    ("invalid_asset_types", {}),
    ("book_category_domain", {}),
    ("resolve_books", {"labels": LABELS}),
    ("suspected_double_entries", {}),
    ("late_entries_report", {}),
    ("book_profile", {}),
]

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,params", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, params):
    path = data_dir(folder)
    actual = rows_of(getattr(updates, name)(spark, path, **params))
    expected = duck_rows(duck_for(path), getattr(updates_sql, name.upper()))
    assert_same(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ledger_as_of_seq(spark, folder):
    path = data_dir(folder)
    con = duck_for(path)
    seqs = sorted({r[0] for r in con.execute("SELECT seq FROM cash_edits").fetchall()})
    median = seqs[(len(seqs) + 1) // 2 - 1]
    assert updates.median_edit_seq(spark, path) == median
    for upto in (seqs[0] - 1, median, seqs[-1]):
        actual = rows_of(updates.ledger_as_of_seq(spark, path, upto))
        expected = duck_rows(con, updates_sql.LEDGER_AS_OF_SEQ.replace(":upto_seq", str(upto)))
        assert_same(actual, expected)


def test_unknown_label_fails(spark):
    with pytest.raises(UnknownLabelError):
        updates.resolve_books(spark, data_dir("sf0.001"), ["Household shared book", "no such book"])
