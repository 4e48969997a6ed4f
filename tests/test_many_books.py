"""Tables with more books than may have a folder each."""

from __future__ import annotations

import os

import pytest

from ledgerwise.plans import jobs
from tests.compare import  rows_of
from tests.conftest import data_dir

AS_OF = "2025-06-15"


def data_files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def assert_no_folder_per_book(folder):
    assert data_files(folder)
    assert not [at for at, _, _ in os.walk(folder) if "ledger_id=" in at]


def test_a_log_applied_again_writes_nothing(spark, scratch_dir):
    path = data_dir("sf0.001")
    first = rows_of(jobs.apply_cash_edits(spark, path, scratch_dir))
    before = data_files(f"{scratch_dir}/ledger")
    assert rows_of(jobs.apply_cash_edits(spark, path, scratch_dir)) == first
    assert data_files(f"{scratch_dir}/ledger") == before
