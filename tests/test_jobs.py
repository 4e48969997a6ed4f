"""Stored jobs: what they read back, reruns, and which books' files they touch."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerwise import schemas
from ledgerwise.operators import cashflow
from ledgerwise.plans import insights, jobs, jobs_sql
from ledgerwise.sources import tables
from tests.compare import assert_same, duck_rows, rows_of
from tests.conftest import data_dir, duck_for

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "name",
    ["nightly_cash_refresh", "nightly_portfolio_refresh", "rewrite_books", "rewrite_portfolios",
     "incremental_monthly_totals"],
)
def test_jobs_read_back_as_reference_sql(spark, scratch_dir, folder, name):
    path = data_dir(folder)
    actual = rows_of(getattr(jobs, name)(spark, path, scratch_dir))
    expected = duck_rows(duck_for(path), getattr(jobs_sql, name.upper()))
    assert_same(actual, expected)


def test_rerun_gives_the_same_tables(spark, scratch_dir):
    path = data_dir("sf0.001")
    first = rows_of(jobs.nightly_cash_refresh(spark, path, scratch_dir))
    again = rows_of(jobs.nightly_cash_refresh(spark, path, scratch_dir))
    assert first == again
    clean_once = rows_of(jobs.ingest_cash_sheets(spark, path, scratch_dir))
    clean_twice = rows_of(jobs.ingest_cash_sheets(spark, path, scratch_dir))
    assert clean_once == clean_twice
    assert sum(clean_once.values()) == len(clean_once)


def _book_files(store):
    return {
        os.path.basename(d): sorted(os.listdir(d)) for d in glob.glob(os.path.join(store, "ledger_id=*"))
    }


def test_masked_export_laws(spark, scratch_dir):
    path = data_dir("sf0.001")
    ledger = insights.clean_ledger(spark, path)
    out = jobs.export_masked_ledger(spark, ledger, "demo", os.path.join(scratch_dir, "masked"))
    expected = duck_rows(duck_for(path), jobs_sql.MASKED_SHARE_EXPORT.replace(":salt", "'demo'"))
    assert_same(rows_of(out), expected)
    joined = out.select("txn_id", F.col("amount").alias("m")).join(
        ledger.select("txn_id", F.col("amount").cast("double").alias("o")), "txn_id"
    )
    m, o = F.col("m"), F.col("o")
    assert joined.where((m * o < 0) | (F.abs(m) > F.abs(o))).count() == 0
    other = insights.masked_share_export(spark, path, "other").select("txn_id", F.col("amount").alias("x"))
    differing = joined.join(other, "txn_id").where((F.col("x") != m) & (o != 0)).count()
    assert differing >= 0.99 * ledger.where(F.col("amount") != 0).count()
    with pytest.raises(ValueError):
        jobs.export_masked_ledger(spark, ledger, "demo", "/same/place", source_path="/same/place/")


def test_source_tables_are_read_with_declared_schemas(spark):
    raw = tables.cash_rows(spark, data_dir("sf0.001"))
    assert raw.schema == schemas.RAW_CASH


def test_appends_are_kept_and_made_once(spark, scratch_dir):
    path = data_dir("sf0.001")
    first = jobs.apply_cash_entries(spark, path, scratch_dir)
    ids = {r.txn_id for r in first.collect()}
    assert ids and jobs.apply_cash_entries(spark, path, scratch_dir).count() == 0
    edited = {r.txn_id for r in tables.cash_edits(spark, path).collect()}
    after = {r.txn_id for r in jobs.apply_cash_edits(spark, path, scratch_dir).collect()}
    assert ids - edited <= after


def test_a_log_applied_again_rewrites_no_book(spark, scratch_dir):
    def files():
        return {os.path.join(folder, f) for folder, _, names in os.walk(f"{scratch_dir}/ledger") for f in names if f.endswith(".parquet")}

    path = data_dir("sf0.001")
    first = rows_of(jobs.apply_cash_edits(spark, path, scratch_dir))
    before = files()
    assert rows_of(jobs.apply_cash_edits(spark, path, scratch_dir)) == first
    assert {f for f in files() if "ledger_id=" in f} == {f for f in before if "ledger_id=" in f}
