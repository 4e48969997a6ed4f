"""Streams reach the batch result whatever the batching, file order, repeats
and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerwise.plans import cash_reports, jobs, jobs_sql, streams, updates
from ledgerwise.sources import tables
from tests.compare import assert_same, duck_rows, rows_of, with_params
from tests.conftest import data_dir, duck_for

PARTS = 4


def split_source(spark, folder, name, target):
    """Write a table as several files in shuffled order; repeats of a key land
    in different files."""
    df = tables.read_table(spark, data_dir(folder), name)
    df.orderBy(F.rand(7)).repartition(PARTS).write.mode("overwrite").parquet(target)
    files = sorted(f for f in os.listdir(target) if f.endswith(".parquet"))
    return [os.path.join(target, f) for f in files]


def staged_runs(spark, folder, name, scratch, run):
    """Feed the files in two arrivals, stopping and restarting the stream
    in between, then run once more with nothing new."""
    files = split_source(spark, folder, name, os.path.join(scratch, "all"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    for i, f in enumerate(files):
        if i == 2:
            run(inbox)
        os.link(f, os.path.join(inbox, os.path.basename(f)))
    run(inbox)
    return run(inbox)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cash_entries_stream_appends_each_accepted_id_once(spark, scratch_dir, folder):
    out = os.path.join(scratch_dir, "out")

    def run(inbox):
        return streams.stream_cash_entries(spark, data_dir(folder), out, inbox, files_per_batch=1)

    result = staged_runs(spark, folder, "cash_entries", scratch_dir, run)
    assert_same(rows_of(result), rows_of(updates.apply_cash_entries(spark, data_dir(folder))))
    quarantine = spark.read.parquet(os.path.join(out, "cash_entry_quarantine"))
    assert quarantine.count() == quarantine.select("entry_id").distinct().count()
    assert_same(rows_of(quarantine.select("entry_id", "ledger_id", "category", "reason")),
                rows_of(updates.cash_entry_rejects(spark, data_dir(folder))))


def test_holding_entries_stream_appends_each_accepted_id_once(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")

    def run(inbox):
        return streams.stream_holding_entries(spark, data_dir("odd"), out, inbox, files_per_batch=1)

    result = staged_runs(spark, "odd", "holding_entries", scratch_dir, run)
    assert_same(rows_of(result), rows_of(updates.apply_holding_entries(spark, data_dir("odd"))))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cash_edit_stream_reaches_the_batch_merge(spark, scratch_dir, folder):
    out = os.path.join(scratch_dir, "out")

    def run(inbox):
        return streams.stream_cash_edits(spark, data_dir(folder), out, inbox, files_per_batch=1)

    result = staged_runs(spark, folder, "cash_edits", scratch_dir, run)
    assert_same(rows_of(result), rows_of(updates.apply_cash_edits(spark, data_dir(folder))))


def test_holding_edit_stream_reaches_the_batch_merge(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")

    def run(inbox):
        return streams.stream_holding_edits(spark, data_dir("odd"), out, inbox, files_per_batch=1)

    result = staged_runs(spark, "odd", "holding_edits", scratch_dir, run)
    assert_same(rows_of(result), rows_of(updates.apply_holding_edits(spark, data_dir("odd"))))


def test_monthly_balance_stream_counts_late_rows_once(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")

    def run(inbox):
        return streams.stream_monthly_balance(spark, data_dir("sf0.001"), out, inbox, files_per_batch=1)

    result = staged_runs(spark, "sf0.001", "cash_rows", scratch_dir, run)
    assert_same(rows_of(result), rows_of(cash_reports.monthly_balance(spark, data_dir("sf0.001"))))


def test_month_headline_stream_adds_each_submission_once(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    as_of = "2025-06-15"

    def run(inbox):
        return streams.stream_month_headline(
            spark, data_dir("odd"), as_of, out, inbox, files_per_batch=1
        )

    result = staged_runs(spark, "odd", "cash_entries", scratch_dir, run)
    sql = jobs_sql.STREAM_MONTH_HEADLINE
    expected = duck_rows(duck_for(data_dir("odd")), with_params(sql, as_of=as_of))
    assert_same(rows_of(result), expected)


def test_headline_of_the_next_month_equals_a_fresh_run(spark, scratch_dir):
    path, out = data_dir("sf0.001"), os.path.join(scratch_dir, "out")
    for as_of in ("2025-06-30", "2025-07-01"):
        result = streams.stream_month_headline(spark, path, as_of, out)
        expected = duck_rows(duck_for(path), with_params(jobs_sql.STREAM_MONTH_HEADLINE, as_of=as_of))
        assert_same(rows_of(result), expected)


def test_entries_that_the_ledger_already_holds_are_not_returned(spark, scratch_dir):
    path, out = data_dir("sf0.001"), os.path.join(scratch_dir, "out")
    known = updates.apply_cash_entries(spark, path).orderBy("txn_id").limit(5)
    jobs.stored_ledger(spark, path, out)
    known.write.mode("append").partitionBy("ledger_id").parquet(f"{out}/ledger")
    ids = {r.txn_id for r in known.collect()}
    found = streams.stream_cash_entries(spark, path, out)
    assert {r.txn_id for r in found.collect()} == {r.txn_id for r in updates.apply_cash_entries(spark, path).collect()} - ids
