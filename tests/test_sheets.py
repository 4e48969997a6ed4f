"""Sheet files as a source, and reports that read the chosen books only."""

from __future__ import annotations

import os

import pytest

from ledgerwise.operators.catalog import UnknownLabelError
from ledgerwise.plans import history_sql, jobs
from ledgerwise.sources import tables
from tests.compare import assert_same, duck_rows, rows_of
from tests.conftest import data_dir, duck_for

# Sheets made up for these tests: a book in two files with line breaks, quotes and blank lines.
FIRST = '''date,amount,category,description,recurrent,include,extra
2024-01-02,-5,food,"two
lines, ""quoted""",1,1,x
,,,,,,
junk,-1,food,bad date,1,1,
'''
SECOND = '''date,amount,category,description,recurrent,include,extra
2024-02-03,7.5, food ,"",,true,
2024-02-04,,,"tail\r\n ",0,0,y
'''
OTHER = "date,amount,category,description,recurrent,include,extra\n2024-01-01,1,a,b,1,1,\n"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_places_go_on_over_files_line_breaks_and_bad_rows(spark, scratch_dir):
    sheets, out = f"{scratch_dir}/sheets", f"{scratch_dir}/out"
    write(f"{sheets}/ledger_id=007", "part-0.csv", FIRST)
    write(f"{sheets}/ledger_id=007", "part-1.csv", SECOND)
    write(f"{sheets}/ledger_id=b", "part-0.csv", OTHER)
    books = spark.createDataFrame([("007", "cash"), ("b", "cash")], "ledger_id string, kind string")
    for _ in range(2):  # a rerun replaces the first run's tables
        rows = jobs.ingest_sheet_files(spark, sheets, books, out).collect()
        found = {(r.ledger_id, r.sheet_row): (str(r.txn_date), r.amount and float(r.amount), r.category, r.description) for r in rows}
        assert len(rows) == 4 and found == {
            ("007", 1): ("2024-01-02", -5.0, "food", 'two\nlines, "quoted"'),
            ("007", 4): ("2024-02-03", 7.5, " food ", None),
            ("007", 5): ("2024-02-04", None, None, "tail\r\n "),
            ("b", 1): ("2024-01-01", 1.0, "a", "b"),
        }
        rejected = spark.read.parquet(f"{out}/sheet_quarantine").collect()
        assert [(r.ledger_id, r.sheet_row, r.reason) for r in rejected] == [("007", 3, "bad_date")]


def chosen_labels(con):
    """A cash book's and a portfolio's label that no other book shares."""
    single = "SELECT min(label) FROM books WHERE kind = '{}' GROUP BY label HAVING count(*) = 1 ORDER BY 1 LIMIT 1"
    return [con.execute(single.format(kind)).fetchone()[0] for kind in ("cash", "positions")]


def test_only_folders_of_chosen_books_are_read(spark, scratch_dir):
    path = data_dir("sf0.001")
    con = duck_for(path)
    labels = chosen_labels(con)
    jobs.stored_ledger(spark, path, scratch_dir)
    jobs.stored_positions(spark, path, scratch_dir)
    chosen = {r[0] for r in con.execute("SELECT ledger_id FROM books WHERE label IN (?, ?)", labels).fetchall()}
    for table in ("ledger", "positions"):
        for folder in os.listdir(f"{scratch_dir}/{table}"):
            if folder.startswith("ledger_id=") and folder.removeprefix("ledger_id=") not in chosen:
                # Deliberately unreadable, so that reading any other book fails.
                write(f"{scratch_dir}/{table}/{folder}", "part-broken.parquet", "not a table")
    report = rows_of(jobs.chosen_books_report(spark, path, [*labels, labels[0]], "2025-06-15", out_dir=scratch_dir))
    quoted = [f"'{x.replace(chr(39), chr(39) * 2)}'" for x in labels]
    sql = history_sql.CHOSEN_BOOKS_REPORT.replace(":first_label", quoted[0]).replace(":second_label", quoted[1])
    assert report
    assert_same(report, duck_rows(con, sql))
    headline = spark.read.parquet(f"{scratch_dir}/chosen_cash_headline").collect()
    assert {r.ledger_id for r in headline} < chosen


def test_unknown_label_writes_nothing(spark, scratch_dir):
    with pytest.raises(UnknownLabelError):
        jobs.chosen_books_report(spark, data_dir("sf0.001"), ["no such book"], out_dir=scratch_dir)
    assert os.listdir(scratch_dir) == []


def test_half_written_ledger_is_built_again(spark, scratch_dir):
    path = data_dir("sf0.001")
    whole = jobs.stored_ledger(spark, path, f"{scratch_dir}/a")
    # What a stop during the last step of a write leaves: one book in place, and no marker.
    half = f"{scratch_dir}/b/ledger"
    whole.where(whole.ledger_id == whole.first().ledger_id).write.partitionBy("ledger_id").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert not tables.is_complete(spark, half) and tables.is_complete(spark, f"{scratch_dir}/a/ledger")
    assert rows_of(jobs.stored_ledger(spark, path, f"{scratch_dir}/b")) == rows_of(whole)
