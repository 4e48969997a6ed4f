"""Approximate and learnt queries, checked against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerwise.operators import irr, suggest
from ledgerwise.plans import cash_reports, insights
from ledgerwise.plans.cash_reports_sql import CASH_BLOCKS
from ledgerwise.plans.portfolio_reports_sql import HOLDING_BLOCKS
from tests.conftest import data_dir, duck_for

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_spend_quantiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    con = duck_for(path)
    sizes = {}
    for ledger, category, size in con.execute(
        f"WITH {CASH_BLOCKS} SELECT ledger_id, category, -amount FROM kept "
        "WHERE category IS NOT NULL AND amount < 0"
    ).fetchall():
        sizes.setdefault((ledger, category), []).append(size)
    got = {(r.ledger_id, r.category): r for r in insights.spend_quantiles_by_category(spark, path).collect()}
    assert set(got) == set(sizes)
    for key, values in sizes.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and any(abs(r - target) <= slack for r in ranks), (key, q, value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_descriptions_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = dict(
        ((r[0]), (r[1], r[2]))
        for r in duck_for(path).execute(
            f"WITH {CASH_BLOCKS} SELECT ledger_id, count(*), count(DISTINCT description) FROM clean GROUP BY 1"
        ).fetchall()
    )
    got = {r.ledger_id: r for r in insights.approx_distinct_descriptions(spark, path).collect()}
    assert set(got) == set(exact)
    for ledger, (rows, distinct) in exact.items():
        assert got[ledger].rows == rows
        assert abs(got[ledger].distinct_descriptions - distinct) <= max(0.05 * distinct, 1)


def _brute_rate(flows, as_of):
    """Root nearest 0 by a fine scan of the rate and plain bisection."""
    if not flows:
        return None
    start = min(d for d, _ in flows)
    t = [((d - start).days / 365.0, float(a)) for d, a in flows]
    if sum(a for _, a in flows) == 0:
        return 0.0

    def f(r):
        return sum(a * (1 + r) ** (-x) for x, a in t)

    grid = sorted({-0.99 + i * 0.0005 for i in range(int(0.99 / 0.0005) + 1)} | {0.0}
                  | {1 + i * 0.05 for i in range(1981)} | {i * 0.0005 for i in range(2001)})
    vals = [f(r) for r in grid]
    roots = []
    for i in range(len(grid) - 1):
        if vals[i] == 0:
            roots.append(grid[i])
        elif vals[i] * vals[i + 1] < 0:
            a, b, fa = grid[i], grid[i + 1], vals[i]
            for _ in range(100):
                m = (a + b) / 2
                fm = f(m)
                if (fm > 0) == (fa > 0):
                    a, fa = m, fm
                else:
                    b = m
            roots.append((a + b) / 2)
    return min(roots, key=abs) if roots else None


def test_money_weighted_return_matches_brute_force(spark):
    path = data_dir("sf0.001")
    as_of = dt.date(2026, 6, 30)
    con = duck_for(path)
    rows = con.execute(
        f"WITH {HOLDING_BLOCKS} SELECT ledger_id, opening_date, amount_opening, closing_date, amount_closing "
        "FROM positions WHERE opening_date IS NOT NULL AND opening_date <= DATE '2026-06-30' "
        "AND amount_opening IS NOT NULL"
    ).fetchall()
    flows = {}
    for ledger, od, ao, cd, ac in rows:
        out = flows.setdefault(ledger, [])
        out.append((od, -ao))
        if cd is not None and ac is not None and cd <= as_of:
            out.append((cd, ac))
        else:
            out.append((as_of, ao))
    got = {r.ledger_id: r for r in insights.book_money_weighted_return(spark, path, as_of).collect()}
    books = [r[0] for r in con.execute("SELECT ledger_id FROM books WHERE kind = 'positions'").fetchall()]
    assert set(got) == set(books)
    for ledger in books:
        expected = _brute_rate(flows.get(ledger, []), as_of)
        assert got[ledger].n_flows == len(flows.get(ledger, []))
        if expected is None:
            assert got[ledger].rate is None
        else:
            assert got[ledger].rate == pytest.approx(expected, abs=1e-6)


def test_money_weighted_return_simple_cases(spark):
    # Made-up positions: one doubles in exactly a year, one is bought and valued at cost.
    positions = spark.createDataFrame(
        [
            ("p1", 1, dt.date(2020, 1, 1), 100, dt.date(2020, 12, 31), 200),
            ("p2", 2, dt.date(2020, 1, 1), 100, None, None),
        ],
        "ledger_id string, position_id bigint, opening_date date, amount_opening int, "
        "closing_date date, amount_closing int",
    ).select(
        "ledger_id", "position_id", "opening_date", F.col("amount_opening").cast("decimal(18,2)").alias("amount_opening"),
        "closing_date", F.col("amount_closing").cast("decimal(18,2)").alias("amount_closing"),
    )
    books = spark.createDataFrame(
        [("p1", "positions"), ("p2", "positions"), ("p3", "positions")], "ledger_id string, kind string"
    )
    got = {r.ledger_id: r for r in irr.money_weighted_return(positions, books, "2021-06-30").collect()}
    assert got["p1"].rate == pytest.approx(1.0, abs=1e-9)
    assert got["p2"].rate == 0.0
    assert got["p3"].n_flows == 0 and got["p3"].rate is None


def test_descriptions_are_split_into_words_once(spark):
    rows = [("a", "food", "Bakery bread"), ("a", "food", "bakery"), ("a", "rent", "flat"), ("a", "gifts", None), ("b", "food", "bread")]
    train = spark.createDataFrame(rows, "ledger_id string, category string, description string")
    counts, priors = suggest.fit(train)
    assert "explode" not in priors._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in counts.collect()} == {
        ("a", "food", "bakery", 2), ("a", "food", "bread", 1), ("a", "rent", "flat", 1), ("b", "food", "bread", 1)}
    found = {(r.ledger_id, r.category): (round(math.exp(r.log_prior), 6), round(math.exp(r.log_norm))) for r in priors.collect()}
    # The share of the book's rows, and the category's words plus the book's distinct ones.
    assert found == {("a", "food"): (0.5, 6), ("a", "rent"): (0.25, 4), ("a", "gifts"): (0.25, 3), ("b", "food"): (1.0, 2)}


def test_suggestions_beat_the_majority_class_on_held_out_rows(spark):
    path = data_dir("sf0.01")
    ledger = insights.clean_ledger(spark, path)
    categories = insights.tables.book_categories(spark, path)
    domain = categories.select("ledger_id", "category").distinct()
    valid = ledger.join(domain, ["ledger_id", "category"], "left_semi")
    held_out = F.abs(F.xxhash64("txn_id")) % 5 == 0
    train, test = valid.where(~held_out), valid.where(held_out)
    word_counts, priors = suggest.fit(train)
    guesses = suggest.predict(test, categories, word_counts, priors)
    scored = test.select("txn_id", "ledger_id", "category").join(guesses, ["ledger_id", "txn_id"])
    total = test.count()
    hits = scored.where(F.col("category") == F.col("suggested_category")).count()
    majority = (
        train.groupBy("ledger_id", "category").count()
        .groupBy("ledger_id").agg(F.max_by("category", "count").alias("top"))
    )
    baseline = test.join(majority, "ledger_id").where(F.col("category") == F.col("top")).count()
    assert total > 0
    assert hits / total > baseline / total


def test_respelled_categories_map_to_the_domain(spark):
    path = data_dir("sf0.001")
    out = insights.suggest_category(spark, path)
    respelled = out.where(F.col("method") == "respelled").collect()
    for row in respelled:
        assert row.category.strip().lower() == row.suggested_category.strip().lower()
    assert out.where(F.col("suggested_category").isNull() & F.col("category").isNotNull()
                     & (F.col("method") == "respelled")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,value", [("category_month", "net"), ("expense_month", "expenses")])
def test_pivot_cells_are_the_long_form(spark, folder, name, value):
    path = data_dir(folder)
    totals = cash_reports.category_month_totals if value == "net" else cash_reports.expense_category_month_totals
    long = totals(spark, path).collect()
    wide = getattr(cash_reports, f"{name}_pivot")(spark, path).collect()
    cells = {(r.ledger_id, r.month, c): v for r in wide for c, v in r.cells.items()}
    assert cells == {(r.ledger_id, r.month, r.category): r[value] for r in long}
    assert all(r.row_total == sum(r.cells.values()) for r in wide)
