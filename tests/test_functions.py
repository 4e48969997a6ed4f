"""Cell parsing and display text against plain-Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwise.functions import format_money, format_pct, parse_amount, parse_date, parse_flag
from ledgerwise.operators import cashflow

# Made-up cells covering every accepted spelling and typical junk.
DATE_CELLS = [
    "2023-03-05", "2023-3-5", "  2023-03-05 ", "2023/03/05", "20230305", "23/3/5", "3/5/2023",
    "2023-03-05 13:45:00", "2023-03-05 6:28:00", "2021-02-30", "2020-02-29", "1900-02-29", "0000-00-00",
    "0000-01-01", "31/02/2020", "10/10/2020", "n/a", "TBD", "", "   ", None, "2023-03-005", "12345-01-01",
    "2023-03/05", "2023-03-05T13:45:00", "tomorrow", "99/12/31", "1/1/0001",
]


def python_date(cell):
    if cell is None:
        return None
    text = cell.strip()
    text = re.sub(r" \d{1,2}:\d{2}:\d{2}$", "", text)
    patterns = [
        (r"(\d{4})-(\d{1,2})-(\d{1,2})", (1, 2, 3), 0),
        (r"(\d{4})/(\d{1,2})/(\d{1,2})", (1, 2, 3), 0),
        (r"(\d{4})(\d{2})(\d{2})", (1, 2, 3), 0),
        (r"(\d{2})/(\d{1,2})/(\d{1,2})", (1, 2, 3), 2000),
        (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 1, 2), 0),
    ]
    for pattern, (yi, mi, di), add in patterns:
        m = re.fullmatch(pattern, text)
        if m:
            try:
                return dt.date(int(m.group(yi)) + add, int(m.group(mi)), int(m.group(di)))
            except ValueError:
                return None
    return None


def test_dates_follow_the_accepted_spellings(spark):
    df = spark.createDataFrame([(c,) for c in DATE_CELLS], "cell string")
    got = {r.cell: r.d for r in df.select("cell", parse_date("cell").alias("d")).collect()}
    for cell in DATE_CELLS:
        assert got[cell] == python_date(cell), cell


AMOUNT_CELLS = ["-12.50", "-12", " 40.5 ", "12,50", "€40", "1.2.3", "N/A", "-", "", None, "0", "-0.00",
                "893970", ".5", "5.", "-1.234", "12345678901234567", "1234567890123456.99"]


def python_amount(cell):
    if cell is None:
        return None
    text = cell.strip()
    if re.fullmatch(r"-?\d{1,16}(\.\d{1,2})?", text):
        return Decimal(text).quantize(Decimal("0.01"))
    return None


def test_amounts_are_plain_decimals(spark):
    df = spark.createDataFrame([(c,) for c in AMOUNT_CELLS], "cell string")
    got = {r.cell: r.a for r in df.select("cell", parse_amount("cell").alias("a")).collect()}
    for cell in AMOUNT_CELLS:
        assert got[cell] == python_amount(cell), cell


FLAG_CELLS = ["1", "0", "1.0", "0.0", "TRUE", "false", "True", " true ", "", None, "x", "maybe", "2", "-1", "1e3"]


def python_flag(cell):
    if cell is None or not cell.strip():
        return None
    text = cell.strip()
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return float(text) != 0
    except ValueError:
        return None


def test_flags_read_words_and_numbers(spark):
    df = spark.createDataFrame([(c,) for c in FLAG_CELLS], "cell string")
    got = {r.cell: r.f for r in df.select("cell", parse_flag("cell").alias("f")).collect()}
    for cell in FLAG_CELLS:
        assert got[cell] == python_flag(cell), cell


def python_money(value: Decimal, symbol: str) -> str:
    whole = int(value.quantize(Decimal("1"), rounding=ROUND_HALF_EVEN))
    return f"{symbol}{whole:,}"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False), min_size=1, max_size=30))
def test_money_text_matches_half_even_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(28,2)")
    got = [r.t for r in df.select(format_money("v", F.lit("$")).alias("t")).collect()]
    assert got == [python_money(v, "$") for v in values]


def test_share_text_examples(spark):
    df = spark.createDataFrame(
        [(12.5,), (0.0,), (-3.2,), (12.25,), (12.35,), (-0.04,), (None,), (1e30,)], "v double"
    )
    got = [r.t for r in df.select(format_pct("v").alias("t")).collect()]
    assert got[:7] == ["12.5%", "0.0%", "-3.2%", "12.2%", "12.4%", "0.0%", None]
    assert got[7].endswith(".0%") and got[7].startswith("1000000000000000")


@pytest.mark.parametrize("value,text", [(Decimal("1260.40"), "€1,260"), (Decimal("-250"), "€-250"),
                                        (Decimal("-0.40"), "€0"), (Decimal("2.50"), "€2"), (Decimal("3.50"), "€4")])
def test_money_text_examples(spark, value, text):
    df = spark.createDataFrame([(value,)], "v decimal(28,2)")
    assert df.select(format_money("v", F.lit("€"))).first()[0] == text


def test_pivot_takes_any_category_name(spark):
    names = ["month", "row_total", "a`b", "ledger_id", "Month"]
    totals = spark.createDataFrame([("k", 1, c, i) for i, c in enumerate(names, 1)], "ledger_id string, month int, category string, net int")
    row = cashflow.category_pivot(totals, "net").first()
    assert row.cells == {c: i for i, c in enumerate(names, 1)}
    assert row.row_total == 15
    wide = cashflow.category_pivot(totals, "net", [*names, "absent"])
    assert len({c.lower() for c in wide.columns}) == 10
    assert wide.first()[4:] == (1, 2, 3, 4, 5, None)
