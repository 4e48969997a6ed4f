"""Reordered documents: cuts against a regular expression, and exact round trips."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from ledgerwise.llm import fill_middle
from tests.llm.rows import ODD, frame, prose

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MARKED = ["has <P> in it", "<S>", "a <M", "<<S>P> odd", "x <", "> y < z"]
TEXTS = [*ODD, *MARKED, "  no break space\x1f \x85", "𝒳 🙂  🙂\n", *(prose(i, 60 + i) + " " * (i % 3) for i in range(60))]


def expected(doc_id, text):
    """The same result, written from the definition."""
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    p, m, s = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 80:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_every_column_follows_the_definition_and_texts_come_back(spark):
    docs = frame(spark, TEXTS).selectExpr("*", "1 AS n", "'x' AS form", "'y' AS output")
    found = fill_middle.fill_in_middle(docs).withColumn("back", fill_middle.restored("output", "form"))
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert rows == {i: (*expected(i, t), t or "") for i, t in enumerate(TEXTS, 1)}
    assert {r[1] for r in rows.values()} == {"plain", "psm", "spm"}


def test_registered_columns_hold_the_checksums(spark, scratch_dir):
    frame(spark, TEXTS).write.parquet(f"{scratch_dir}/documents.parquet")
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    rows = {r.doc_id: r for r in fill_middle.reordered_documents(spark, scratch_dir).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS, 1):
        n, form, prefix, middle, output = expected(i, text)
        assert tuple(rows[i]) == (i, n, form, prefix, middle, sha(output), sha(text or ""))


@pytest.mark.parametrize("step, kind", [(40, "_Array"), (2, "_Bitmap"), (1, "_Runs")])
def test_each_kind_of_container_finds_every_offset(step, kind):
    offsets = np.arange(3, 200_000, step)
    places = fill_middle.Boundaries(offsets)
    assert {type(c).__name__ for c in places.containers[:3]} == {kind}
    chosen = [0, 1, len(offsets) // 3, len(offsets) // 2, len(offsets) - 2, len(offsets) - 1]
    assert [places.select(k) for k in chosen] == offsets[chosen].tolist()


def test_long_texts_and_character_cuts():
    text = "ab c " * 60_000
    n, form, prefix, middle, output = fill_middle.reorder(7, text)
    assert (n, form, prefix, middle, output) == expected(7, text)
    forms = [fill_middle.reorder(i, "héllo wörld", fill_middle.character_boundaries) for i in range(200)]
    assert {f[0] for f in forms} == {11} and len({f[2] for f in forms if f[1] != "plain"}) > 8


def test_rows_without_an_id_or_without_any_row(spark):
    docs = frame(spark, ["some words here"]).selectExpr("CAST(NULL AS LONG) AS doc_id", "text")
    assert fill_middle.fill_in_middle(docs).count() == 1
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
