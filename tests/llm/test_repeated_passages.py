"""Removed words against every window compared in plain Python."""

from __future__ import annotations

import re
from collections import Counter

from ledgerwise.llm import repeated_passages
from tests.llm.rows import ODD, frame, prose


def brute(rows, width):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    starts = Counter(tuple(w[k : k + width]) for w in words.values() for k in range(len(w) - width + 1))
    out = {}
    for i, w in words.items():
        lost = {k + j for k in range(len(w) - width + 1) if starts[tuple(w[k : k + width])] > 1 for j in range(width)}
        out[i] = (" ".join(x for k, x in enumerate(w) if k not in lost), len(w), len(lost))
    return out


def test_words_match_plain_python(spark):
    shared, edge = prose(1, 50), prose(2, 35)
    texts = [*ODD, shared + " " + prose(3, 20), prose(4, 30) + "\n" + shared, edge, "x " + edge + " y", prose(2, 34), shared.upper(),
             prose(5, 60), prose(5, 60), " ".join([prose(6, 40)] * 3), *(prose(10 + i, 100) for i in range(20))]
    docs = frame(spark, texts).selectExpr("*", "1 AS start", "'x' AS lost").repartition(4)
    found = repeated_passages.remove_repeated(docs).select("doc.doc_id", "kept_text", "n_words", "n_removed").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == brute(list(enumerate(texts, 1)), 35)
    assert repeated_passages.remove_repeated(docs.limit(0)).count() == 0


def test_texts_may_share_an_id_or_have_none(spark):
    shared = prose(1, 40)
    texts = [shared + " end", prose(2, 50), "start " + shared, prose(3, 300), None, prose(4, 10), prose(3, 300)]
    docs = spark.createDataFrame(list(zip([7, 7, 7, None, None, None, 8], texts, strict=True)), "doc_id long, text string")
    expected = brute(list(enumerate(texts)), 35)
    found = repeated_passages.remove_repeated(docs).select("kept_text", "n_words", "n_removed").collect()
    assert sorted(map(tuple, found)) == sorted(expected.values())


def test_frequent_passages_give_the_same_words(spark, monkeypatch):
    shared = prose(1, 60)
    texts = [f"{prose(100 + i, 20)} {shared} {prose(200 + i % 9, 45)}" for i in range(40)] + [prose(7, 90)] * 12 + [prose(8, 80)]
    monkeypatch.setattr(repeated_passages, "FREQUENT", 10)
    docs = frame(spark, texts)
    names = docs.selectExpr("doc_id", "0L AS digest", "text")
    shingles = repeated_passages._frequent(names, 35)
    common = repeated_passages._frequent(names, 35, shingles)
    assert len(shingles) and len(common)
    found = repeated_passages.remove_repeated(docs.repartition(5)).select("doc.doc_id", "kept_text", "n_words", "n_removed").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == brute(list(enumerate(texts, 1)), 35)
