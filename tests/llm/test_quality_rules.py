"""Quality counts against plain Python, and the verdict on clean and broken texts."""

from __future__ import annotations

import re

from ledgerwise.llm import quality_rules
from tests.llm.rows import ODD, frame, prose


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen, twice = set(), set()
    for g in grams:
        (twice if g in seen else seen).add(g)
    covered = {i + k for i, g in enumerate(grams) if g in twice for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python(spark):
    texts = [*ODD, prose(1, 300, 12), prose(2, 80, 5) + "\n" + "x | y\nx | y\n", "a b a b a b", "#$ %& <>"]
    rows = quality_rules.judge(frame(spark, texts)).select(
        "doc.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[1:]) == brute(row.text), row.text and row.text[:40]


def test_clean_prose_stays_and_broken_text_goes(spark):
    clean = "the cat and a dog of the house " + prose(3, 60) + " in the " + prose(4, 30) + " to be with it"
    texts = [clean, clean.upper().replace(" ", "!! "), clean.replace(" ", "*** "), "word " * 200, "too short", None]
    docs = frame(spark, texts).selectExpr("*", "1 AS n_words", "'x' AS kept", "2 AS words")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [1]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0
