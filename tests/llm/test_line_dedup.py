"""Line deduplication against plain Python, undoing insertions, and the filter itself."""

from __future__ import annotations

import numpy as np

from ledgerwise.llm import line_dedup
from ledgerwise.llm.cuckoo import CuckooFilter
from tests.llm.rows import ODD, frame

COMMON = "This line is long enough to be counted, Ünicode included"
SHORT = "far too short to count"


def texts():
    rows = [f"own line of document {i} with enough letters to count\n  {COMMON.upper() if i % 2 else COMMON}\t\n{SHORT}" for i in range(7)]
    few = "This one is found in four documents only, so it stays"
    return [*ODD, *rows, *[few] * 4, f"{COMMON}\n{COMMON}\nend", "w" * 39 + "\n" + "é" * 40]


def brute(rows):
    key = lambda x: x.strip(" \t\n\r\x0b\x0c").translate({c: c + 32 for c in range(65, 91)})
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def found(docs, index):
    return {r[0]: tuple(r[1:]) for r in line_dedup.drop_repeated(docs, index).select("doc.doc_id", "kept_text", "n_lines", "n_dropped").collect()}


def test_lines_match_plain_python_and_deletion_undoes_insertion(spark):
    rows = list(enumerate(texts(), 1))
    docs = frame(spark, texts()).selectExpr("*", "1 AS k1", "'x' AS shard", "2 AS lost")
    first, rest = docs.where("doc_id <= 12"), docs.where("doc_id > 12")
    start = line_dedup.insert(line_dedup.empty_index(spark), first)
    index = line_dedup.insert(start, rest)
    assert found(docs, index) == brute(rows)
    assert found(first, line_dedup.delete(index, rest)) == brute(rows[:12])
    assert found(docs.limit(0), index) == {}


def test_shards_and_tasks_grow_with_the_lines(spark):
    rows = list(enumerate(texts(), 1))
    docs = frame(spark, texts())
    start = line_dedup.insert(line_dedup.empty_index(spark), docs.where("doc_id <= 12"))
    index = line_dedup.insert(start, docs.where("doc_id > 12"), shard_lines=0.05)
    assert start.shards < index.shards
    lost = line_dedup.drop_repeated(docs, index, task_pairs=1).select("doc.doc_id", "kept_text", "n_lines", "n_dropped").collect()
    assert {r[0]: tuple(r[1:]) for r in lost} == brute(rows)
    assert found(docs.where("doc_id <= 12"), line_dedup.delete(index, docs.where("doc_id > 12"))) == brute(rows[:12])


def test_filter_keeps_added_keys_and_forgets_removed_ones():
    keys = np.random.default_rng(1).integers(0, 2**63, 20000).astype(np.uint64)
    own = CuckooFilter.sized(16000)
    assert own.add(keys[:16000])
    assert own.contains(keys[:16000]).all()
    assert own.contains(keys[16000:]).mean() < 0.01
    own.remove(keys[:8000])
    assert own.contains(keys[8000:16000]).all()
    assert own.contains(keys[:8000]).mean() < 0.01
    assert not CuckooFilter.sized(10).add(keys)
