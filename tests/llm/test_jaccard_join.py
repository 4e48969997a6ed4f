"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

from ledgerwise.llm import jaccard_join
from ledgerwise.llm.components import components
from tests.llm.rows import ODD, frame, prose


def texts():
    rng = random.Random(5)
    out = [*ODD, "One two three", "one TWO three", "one two", "a b c d e", "A b c d e"]
    for base in range(8):
        words = prose(base, rng.choice([20, 60, 200]), 90).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 18)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            out.append(" ".join(copy))
    passage = prose(99, 40)
    return out + [f"{passage} {prose(100 + i, 12 + i)}" for i in range(8)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_groups_match_all_pairs(spark):
    docs = frame(spark, texts()).selectExpr("*", "1 AS class", "'x' AS root", "3 AS n")
    expected = brute(list(enumerate(texts(), 1)))
    found = jaccard_join.near_duplicates(docs.repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert len(found) == len(expected)
    assert 1 < len({root for _, root in expected.values()}) < len(expected) - 10
    kept = jaccard_join.keep_one(docs.unionByName(docs.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root for _, root in expected.values()})


def test_empty_table_has_no_groups(spark):
    assert jaccard_join.near_duplicates(frame(spark, ["a"]).limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_different_texts_with_one_id_are_all_kept(spark):
    a, b, c = (prose(i, 60) for i in (701, 702, 703))
    rows = [(1, a), (2, b), (2, c), (2, c), (3, b + " end"), (4, a), (4, prose(704, 60)), (5, c + " end"), (5, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS copy")
    kept = sorted((r.doc_id, r.text) for r in jaccard_join.keep_one(docs.repartition(3)).collect())
    assert kept == sorted([(1, a), (2, b), (2, c), (4, prose(704, 60))])
