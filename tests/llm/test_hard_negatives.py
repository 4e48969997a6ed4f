"""Mined negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerwise.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, step=100):
    """Every pair compared, straight from the definition."""
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 2))
    labels = np.where(ids % 7 == 0, (labels + 1) % 10, labels)
    q = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(np.float64)).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % step == 0):
        scores = q @ q[a]
        order = np.lexsort((ids, -scores))
        same = [i for i in order if labels[i] == labels[a] and i != a][:5]
        for p in same:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(ids[a], ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(fits[:5], 1)}
    return out


def mined(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS tile", "2 AS n").write.parquet(f"{folder}/embeddings.parquet")
    found = [tuple(r) for r in hard_negatives.mined_negatives(spark, folder).collect()]
    assert len(found) == len(set(found))
    return set(found)


def clustered(n, seed=1, width=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, width))
    own = rng.integers(0, 20, n)
    m = centres[own] + rng.normal(size=(n, width)) * 0.3
    return [(i, v.tolist(), int(c) % 10) for i, v, c in zip(range(n), m.astype(np.float32) / 4, own, strict=True)]


def test_copies_ties_and_unusable_rows(spark, scratch_dir):
    good = clustered(900)
    good += [(i, good[100][1], 4) for i in range(900, 1300)]  # a third of copies, all tied
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1e9] * 12, [1.0]]
    rows = good + [(2000 + 100 * i, v, 1) for i, v in enumerate(odd)] + [(3000, good[0][1], None), (None, good[0][1], 1)]
    found = mined(spark, rows + good[:5], scratch_dir)
    assert found == brute(good) and found


@pytest.mark.parametrize("wide", [False, True])
def test_many_tiles_and_blocks_lose_nothing(spark, scratch_dir, monkeypatch, wide):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 25)
    monkeypatch.setattr(hard_negatives, "MOST_TILES", 12)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 300)
    rows = clustered(3000, 2, 3)
    if wide:
        m = np.random.default_rng(3).normal(size=(3000, 32)).astype(np.float32)
        rows = [(i, v.tolist(), i % 3) for i, v in enumerate(m)]
    assert mined(spark, rows, scratch_dir) == brute(rows)


def test_tree_finds_the_best_and_skips_far_boxes():
    rows = clustered(6000, 4, 4)
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 2))
    vectors = np.floor(256 * np.array([r[1] for r in rows]))
    tree = hard_negatives.Tree(ids, labels, vectors)
    assert len(tree.levels) == 3
    for a in range(0, 6000, 500):
        ask = hard_negatives.Ask(a, labels[a], vectors[a], [None], [-np.inf])
        limits = [tuple(x[0] for x in level.scores(vectors[a][None])) for level in tree.levels]
        found = [(-score, own) for _, own, score in tree.search(ask, limits, True, 5)]
        scores = vectors @ vectors[a]
        assert found == sorted((-scores[i], i) for i in np.flatnonzero(labels == labels[a]) if i != a)[:5]


def test_tables_without_usable_rows_give_nothing(spark, tmp_path):
    for k, rows in enumerate(([], [(0, None, 1)], [(0, [1.0], 1)])):
        assert mined(spark, rows, str(tmp_path / str(k))) == set()
