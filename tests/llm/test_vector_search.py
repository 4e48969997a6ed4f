"""Vector search against brute force: the same neighbours at every size."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerwise.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(vectors, queries, nearest=20):
    ids = np.array(sorted(vectors))
    m = np.stack([vectors[i] for i in ids]).astype(np.float64)
    out = {}
    for q in queries:
        scores = m @ m[np.searchsorted(ids, q)]
        order = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != q][:nearest]
        out[q] = ids[order].tolist()
    return out


def found(spark, rows):
    vectors = vector_search.usable(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS cell", "2 AS id")).cache()
    out = {}
    for r in sorted(vector_search.search(vectors, vectors.where("vec_id % 20 = 0")).collect()):
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_few_vectors_with_copies_and_unusable_rows(spark):
    rng = np.random.default_rng(1)
    good = {i: (rng.normal(size=6) * (1 + i % 3)).astype(np.float32) for i in range(300)}
    good |= {i: good[7] for i in range(300, 360)}
    odd = [None, [], [0.0] * 6, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [1.0] * 5, [1.0, 2.0]]
    rows = [(i, v.tolist(), 0) for i, v in good.items()] + [(400 + 20 * i, v, 0) for i, v in enumerate(odd)]
    assert found(spark, rows + rows[:5]) == brute(good, range(0, 360, 20))
    assert found(spark, rows[-7:-1]) == {}
    assert found(spark, [(0, [1.0, 1.0], 0), (1, [1.0, 0.0], 0)]) == {0: [1]}


def test_a_third_of_copies_hides_no_neighbour(spark):
    m = np.random.default_rng(3).normal(size=(9_000, 16)).astype(np.float32)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    m[1::3] = m[1]
    near = found(spark, [(i, v.tolist(), 0) for i, v in enumerate(m)])
    assert near == brute(dict(enumerate(m)), range(0, 9_000, 20))


def test_queries_with_ids_of_one_multiple_fill_every_group(spark, monkeypatch):
    sizes = np.bincount(vector_search._turns(np.arange(0, 200_000, 20), 10), minlength=10)
    assert sizes.sum() == 10_000 and sizes.min() > 850 and sizes.max() < 1_150
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 4)
    m = np.random.default_rng(4).normal(size=(400, 6)).astype(np.float32)
    assert found(spark, [(i, v.tolist(), 0) for i, v in enumerate(m)]) == brute(dict(enumerate(m)), range(0, 400, 20))


@pytest.mark.parametrize("n", [500, 2_000, 12_000])
def test_recall_without_any_clusters(spark, n):
    m = np.random.default_rng(2).normal(size=(n, 16)).astype(np.float32)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    near = found(spark, [(i, v.tolist(), 0) for i, v in enumerate(m)])
    true = brute(dict(enumerate(m)), list(near)[:200])
    assert len(near) == n // 20 and np.mean([len(set(near[q]) & set(x)) / 20 for q, x in true.items()]) == 1
