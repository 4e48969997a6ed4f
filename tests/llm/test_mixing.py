"""Targets against the sharing rule done step by step, and how close the mix comes to them."""

from __future__ import annotations

import pytest

from ledgerwise.llm import mixing
from tests.llm.rows import ODD, SCHEMA, prose


def step_by_step(sizes):
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    fixed = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in sizes if s not in fixed]
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: 3.0 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return {**fixed, **share}
        fixed |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, None: 90, "c": 4000, "é": 30, "z": 7}, {"a": 5}, {"a": 0, "b": 0}, {"a": 0, "b": 9}])
def test_targets_follow_the_sharing_rule(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.targets(table).collect()}
    assert found == pytest.approx(step_by_step(sizes))


def test_mix_is_near_its_targets_and_the_same_on_a_rerun(spark):
    texts = [*ODD, *(prose(i, 5 + i * 7 % 90) for i in range(400))]
    rows = [(i, t, "en", ["big", "big", "big", None, "mid", "tiny"][i % 6], 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[20:23], SCHEMA).selectExpr("*", "1 AS size", "'x' AS part")
    sized = docs.select("source", "doc_id", mixing.count_words(docs.text).alias("size"))
    runs = [mixing.decide(sized.repartition(n)).collect() for n in (2, 5)]
    assert sorted(runs[0], key=str) == sorted(runs[1], key=str)
    taken, target = {}, {}
    for r in runs[0]:
        assert 0 <= r.copies <= 3
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size * (2 if r.doc_id in (20, 21, 22) else 1)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 30 for s in target), (taken, target)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies * (2 if r.doc_id in (20, 21, 22) else 1) for r in runs[0])
    assert mixing.mix(docs.limit(0)).count() == 0
