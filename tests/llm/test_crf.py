"""Marginals against every labelling of short sequences, and what the classifiers learn."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from ledgerwise.llm import crf, line_quality, toxicity
from tests.llm.rows import ODD, frame, prose


def test_marginals_match_the_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    chain = crf.Chain(rng.normal(size=3), rng.normal(size=(2, 2)), rng.normal(size=2))
    lengths = [1, 7, 4, 1, 9]
    x = rng.normal(size=(sum(lengths), 3)) * 3
    first = np.zeros(len(x), bool)
    first[np.cumsum([0, *lengths[:-1]])] = True
    expected, start = [], 0
    for n in lengths:
        score, total, ones = x[start : start + n] @ chain.weights, 0.0, np.zeros(n)
        for y in product((0, 1), repeat=n):
            weight = np.exp(chain.start[y[0]] + np.dot(score, y) + sum(chain.moves[a, b] for a, b in zip(y, y[1:])))
            total, ones = total + weight, ones + weight * np.array(y)
        expected += (ones / total).tolist()
        start += n
    assert crf.marginals(chain, x, first) == pytest.approx(expected)
    assert len(crf.marginals(chain, x[:0], first[:0])) == 0


def test_toxic_words_are_found_with_their_offsets(spark):
    # The insults are made up for this test.
    insult = lambda i: prose(i, 30) + [" blergus", " zorkish", " blerga"][i % 3] * 2 + " " + prose(i + 500, 20)
    model = toxicity.learn([(insult(i), 1) for i in range(60)] + [(prose(i + 1000, 50), 0) for i in range(120)])
    texts = [*ODD, insult(901), prose(5000, 60)]
    docs = frame(spark, texts).selectExpr("*", "1 AS score", "'x' AS spans")
    rows = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())
    toxic = rows[len(ODD) + 1]
    assert toxic.score > 0.7 and rows[len(ODD) + 2].score < 0.3 and rows[1].score < 0.3
    assert [texts[len(ODD)][s.start : s.end].split()[0] for s in toxic.spans] == ["zorkish"]
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_broken_lines_lower_a_documents_quality(spark):
    good = lambda i: "\n".join(f"the {prose(i * 9 + k, 12)} of the house" for k in range(4))
    bad = lambda i: good(i) + "\n" + " ".join(f"{w.upper()}!!" for w in prose(i, 20).split())
    model = line_quality.learn([(good(i), 1) for i in range(80)] + [(bad(i + 200), 0) for i in range(60)])
    docs = frame(spark, [*ODD, good(901), bad(902)]).selectExpr("*", "1 AS score", "'x' AS lines")
    rows = {r.doc_id: r for r in line_quality.score(docs, model).collect()}
    assert len(rows) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in rows.values())
    assert rows[len(ODD) + 1].score > 0.7 and rows[len(ODD) + 2].score < 0.3
    assert len(rows[len(ODD) + 2].lines) == 5


def test_labels_that_follow_the_order_of_the_texts():
    # The insults are made up for this test.
    insult = lambda i: prose(i, 30) + " blergus zorkish " + prose(i + 500, 20)
    model = toxicity.learn([(prose(i + 1000, 50), 0) for i in range(700)] + [(insult(i), 1) for i in range(100)])
    chances, counts = model.tag([insult(901), prose(5000, 60)])
    assert (chances >= toxicity.SPAN).nonzero()[0].tolist() == [30, 31] and counts.tolist() == [52, 60]
    good = lambda i: "\n".join(f"the {prose(i * 9 + k, 12)} of the house" for k in range(4))
    bad = lambda i: "\n".join(" ".join(f"{w.upper()}!!" for w in prose(i * 9 + k, 12).split()) for k in range(4))
    model = line_quality.learn([(good(i), 1) for i in range(700)] + [(bad(i), 0) for i in range(100)])
    chances, _, _ = model.lines([good(901), bad(902)])
    assert (chances > 0.5).tolist() == [True] * 4 + [False] * 4


def test_labels_of_one_kind_or_none_give_an_undecided_score(spark):
    for texts in ([], [("a b", 1)]):
        assert {r.score for r in toxicity.score(frame(spark, ODD), toxicity.learn(texts)).collect()} == {0.5}
        assert {r.score for r in line_quality.score(frame(spark, ODD), line_quality.learn(texts)).collect()} == {0.5}
