"""Document quality from a linear-chain conditional random field over lines.

Each line is described by its form (length, repeated words, symbols, capitals,
function words) and that of the lines next to it. The chain learns to label
lines good or bad from the labels of whole documents; lines of one text are one
sequence. Forward-backward marginals, weighted by line length, give the share
of a text that is good; with its worst line they give the document's score.

The model is fitted on at most ``PER_CLASS`` documents of each label, its chain on
``CHAIN_TEXTS`` of them, half of each label; every whole text is scored. A null or blank text is one empty line. Repeated rows get equal
scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.crf import Chain, fit, fit_logistic, logistic, marginals
from ledgerwise.llm.labelled import id_remainder, labels, log_odds, of_both, recentre, sample
from ledgerwise.llm.quality_rules import STOP_WORDS
from ledgerwise.llm.text import documents, slices

PER_CLASS = 1500
CHAIN_TEXTS = 600
FOLDS = 5
HELD_OUT = 0
GOOD_SCORE = 0.3

_FUNCTION_WORDS = frozenset(STOP_WORDS)
_SYMBOLS = "#*$%&|<>!"


def _line(line: str) -> tuple[float, ...]:
    words = line.split()
    n = len(words)
    if not n:
        return (0.0,) * 6
    return (
        np.log1p(n) / 5,
        sum(map(eq, words, words[1:])) / n,
        min(sum(map(line.count, _SYMBOLS)) / n, 3.0),
        sum(map(str.isupper, words)) / n,
        sum(map(_FUNCTION_WORDS.__contains__, words)) / n,
        min(len(line) / n / 10, 3.0),
    )


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Line features with those of both neighbours, line lengths, first lines, and lines per text."""
    lines = [t.split("\n") for t in texts]
    counts = np.array([len(x) for x in lines], np.int64)
    own = np.array([_line(x) for text in lines for x in text]).reshape(-1, 6)
    first = np.zeros(len(own), bool)
    first[np.cumsum(counts) - counts] = True
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    lengths = np.array([len(x) for text in lines for x in text], float)
    return np.column_stack([np.ones(len(own)), own, before, after]), lengths, first, counts


def _summary(chances: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text: the good share of its length, and the lowest chance among lines that count."""
    ends = np.cumsum(counts)[:-1]
    rows = []
    for p, n in zip(np.split(chances, ends), np.split(lengths, ends), strict=True):
        weight = n if n.sum() else np.ones(len(n))
        counted = p[weight >= min(20, weight.max())]
        rows.append(((p * weight).sum() / weight.sum(), counted.min()))
    return np.array(rows).reshape(-1, 2)


class QualityModel(NamedTuple):
    chain: Chain
    document: np.ndarray

    def lines(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each line's probability of being good, its length, and the number of lines of each text."""
        x, lengths, first, counts = _features(texts)
        return marginals(self.chain, x, first), lengths, counts


def learn(texts: list[tuple[str, int]], odds: float | None = None) -> QualityModel:
    if len({mark for _, mark in texts}) < 2:
        return QualityModel(Chain(np.zeros(19), np.zeros((2, 2)), np.zeros(2)), np.zeros(3))
    marks = np.array([mark for _, mark in texts])
    chosen = of_both(texts, CHAIN_TEXTS)
    x, _, first, counts = _features([t for t, _ in chosen])
    model = QualityModel(fit(x, np.repeat([mark for _, mark in chosen], counts), first), np.zeros(3))
    return model._replace(document=recentre(fit_logistic(_summary(*model.lines([t for t, _ in texts])), marks), marks, odds))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` and the chance of each line to be good, for every row."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                chances, lengths, counts = model.lines([t or "" for t in part.column(1).to_pylist()])
                scores = logistic(model.document, _summary(chances, lengths, counts))
                lines = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(chances.astype(np.float32)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores), lines], ["doc_id", "score", "lines"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, "doc_id long, score double, lines array<float>")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt without the held-out fifth of the labels."""
    docs = documents(spark, data_dir)
    known = labels(spark, data_dir).where(id_remainder(F.col("doc_id"), FOLDS) != HELD_OUT)
    model = learn(sample(docs, known, "quality", PER_CLASS), log_odds(known, "quality"))
    return score(docs, model).select(
        "doc_id", (id_remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
