"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for whole documents. The words and word beginnings that set toxic
documents apart become evidence weights, and words with strong evidence in a
toxic document are the labelled tokens that the chain learns from. Its
forward-backward marginals give each word's probability of being toxic; their
sum, maximum and share give the document's score, and runs of likely words are
the offending spans.

The model is fitted on at most ``PER_CLASS`` documents of each label, its chain on
``CHAIN_TEXTS`` of them, half of each label; every whole text is scored. Null and blank texts have no words and get the score of a
document without evidence. Repeated rows get equal scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.crf import Chain, fit, fit_logistic, logistic, marginals
from ledgerwise.llm.labelled import id_remainder, labels, log_odds, of_both, recentre, sample
from ledgerwise.llm.text import documents, slices

PER_CLASS = 1500
CHAIN_TEXTS = 600
FOLDS = 3
HELD_OUT = 1
TOXIC_SCORE = 0.7
LEARNT_WORDS = 400_000
MIN_SHARE = 0.015
STRONG = 2.5
BEGINNINGS = (4, 5, 6)
SPAN = 0.5

WORD = re.compile(r"[^\W\d_]+")

_SCORED = "doc_id long, score double, spans array<struct<start:int,end:int>>"


def _units(word: str) -> list[str]:
    """A word, and its beginnings marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


class Evidence(dict):
    """The evidence of each word: that of its strongest unit, remembered while there is room."""

    def __init__(self, units: dict[str, float]):
        super().__init__()
        self.units = units

    def __reduce__(self):
        return Evidence, (self.units,)

    def __missing__(self, word: str) -> float:
        if len(self) >= LEARNT_WORDS:
            self.clear()
        own = self[word] = max(self.units.get(u, 0.0) for u in _units(word))
        return own


def learn_evidence(texts: list[tuple[str, int]]) -> Evidence:
    """Log odds of the units found in enough toxic documents, and far more often there."""
    found = {0: Counter(), 1: Counter()}
    total = Counter(mark for _, mark in texts)
    for text, mark in {(t, m) for t, m in texts}:
        found[mark].update({u for w in set(WORD.findall(text.lower())) for u in _units(w)})
    odds = {}
    for unit, n in found[1].items():
        value = log((n + 0.5) / (total[1] + 1)) - log((found[0][unit] + 0.5) / (total[0] + 1))
        if n >= max(3, MIN_SHARE * total[1]) and value > 1:
            odds[unit] = value
    return Evidence(odds)


def _features(evidence: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Constant, own evidence, strong evidence, and the evidence next to each word."""
    before, after = np.roll(evidence, 1), np.roll(evidence, -1)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return np.column_stack([np.ones(len(evidence)), evidence, evidence >= STRONG, np.maximum(before, after)])


class ToxicityModel(NamedTuple):
    evidence: Evidence
    chain: Chain
    document: np.ndarray

    def tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and the number of words of each text."""
        found = [np.fromiter(map(self.evidence.__getitem__, WORD.findall(t.lower())), float) for t in texts]
        counts = np.array([len(x) for x in found])
        evidence = np.concatenate([*found, np.zeros(0)])
        first = np.zeros(len(evidence), bool)
        first[(np.cumsum(counts) - counts)[counts > 0]] = True
        return marginals(self.chain, _features(evidence, first), first), counts


def _summary(chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document: expected toxic words, the likeliest word, and the share of toxic words."""
    parts = np.split(chances, np.cumsum(counts)[:-1]) if len(counts) else []
    rows = [(np.log1p(p.sum()), p.max(), np.sqrt(p.mean())) if len(p) else (0.0, 0.0, 0.0) for p in parts]
    return np.array(rows).reshape(-1, 3)


def learn(texts: list[tuple[str, int]], odds: float | None = None) -> ToxicityModel:
    evidence = learn_evidence(texts)
    chosen = of_both(texts, CHAIN_TEXTS)
    found = [(np.fromiter(map(evidence.__getitem__, WORD.findall(t.lower())), float), mark) for t, mark in chosen]
    found = [(x, mark) for x, mark in found if len(x)]
    flat = np.concatenate([*(x for x, _ in found), np.zeros(0)])
    first = np.zeros(len(flat), bool)
    first[np.cumsum([0, *(len(x) for x, _ in found)])[:-1]] = len(flat) > 0
    tokens = np.concatenate([*((x >= STRONG) & (mark == 1) for x, mark in found), np.zeros(0, bool)]).astype(int)
    model = ToxicityModel(evidence, fit(_features(flat, first), tokens, first), np.zeros(4))
    marks = np.array([mark for _, mark in texts])
    if len(set(marks.tolist())) < 2:
        return model
    return model._replace(document=recentre(fit_logistic(_summary(*model.tag([t for t, _ in texts])), marks), marks, odds))


def _spans(text: str, chances: np.ndarray) -> list[dict[str, int]]:
    """Offsets, in characters, of the runs of words that are likely toxic."""
    if not (chances >= SPAN).any():
        return []
    out: list[dict[str, int]] = []
    before = False
    for word, p in zip(WORD.finditer(text), chances, strict=False):
        if p >= SPAN and before:
            out[-1]["end"] = word.end()
        elif p >= SPAN:
            out.append({"start": word.start(), "end": word.end()})
        before = p >= SPAN
    return out


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and the offending ``spans`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for part in slices(batch):
                texts = [t or "" for t in part.column(1).to_pylist()]
                chances, counts = own.tag(texts)
                scores = logistic(own.document, _summary(chances, counts))
                parts = np.split(chances, np.cumsum(counts)[:-1])
                spans = [_spans(t, p) for t, p in zip(texts, parts, strict=True)]
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, _SCORED)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt without the held-out third of the labels."""
    docs = documents(spark, data_dir)
    known = labels(spark, data_dir).where(id_remainder(F.col("doc_id"), FOLDS) != HELD_OUT)
    model = learn(sample(docs, known, "toxic", PER_CLASS), log_odds(known, "toxic"))
    return score(docs, model).select(
        "doc_id", (id_remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "spans",
    )
