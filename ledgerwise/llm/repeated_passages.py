"""Removal of word passages that occur more than once in the whole corpus.

A window of ``WIDTH`` consecutive words is repeated when the same words, in the
same order, also start at another place, in any document. Every word that a
repeated window covers is removed, so all copies of a passage go.

Equal windows hold the same five-word shingles, hence the same smallest shingle
hash. Consecutive windows with one smallest hash travel as one row to the task
of that hash, with four bytes for each window; there equal windows are found
and returned as word ranges. Two windows count as equal when their smallest
shingle and their own hash agree, 96 bits in all. Texts are shuffled once, to
cut the ranges out.

A passage that very many documents share would fill one task. So the most
frequent smallest shingles are counted first. Their windows travel one by one,
to the task of their own hash, and those among them that are themselves
very frequent are known to be repeated and need no comparison.

Null texts have no words. Texts shorter than a window lose nothing. Repeated
rows are copies of each other. Texts that share a ``doc_id``, or have none, are
treated like any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.text import documents, find_words, mix, slices, windows

WIDTH = 35
SHINGLE = 5

# Shingles and windows found in more than ``FREQUENT`` places are treated apart, the ``MOST`` most
# frequent of them. Any other one has less than a share of 1 / ``MOST`` of all places.
FREQUENT = 1000
MOST = 100_000

_RUNS = "key long, doc_id long, digest long, start int, known boolean, hashes binary"
_RANGES = "doc_id long, digest long, start int, end int"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class _Windows(NamedTuple):
    """All windows of some texts: the row of each one's text, its first word, its hash and its smallest shingle."""

    row: np.ndarray
    start: np.ndarray
    own: np.ndarray
    least: np.ndarray


def _all_windows(texts: pa.Array, width: int) -> _Windows:
    words = find_words(texts)
    hashes = words.hashes()
    own, n = windows(hashes, words.counts, width)
    start = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
    if not len(own):
        return _Windows(start, start, own, own)
    shingles, _ = windows(hashes, np.array([len(hashes)]), SHINGLE)
    place = np.repeat(np.cumsum(words.counts) - words.counts, n) + start
    return _Windows(np.repeat(np.arange(len(n)), n), start, own, _smallest(shingles, width - SHINGLE + 1)[place])


def _places(batches: Iterator[pa.RecordBatch], width: int, among: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """How many runs each smallest shingle has; with ``among``, how often each window of those shingles occurs."""
    for batch in batches:
        for part in slices(batch):
            found = _all_windows(part.column("text"), width)
            if among is None:
                keys = found.least[(found.start == 0) | np.r_[True, found.least[1:] != found.least[:-1]]] if len(found.own) else found.own
            else:
                keys = found.own[np.isin(found.least, among)]
            keys, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])


def _frequent(texts: DataFrame, width: int, among: np.ndarray | None = None) -> np.ndarray:
    """The most frequent smallest shingles, or windows of the shingles ``among``; at most ``MOST``."""
    if among is not None and not len(among):
        return among
    counts = texts.mapInArrow(partial(_places, width=width, among=among), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") > FREQUENT).orderBy(F.desc("n"), "key").limit(MOST)
    return np.array([r.key for r in top.collect()], np.int64).view(np.uint64)


def _runs(batches: Iterator[pa.RecordBatch], width: int, shingles: np.ndarray, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of windows with the same smallest shingle, with 32 bits for every window."""
    for batch in batches:
        for part in slices(batch):
            row, start, own, least = _all_windows(part.column("text"), width)
            if not len(own):
                continue
            key, bits = least, own
            known = np.zeros(len(own), bool)
            apart = np.isin(least, shingles)
            if apart.any():
                known = apart & np.isin(own, common)
                # Known windows may go anywhere, so those of one text stay together.
                key = np.where(known, mix(row.astype(np.uint64) + own[0]), np.where(apart, own, least))
                bits = np.where(apart, least, own)
            first = np.flatnonzero((start == 0) | np.r_[True, (key[1:] != key[:-1]) | (known[1:] != known[:-1])])
            ends = np.r_[first, len(own)].astype(np.int32) * 4
            packed = pa.Array.from_buffers(
                pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer((bits >> np.uint64(32)).astype(np.uint32))]
            )
            owner = pa.array(row[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[first].view(np.int64)), part.column("doc_id").take(owner), part.column("digest").take(owner),
                 pa.array(start[first].astype(np.int32)), pa.array(known[first]), packed],
                ["key", "doc_id", "digest", "start", "known", "hashes"],
            )


def _repeated(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The word ranges of windows that occur at least twice among a task's runs."""
    runs = [b for b in batches if b.num_rows]
    if not runs:
        return
    sizes = np.concatenate([pa.compute.binary_length(b.column("hashes")).to_numpy() for b in runs]) // 4
    own = np.concatenate([np.frombuffer(b"".join(b.column("hashes").to_pylist()), np.uint32) for b in runs]).astype(np.uint64)
    columns = [np.concatenate([b.column(c).to_numpy() for b in runs]) for c in ("key", "doc_id", "digest", "start")]
    known = np.concatenate([b.column("known").to_numpy(zero_copy_only=False) for b in runs])
    del runs
    own = mix(own + mix(np.repeat(columns[0].view(np.uint64), sizes)))
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    twice = np.zeros(len(own), bool)
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    run = np.repeat(np.arange(len(sizes)), sizes)
    twice |= known[run]
    opens = np.flatnonzero(twice & np.r_[True, ~twice[:-1] | (run[1:] != run[:-1])])
    closes = np.flatnonzero(twice & np.r_[~twice[1:] | (run[1:] != run[:-1]), True])
    at = run[opens]
    first = columns[3][at] + opens - (np.cumsum(sizes) - sizes)[at]
    yield pa.RecordBatch.from_arrays(
        [pa.array(columns[1][at]), pa.array(columns[2][at]), pa.array(first.astype(np.int32)), pa.array((first + closes - opens + width).astype(np.int32))],
        ["doc_id", "digest", "start", "end"],
    )


def _identity() -> list[Column]:
    """Tell texts apart, those that share an id too; equal texts lose the same words."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("digest")]


def repeated_ranges(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``digest``, ``start`` and ``end``: word ranges, which may overlap, that repeated windows cover."""
    texts = docs.select(*_identity(), "text")
    shingles = _frequent(texts, width)
    split = partial(_runs, width=width, shingles=shingles, common=_frequent(texts, width, shingles))
    return texts.mapInArrow(split, _RUNS).repartition("key").mapInArrow(partial(_repeated, width=width), _RANGES)


def _cut(texts: pa.Array, lost: pa.Array) -> pa.Array:
    out = []
    for text, ranges in zip(texts, lost, strict=True):
        words = (text.as_py() or "").encode().split()
        n, ranges = len(words), ranges.as_py()
        if ranges:
            depth = np.zeros(n + 1, np.int64)
            np.add.at(depth, [r["start"] for r in ranges], 1)
            np.add.at(depth, [r["end"] for r in ranges], -1)
            words = list(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))
        out.append({"kept_text": b" ".join(words).decode(), "n_words": n, "n_removed": n - len(words)})
    return pa.array(out, pa.struct([("kept_text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))


def remove_repeated(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Each row as the struct ``doc``, with ``kept_text`` (its other words joined by single
    spaces), ``n_words`` before the removal, and ``n_removed``."""
    lost = repeated_ranges(docs, width).groupBy("doc_id", "digest").agg(F.collect_set(F.struct("start", "end")).alias("lost"))
    rows = docs.select(F.struct("*").alias("doc"), *_identity())
    cut = F.arrow_udf(_cut, "kept_text string, n_words long, n_removed long")
    return rows.join(lost, ["doc_id", "digest"], "left").withColumn("cut", cut("doc.text", "lost")).select("doc", "cut.*")


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to repeated passages, and the digest of the rest."""
    kept = remove_repeated(documents(spark, data_dir))
    return kept.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
