"""Fill-in-the-middle: documents reordered so that a model learns to fill gaps.

A text is cut twice between tokens, and its middle part moves to the end behind
marks: prefix-suffix-middle (``psm``) or suffix-prefix-middle (``spm``). Half of the
documents stay ``plain``. All draws come from a hash of the seed and ``doc_id``, so
a rerun, or a task run again after a lost executor, gives the same result.

The places where a text may be cut are a compressed set of integers: containers of
65,536 offsets hold an array, a bitmap or runs, whichever is smallest, and the numbers
of offsets before each container lead straight to the k-th one.

Null and empty texts, and texts that hold a mark themselves, stay plain. A null
``doc_id`` draws like an empty one. Repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.text import documents, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
REORDERED_PERCENT = 50
SPM_PERCENT = 80

_MARK = re.compile("|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
_RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
_KINDS = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]


class _Array:
    """Offsets one by one, two bytes each."""

    def __init__(self, low: np.ndarray):
        self.low = low

    def select(self, k: int) -> int:
        return int(self.low[k])


class _Bitmap:
    """One bit for each possible offset, with the number of offsets before each word."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << 16, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, side="right")) - 1
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[k - self.before[word]])


class _Runs:
    """First offsets of runs of neighbours, with the number of offsets before each run."""

    def __init__(self, low: np.ndarray, first: np.ndarray):
        self.starts, self.before = low[first], first

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def _container(low: np.ndarray) -> _Array | _Bitmap | _Runs:
    first = np.flatnonzero(np.diff(low.astype(np.int64), prepend=-2) != 1)
    sizes = {_Array: 2 * len(low), _Bitmap: 8192, _Runs: 4 * len(first)}
    kind = min(sizes, key=sizes.get)
    return _Runs(low, first) if kind is _Runs else kind(low)


class Boundaries:
    """A set of offsets, given in ascending order, that finds its k-th member."""

    def __init__(self, offsets: np.ndarray):
        high = offsets >> 16
        starts = np.flatnonzero(np.diff(high, prepend=-1))
        self.keys, self.before, self.size = high[starts], starts, len(offsets)
        self.containers = [_container(x.astype(np.uint16)) for x in np.split(offsets & 0xFFFF, starts[1:])]

    def __len__(self) -> int:
        return self.size

    def select(self, k: int) -> int:
        """The offset with ``k`` smaller ones before it."""
        own = int(np.searchsorted(self.before, k, side="right")) - 1
        return (int(self.keys[own]) << 16) + self.containers[own].select(k - int(self.before[own]))


def word_boundaries(text: str) -> Boundaries:
    """The start of a text and the end of each of its tokens, in code points.

    A token is a word with the white space before it; white space at the end is one more."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    inside = (points != 32) & ((points < 9) | (points > 13))
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    tail = [len(text)] if text and not inside[-1] else []
    return Boundaries(np.concatenate([[0], ends, tail]).astype(np.int64))


def character_boundaries(text: str) -> Boundaries:
    """Every place between two characters."""
    return Boundaries(np.arange(len(text) + 1))


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four numbers of 32 bits that only the seed and the document decide."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def reorder(doc_id: int | None, text: str, units=word_boundaries, seed: int = SEED) -> tuple:
    """Number of tokens, form, lengths of prefix and middle (None if plain), and the new text."""
    places = units(text)
    n = len(places) - 1
    first, second, reordered, spm = draws(doc_id, seed)
    if not text or _MARK.search(text) or reordered % 100 >= REORDERED_PERCENT:
        return n, "plain", None, None, text
    a, b = (places.select(k) for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if spm % 100 < SPM_PERCENT:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def _reorder_batches(batches: Iterator[pa.RecordBatch], units, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            ids, texts = part.column(0).to_pylist(), part.column(1).to_pylist()
            rows = [(i, *reorder(i, t or "", units, seed)) for i, t in zip(ids, texts, strict=True)]
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _KINDS, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _RESULT.split(", ")])


def fill_in_middle(docs: DataFrame, units=word_boundaries, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``units`` gives the places where a text may be cut."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(partial(_reorder_batches, units=units, seed=seed), _RESULT)


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that an output was made from."""
    output, form = (F.col(x) if isinstance(x, str) else x for x in (output, form))
    part = F.split(output, _MARK.pattern)  # the first part, before the first mark, is empty
    spm, psm = (F.concat(*(F.get(part, F.lit(k)) for k in order)) for order in ((2, 3, 1), (1, 3, 2)))
    return F.when(form == "spm", spm).when(form == "psm", psm).otherwise(output)


def reordered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and checksums of every document, also of the text restored from the output."""
    return fill_in_middle(documents(spark, data_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
