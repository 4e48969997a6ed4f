"""Words, word hashes and bounded slices of text columns.

A word is a run of characters other than the space and the ASCII controls
tab to carriage return. Word hashes are polynomials over the UTF-8 bytes,
computed for a whole slice of texts at once, so no Python code runs per word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
# Numbers for every byte of a slice take some fifty times its size, in each Python worker.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice holds about ``limit`` bytes of text, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    total = start = 0
    for i, n in enumerate(lengths):
        if i > start and total + n > limit:
            yield batch.slice(start, i - start)
            total, start = 0, i
        total += n
    if start < batch.num_rows:
        yield batch.slice(start)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@lru_cache(2)
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done, step = 1, base
    while done < n:
        take = min(done, n - done)
        out[done : done + take] = out[:take] * np.uint64(step)
        done, step = done + take, step * step % 2**64
    return out


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, from tables whose length is a power of two."""
    return _power_table(base, 1 << max(16, (n - 1).bit_length()))[:n]


@lru_cache(2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each range of ``values``, the same wherever the range lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64) * np.uint64(_BASE))


class Words(NamedTuple):
    """The words of some texts in order: how many each text has, and where they lie in ``data``."""

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with ``fold_case``, A-Z count as a-z."""
        return _ranges(_byte_values(fold_case)[self.data], self.starts, self.ends)


def find_words(texts: pa.Array) -> Words:
    """The words of every text of a column; a null text has none."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return Words(np.diff(np.searchsorted(starts, offsets)), starts, ends, data)


def windows(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every window of ``width`` consecutive words of one text, and the
    number of windows of each text."""
    n = np.maximum(counts - width + 1, 0)
    first_word = np.repeat(np.cumsum(counts) - counts, n)
    starts = first_word + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return _ranges(hashes, starts, starts + width), n
