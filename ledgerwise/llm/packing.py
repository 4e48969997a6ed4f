"""Packing token sequences: best-two-fit over a table of lengths.

Documents become token ids, end with an end mark, and are cut only where they
are longer than a sequence. Pieces of one length are interchangeable, so the
packing is planned on how many pieces there are of each length, at most 4,096
numbers for any input. A sequence starts with the longest piece left and takes
the longest that fits until none does; then its smallest piece gives way to
two others, if a pair fills the gap better. The same choice is repeated while
its pieces last, so the plan stays small. Spark then numbers the pieces of each
length and looks up their places.

A null or empty text is one piece that holds the end mark. Repeated rows are
packed one by one.
"""

from __future__ import annotations

import bisect
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_ids
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgerwise.llm.ranks import number_within
from ledgerwise.llm.text import documents, slices
from ledgerwise.session import reliable

MAX_TOKENS = 4096
END_MARK = 1
TOKENIZER = "word_bpe_49k.json"
CACHE_BYTES = 96 << 20  # a Python worker keeps them while it runs later jobs, beside what those need
ENTRY_BYTES = 200  # what Python needs for an entry besides its text and ids

_LATIN = re.compile("[\0-ÿ]*")
_WORD = re.compile("[a-zß-öø-ÿ]+")
_SIGNS_AFTER = re.compile(r"(.*[^\W\d_])([!-&(-/:-@[-`{-~]+)", re.DOTALL)
_PLACES = "length int, first long, last long, uses int, sequence long, offsets array<int>"


class WordIds(dict):
    """The ids of space-separated chunks as bytes, found once each and forgotten when they fill ``CACHE_BYTES``.

    The tokenizer drops white space and case and joins nothing across white space, so the ids
    of a text are those of its chunks in order. Nor does it join letters and the signs after
    them, apart from apostrophes, so a word is encoded once whatever signs follow it. A word of
    lower-case Latin letters has nothing to normalize or split, so it goes straight to the
    tokenizer's model, which knows letters beyond ASCII by a spelling of their bytes.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer, self.bytes = Tokenizer.from_file(path), 0
        self.special = [x.content.lower() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, spell = self.tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {n: spell.pre_tokenize_str(chr(n))[0][0] for n in range(ord("a"), ord("ÿ") + 1)}

    def __missing__(self, chunk: str) -> bytes:
        if _WORD.fullmatch(chunk):
            spelled = chunk if chunk.isascii() else chunk.translate(self.spelling)
            return self._keep_ids(chunk, [token.id for token in self.model.tokenize(spelled)])
        unit = chunk.lower() if _LATIN.fullmatch(chunk) else chunk
        if any(mark in unit.lower() for mark in self.special):
            unit = chunk
        elif cut := _SIGNS_AFTER.fullmatch(unit):
            return self._keep(chunk, self[cut[1]] + self[cut[2]])
        if unit != chunk:
            return self._keep(chunk, self[unit])
        return self._keep_ids(chunk, self.tokenizer.encode(unit, add_special_tokens=False).ids)

    def _keep_ids(self, chunk: str, ids: list[int]) -> bytes:
        return self._keep(chunk, pack_ids(f"<{len(ids)}I", *ids))

    def _keep(self, chunk: str, ids: bytes) -> bytes:
        self[chunk] = ids
        self.bytes += ENTRY_BYTES + len(chunk) + len(ids)
        return ids

    def encode(self, text: str) -> np.ndarray:
        if self.bytes > CACHE_BYTES:
            self.clear()
            self.bytes = 0
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), "<u4")


@lru_cache(2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, checksums: bool = False) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian, 32 bits each), or
    instead of the ids their checksum, ``ids_crc32``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_path)
        for batch in batches:
            for part in slices(batch):
                rows: list[tuple] = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.append(known.encode(text or ""), np.uint32(END_MARK)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), max_tokens)):
                        own = ids[start : start + max_tokens]
                        rows.append((doc_id, piece, start, len(own), crc32(own) if checksums else own.tobytes()))
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", last])

    last, kind = ("ids_crc32", "long") if checksums else ("ids", "binary")
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64() if checksums else pa.binary()]
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(cut, f"doc_id long, piece int, start long, length long, {last} {kind}")


class _Lengths:
    """The lengths that still have pieces, in order, with how many."""

    def __init__(self, counts: dict[int, int]):
        self.left = {k: n for k, n in counts.items() if n}
        self.order = sorted(self.left)

    def take(self, length: int, n: int = 1) -> None:
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            del self.order[bisect.bisect_left(self.order, length)]

    def put_back(self, length: int) -> None:
        if length not in self.left:
            self.left[length] = 0
            bisect.insort(self.order, length)
        self.left[length] += 1

    def longest(self, room: int) -> int:
        """The longest piece of at most ``room`` tokens, or 0."""
        at = bisect.bisect_right(self.order, room)
        return self.order[at - 1] if at else 0

    def best_two(self, room: int) -> tuple[int, int]:
        """The two pieces that together fill ``room`` best."""
        best, low, high = (0, 0), 0, bisect.bisect_right(self.order, room) - 1
        while low <= high:
            a, b = self.order[low], self.order[high]
            if low == high and self.left[a] < 2:
                break
            if a + b > room:
                high -= 1
                continue
            best = max(best, (b, a), key=sum)
            if a + b == room:
                break
            low += 1
        return best


def plan(counts: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[list[int], int]]:
    """Sequences as lists of piece lengths, each with the number of times it is used."""
    lengths, out = _Lengths(counts), []
    while lengths.order:
        chosen, room = [], max_tokens
        while length := lengths.longest(room):
            lengths.take(length)
            chosen.append(length)
            room -= length
        if room and len(chosen) > 1:
            smallest = chosen[-1]
            pair = lengths.best_two(room + smallest)
            if sum(pair) > smallest:
                lengths.put_back(chosen.pop())
                for length in pair:
                    lengths.take(length)
                    chosen.append(length)
        uses = {length: chosen.count(length) for length in chosen}
        more = min(lengths.left.get(length, 0) // n for length, n in uses.items())
        if more:
            for length, n in uses.items():
                lengths.take(length, n * more)
        out.append((chosen, 1 + more))
    return out


def _places(sequences: list[tuple[list[int], int]]) -> Iterator[tuple]:
    """For each length, which of its pieces go to which sequences, and where."""
    used: dict[int, int] = {}
    first_sequence = 0
    for chosen, times in sequences:
        offsets: dict[int, list[int]] = {}
        at = 0
        for length in chosen:
            offsets.setdefault(length, []).append(at)
            at += length
        for length, own in offsets.items():
            first = used.get(length, 0)
            used[length] = first + len(own) * times
            yield length, first, used[length] - 1, len(own), first_sequence, own
        first_sequence += times


def pack(pieces: DataFrame, order: list[str], max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with a ``length``.

    ``order`` names the columns that tell pieces apart.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.createDataFrame(list(_places(plan(counts, max_tokens))), _PLACES)
    numbered = number_within(pieces, "length", order, "_rank")
    placed = numbered.join(F.broadcast(places.withColumnRenamed("length", "_length")),
                           (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first"), F.col("last")))
    turn = F.col("_rank") - F.col("first")
    return placed.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(turn / F.col("uses"))).cast("long").alias("sequence_id"),
        F.get("offsets", (turn % F.col("uses")).cast("int")).cast("long").alias("offset"),
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = token_pieces(documents(spark, data_dir), tokenizer_path or default_tokenizer(), checksums=True)
    return pack(reliable(pieces), ["doc_id", "piece"])
