"""Subword ids that know which bytes of the source they came from.

A text is normalised first: at each place the longest matching rule of the model's
compiled character map is applied, and every byte of the result records the source
bytes that it stands for. The pieces of the normalised text lie end to end, so their
lengths lead back to exact byte spans of the source. Ids equal those of the
sentencepiece library on the source text.

A null or empty text has the end id only. Repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ledgerwise.llm.text import documents, slices

MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"


def character_rules(charsmap: bytes) -> dict[str, str]:
    """The rules of a compiled character map: a double-array trie of the sources in UTF-8,
    whose leaves point into a block of zero-ended results."""
    if not charsmap:
        return {}
    size = int(np.frombuffer(charsmap, "<u4", 1)[0])
    units = np.frombuffer(charsmap, "<u4", size // 4, 4).astype(np.int64)
    results = charsmap[4 + size :]
    offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
    letters, rules = np.arange(1, 256), {}
    keys, places = [b""], offset(units[:1])
    while keys:  # one level of the trie at a time
        children = places[:, None] ^ letters
        found = units[np.minimum(children, len(units) - 1)]
        parent, letter = np.nonzero((children < len(units)) & ((found & 0x800000FF) == letters))
        unit, child = found[parent, letter], children[parent, letter]
        keys = [keys[p] + bytes([c + 1]) for p, c in zip(parent.tolist(), letter.tolist(), strict=True)]
        places = child ^ offset(unit)
        for i in np.flatnonzero(unit & 256):
            start = int(units[places[i]] & 0x7FFFFFFF)
            rules[keys[i].decode()] = results[start : results.index(b"\0", start)].decode()
    return rules


class Normalised(NamedTuple):
    """A normalised text, and for each of its bytes where its source starts and ends."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


class Normaliser:
    """Applies a model's character rules and its treatment of white space."""

    def __init__(self, spec):
        self.rules, self.prefix, self.squeeze = character_rules(spec.precompiled_charsmap), spec.add_dummy_prefix, spec.remove_extra_whitespaces
        one, first, next_ = (
            "".join(map(re.escape, sorted(x))) or r"\0"
            for x in ({k for k in self.rules if len(k) == 1}, {k[0] for k in self.rules if len(k) > 1}, {k[1] for k in self.rules if len(k) > 1})
        )
        self.candidate = re.compile(f"[{one}]|[{first}](?=[{next_}])")
        self.longest = max(map(len, self.rules), default=0)

    def _replaced(self, text: str) -> Iterator[tuple[str, str | None]]:
        """The text in parts: the source of each, and what replaces it (None: nothing does)."""
        done = at = 0
        while self.rules and (match := self.candidate.search(text, at)):
            at = match.start()
            width = next((n for n in range(self.longest, 0, -1) if text[at : at + n] in self.rules), 0)
            if not width:
                at += 1
                continue
            yield text[done:at], None
            yield text[at : at + width], self.rules[text[at : at + width]]
            done = at = at + width
        yield text[done:], None

    def __call__(self, text: str) -> Normalised:
        data, starts, ends, at = [], [], [], 0
        for source, result in self._replaced(text):
            raw = source.encode()
            new = raw if result is None else result.encode()
            own = np.arange(at, at + len(raw))
            data.append(new)
            starts.append(own if result is None else np.full(len(new), at))
            ends.append(own + 1 if result is None else np.full(len(new), at + len(raw)))
            at += len(raw)
        values, begin, end = np.frombuffer(b"".join(data), np.uint8), np.concatenate(starts), np.concatenate(ends)
        if self.squeeze:
            space = values == 32
            keep = ~space | ~np.append(True, space[:-1])
            if len(keep) and space[-1]:
                keep[len(values.tobytes().rstrip(b" ")) :] = False
            values, begin, end = values[keep], begin[keep], end[keep]
        if self.prefix and len(values):
            values, begin, end = np.append(np.uint8(32), values), np.append(begin[0], begin), np.append(begin[0], end)
        width = np.where(values == 32, len(SPACE_MARK.encode()), 1)
        return Normalised(values.tobytes().decode().replace(" ", SPACE_MARK), np.repeat(begin, width), np.repeat(end, width))


class Encoded(NamedTuple):
    """Piece ids, the end id last, and the source bytes of each."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Subwords:
    """A model with byte pieces for characters that it doesn't know."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = ModelProto.FromString(file.read())
        if not model.trainer_spec.byte_fallback:
            raise ValueError("the model needs byte pieces: without them unknown text has no exact spans")
        self.whole = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.end = self.whole.eos_id()
        self.normalise = Normaliser(model.normalizer_spec)
        # The text arrives normalised, so this copy of the model changes nothing more.
        model.normalizer_spec.Clear()
        model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = False
        self.pieces = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.widths = np.array([1 if p.type == p.BYTE else 0 if p.type == p.CONTROL else len(p.piece.encode()) for p in model.pieces])

    def encode(self, texts: list[str | None]) -> list[Encoded]:
        sources = [self.normalise(text or "") for text in texts]
        out = []
        for source, found in zip(sources, self.pieces.encode([x.text for x in sources], num_threads=1), strict=True):
            ids = np.array(found, np.int32)
            ends = np.cumsum(self.widths[ids])
            starts, size = ends - self.widths[ids], source.ends[-1:].sum()
            out.append(Encoded(np.append(ids, np.int32(self.end)), np.append(source.starts[starts], size), np.append(source.ends[ends - 1], size)))
        return out

    def decode(self, ids: np.ndarray) -> str:
        return self.whole.decode(ids.tolist())


@lru_cache(2)
def subwords(path: str) -> Subwords:
    return Subwords(path)


def _encoded(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[tuple[pa.Array, list[Encoded]]]:
    model = subwords(model_path)
    for batch in batches:
        for part in slices(batch):
            yield part.column(0), model.encode(part.column(1).to_pylist())


def _spans(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[pa.RecordBatch]:
    for doc_ids, found in _encoded(batches, model_path):
        offsets = pa.array(np.cumsum([0, *(len(x.ids) for x in found)]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int32())) for x in zip(*found, strict=True)]
        yield pa.RecordBatch.from_arrays([doc_ids, *lists], ["doc_id", "ids", "starts", "ends"])


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` with the ``ids`` of its text's pieces and the source bytes of each, from
    ``starts`` up to ``ends``. Pieces of one replaced character share its bytes."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(partial(_spans, model_path=model_path), "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def _digests(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[pa.RecordBatch]:
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    model = subwords(model_path)
    for doc_ids, found in _encoded(batches, model_path):
        columns = {
            "doc_id": doc_ids,
            "n_tokens": pa.array([len(x.ids) for x in found], pa.int64()),
            "ids_sha256": [sha(" ".join(map(str, x.ids.tolist()))) for x in found],
            "decoded_sha256": [sha(model.decode(x.ids)) for x in found],
            "source_bytes": pa.array([int((x.ends - x.starts).sum()) for x in found], pa.int64()),
        }
        yield pa.RecordBatch.from_pydict(columns)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """For every document the number of its ids, checksums of the ids and of the text that
    they decode to, and how many source bytes the pieces cover."""
    texts = documents(spark, data_dir).select(F.col("doc_id").cast("long"), "text")
    kind = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, source_bytes long"
    return texts.mapInArrow(partial(_digests, model_path=model_path or default_model()), kind)
