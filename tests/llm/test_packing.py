"""Packed sequences give back every document's ids, whole and in few sequences."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerwise.llm import packing
from tests.llm.rows import ODD, frame, prose


def test_pieces_join_to_the_ids_of_the_whole_text(spark):
    marks = "it's <|endoftext|> x<|endoftext|>y <|EndOfText|>, <|startoftext|>. 12.5% á e ́   İI ..  --\n\tΣΑΣ"
    texts = [*ODD, marks, *(prose(i, 150 + 40 * i) for i in range(12)), prose(7, 6000)]
    docs = frame(spark, texts).selectExpr("*", "1 AS length", "'x' AS piece")
    pieces = packing.token_pieces(docs, packing.default_tokenizer(), 512).cache()
    rows = packing.pack(pieces, ["doc_id", "piece"], 512).collect()
    whole = Tokenizer.from_file(packing.default_tokenizer())
    expected = {i: whole.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts, 1)}
    found, filled = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = [int.from_bytes(r.ids[k : k + 4], "little") for k in range(0, len(r.ids), 4)]
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length == len(ids)
        found[r.doc_id] += ids
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == expected
    for own in filled.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 512
    assert len(filled) <= 1 + -(-sum(map(len, expected.values())) // 512)


def test_latin_words_have_the_ids_of_the_whole_text():
    known, letters = packing.WordIds(packing.default_tokenizer()), [*map(chr, range(256)), *"aeinorst" * 20, *"éüßñ" * 10]
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choices([*letters, " "], k=200))
        assert known.encode(text).tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids


def test_plain_words_skip_normalizing_and_splitting(monkeypatch):
    known, encoded = packing.WordIds(packing.default_tokenizer()), []

    class Watched:
        def encode(self, text, **options):
            encoded.append(text)
            return whole.encode(text, **options)

    whole, text = known.tokenizer, "Größe, straße. " + " ".join(f"Élan{a}{b}, {a}{b}{a}." for a in "aeiou" for b in "bcdfg")
    monkeypatch.setattr(known, "tokenizer", Watched())
    assert known.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert sorted(encoded) == [",", "."]


def test_plan_uses_each_piece_once_and_wastes_little():
    rng = random.Random(3)
    counts = {}
    for _ in range(50_000):
        length = min(4096, int(rng.lognormvariate(6, 1)) + 1)
        counts[length] = counts.get(length, 0) + 1
    sequences, used = packing.plan(counts), {}
    for chosen, times in sequences:
        assert sum(chosen) <= 4096
        for length in chosen:
            used[length] = used.get(length, 0) + times
    assert used == counts
    tokens = sum(k * n for k, n in counts.items())
    assert sum(n for _, n in sequences) <= 1.001 * tokens / 4096 + 1


def test_two_pieces_replace_one_that_leaves_a_gap():
    assert packing.plan({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]


def test_empty_table_packs_to_nothing(spark):
    pieces = packing.token_pieces(frame(spark, ["a"]).limit(0), packing.default_tokenizer())
    assert packing.pack(pieces, ["doc_id", "piece"]).count() == 0


def test_registered_columns_hold_the_checksums(spark, scratch_dir):
    texts = [*ODD, "Word, word. WORD!", prose(3, 5000)]
    frame(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    whole, found = Tokenizer.from_file(packing.default_tokenizer()), {}
    for r in packing.packed_sequences(spark, scratch_dir).collect():
        ids = (whole.encode(texts[r.doc_id - 1] or "", add_special_tokens=False).ids + [1])[r.start : r.start + 4096]
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        found[r.doc_id] = found.get(r.doc_id, 0) + r.length
    assert found == {i: len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts, 1)}
