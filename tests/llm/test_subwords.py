"""Subword ids against the sentencepiece library, and spans against the source bytes."""

from __future__ import annotations

import hashlib

import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ledgerwise.llm import subwords
from tests.llm.rows import ODD, frame, prose

UNUSUAL = ["  two  spaces ", "a▁b ▁ c", "<s> </s> <unk> <0x41>", "日本語 한국어 \U0001f642‍", "　Ｆｕｌｌ　ｗｉｄｔｈ ㎏ ﬁ ½…", "é 가   x\x00y",
           "\t tab\r\nline\n", "1234567890" * 30, "é" * 5000, " "]
TEXTS = [*ODD, *UNUSUAL, *(prose(i, 100) for i in range(20))]


@pytest.fixture(scope="module")
def folding_model(tmp_path_factory):
    """The same vocabulary behind a character map that folds widths, ligatures and white space."""
    with open(subwords.default_model(), "rb") as file:
        model = ModelProto.FromString(file.read())
    spec = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    model.normalizer_spec.CopyFrom(ModelProto.FromString(spec).normalizer_spec)
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path_factory.mktemp("model") / "folding.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_every_column_equals_the_library(spark, scratch_dir):
    frame(spark, TEXTS).selectExpr("*", "1 AS ids").write.parquet(f"{scratch_dir}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=subwords.default_model())
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    rows = {r.doc_id: tuple(r)[1:] for r in subwords.encoded_documents(spark, scratch_dir).collect()}
    expected = {}
    for i, text in enumerate(TEXTS, 1):
        ids = library.encode(text or "", add_eos=True)
        expected[i] = len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)), len((text or "").encode())
    assert rows == expected


def test_spans_cut_the_source_into_its_pieces(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=subwords.default_model())
    for r in subwords.encode(frame(spark, TEXTS), subwords.default_model()).collect():
        source = (TEXTS[r.doc_id - 1] or "").encode()
        spans = list(zip(r.starts, r.ends, strict=True))
        assert b"".join(source[a:b] for a, b in spans) == source and spans[-1] == (len(source),) * 2
        for piece, (a, b) in list(zip(r.ids, spans, strict=True))[1:-1]:
            if not model.is_byte(piece):
                assert model.id_to_piece(piece).replace("▁", " ") == source[a:b].decode().replace("▁", " ")


def test_replaced_characters_lead_back_to_their_source(folding_model):
    library, own = sentencepiece.SentencePieceProcessor(model_file=folding_model), subwords.Subwords(folding_model)
    texts = [t or "" for t in TEXTS]
    assert [x.ids.tolist() for x in own.encode(texts)] == library.encode(texts, add_eos=True)
    [found] = own.encode(["  5㎏ ﬁn"])
    source = "  5㎏ ﬁn".encode()
    pieces = [own.whole.id_to_piece(i) for i in found.ids.tolist()]
    spans = [source[a:b].decode() for a, b in zip(found.starts, found.ends, strict=True)]
    assert "".join(pieces) == "▁5kg▁fin</s>" and spans[pieces.index("5")] == "5"
    assert all("㎏" in s for p, s in zip(pieces, spans, strict=True) if p in ("k", "g", "kg"))


def test_normalised_text_equals_the_library(folding_model):
    library = sentencepiece.SentencePieceNormalizer(model_file=folding_model)
    own = subwords.Subwords(folding_model).normalise
    for text in TEXTS:
        expected, starts = library.normalize(text or "", with_offsets=True)
        found = own(text or "")
        assert found.text == expected
        source, at = (text or "").encode(), 0
        for letter, start in zip(expected, starts, strict=False):
            assert len(source[: found.starts[at]].decode()) == start
            at += len(letter.encode())


def test_empty_table_has_no_rows(spark):
    assert subwords.encode(frame(spark, ["a"]).limit(0), subwords.default_model()).count() == 0
