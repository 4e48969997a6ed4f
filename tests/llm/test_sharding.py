"""Shards are near equal in bytes and number their documents without gaps."""

from __future__ import annotations

import zlib

from ledgerwise.llm import sharding
from tests.llm.rows import ODD, frame, prose


def test_shards_are_near_equal_even_with_one_large_group_of_copies(spark, tmp_path):
    texts = [*ODD[:6], *(prose(i, 5 + i * 13 % 200) for i in range(1500)), *[prose(9, 100)] * 900, *("é" * (i % 90) for i in range(300))]
    frame(spark, texts).selectExpr("*", "1 AS cell", "'x' AS place").write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharding.document_shards(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1, len(texts) + 1))
    sizes, slots = {}, {}
    for r in rows:
        data = (texts[r.doc_id - 1] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(sizes) == set(range(16))
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 16 + 2 * 700
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_few_or_no_rows(spark):
    docs = frame(spark, ["a", "a", None])
    assert sharding.shard(sharding.metadata(docs)).count() == 3
    assert sharding.shard(sharding.metadata(docs.limit(0)), 5).count() == 0
