"""What a Python worker needs besides the rows it was given."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from ledgerwise.llm import packing, text
from ledgerwise.llm.jaccard_join import shingle_sets
from tests.llm.rows import prose


def test_shingles_of_a_large_batch_take_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": [prose(i, 3000) for i in range(20)] * 15})
    assert batch.nbytes > 4 << 20
    text._power_table.cache_clear()
    tracemalloc.start()
    try:
        for part in text.slices(batch):
            shingle_sets(part.column("text"))
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


def test_words_kept_between_jobs_take_little_memory():
    known = packing.WordIds(packing.default_tokenizer())
    tracemalloc.start()
    try:
        for i in range(0, 1_000_000, 1000):
            for n in range(i, i + 1000):
                known._keep(f"word{n}", n.to_bytes(8))
            known.encode("word")
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()
