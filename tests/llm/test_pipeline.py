"""The stages in a row: what each drops stays dropped, and the last packs what is left."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import SCHEMA, prose


def test_stages_pass_on_what_they_keep(spark, tmp_path):
    line = "Subscribe to the weekly letter of the house for more of this"
    clean = lambda i: f"the cat and a dog of the house in {prose(i, 90)} to be with it\n{line}"
    texts = [*(clean(i) for i in range(12)), clean(3) + " end", "### $$$ " * 60, None, ""]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs, ids = corpus_pipeline.documents(spark, str(tmp_path)), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        ids.append(sorted(r.doc_id for r in docs.collect()))
    assert ids == [list(range(13)), list(range(13)), list(range(12))]
    assert [r.doc_id for r in docs.collect() if line in r.text.split("\n")] == [11]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(packed.columns) and packed.count() > 0
