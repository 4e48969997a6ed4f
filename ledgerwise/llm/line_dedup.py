"""Incremental line deduplication that can be undone.

An index of long lines keeps three tables:

- ``references``: every (line, document) pair,
- ``counts``: for each line, how many documents hold it and the last of them,
- ``filters``: per shard of lines, a cuckoo filter of the lines found in at
  least ``min_documents`` documents. There are as many shards as the number of
  lines asks for; when it outgrows them, they are doubled and filled anew.

``insert`` and ``delete`` add and remove documents and move lines into or out
of the filters as their counts cross the limit, so a deletion leaves the index
as if the documents had never been there. ``drop_repeated`` streams the
references through the filters, which let through about one rare line in
8,000, and settles the rest by the exact counts.

A line's key is the line without white space at its ends, A-Z lower-cased.
Repeated rows of one ``doc_id`` count as one document; rows without a
``doc_id`` are neither counted nor changed. A null or empty text is one empty
line. Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.cuckoo import CuckooFilter
from ledgerwise.llm.text import documents
from ledgerwise.session import reliable

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SHARDS = 64
SALTS = 4
# Lines that a shard may hold, and (line, document) pairs of one line that a task may have to read.
SHARD_LINES = 1 << 20
TASK_PAIRS = 1 << 20

KEY = ["k1", "k2"]
_REFERENCES = "k1 long, k2 long, doc_id long"
_FILTERS = "shard long, capacity long, slots binary"


class LineIndex(NamedTuple):
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int = SHARDS


def _digest(line: bytes, min_chars: int) -> bytes | None:
    """The key of a long line, already lower-cased; None for a short one."""
    line = line.strip(b" \t\n\r\x0b\x0c")
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The distinct (line, document) pairs of the long lines."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                lines = {_digest(x, min_chars) for x in text.as_py().encode().lower().split(b"\n")} - {None}
                found += lines
                owners += [doc_id] * len(lines)
            pair = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(owners, pa.int64())], ["k1", "k2", "doc_id"]
            )

    usable = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return usable.mapInArrow(keys, _REFERENCES)


def empty_index(spark: SparkSession) -> LineIndex:
    return LineIndex(
        spark.createDataFrame([], _REFERENCES),
        spark.createDataFrame([], "k1 long, k2 long, n_documents long, last_doc long"),
        spark.createDataFrame([], _FILTERS),
    )


def _shard(shards: int) -> Column:
    return F.pmod(F.col("k1"), F.lit(shards)).alias("shard")


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy(KEY).agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("last_doc"))


def _edit_filter(table: pa.Table) -> pa.Table:
    """One shard's filter after adding and removing lines, built anew where it had none."""
    slots = table.column("slots").drop_null().to_pylist()
    changes = table.filter(pa.compute.is_valid(table.column("k1")))
    keys = changes.column("k1").to_numpy().view(np.uint64)
    added = changes.column("added").to_numpy(zero_copy_only=False).astype(bool)
    if slots:
        own = CuckooFilter.from_bytes(slots[0])
        own.remove(keys[~added])
        fits = own.add(keys[added])
    else:
        room, fits = 2 * len(keys), False
        while not fits:
            own = CuckooFilter.sized(room)
            fits, room = own.add(keys[added]), 2 * room + 64
    # A filter without slots lets every line through to the exact counts.
    data = own.to_bytes() if fits else b""
    return pa.table({"shard": table.column("shard")[:1], "capacity": [own.slots.size], "slots": [data]})


def _refresh_filters(old: LineIndex, counts: DataFrame, min_documents: int, shards: int) -> DataFrame:
    """The filters after the counts changed: a shard that outgrew its filter gets a new one."""
    if shards != old.shards:
        old = old._replace(counts=old.counts.limit(0), filters=old.filters.limit(0))
    common = F.col("n_documents") >= min_documents
    now = counts.where(common).select(*KEY, _shard(shards))
    before = old.counts.where(common).select(*KEY, _shard(shards))
    full = (
        now.groupBy("shard").count()
        .join(old.filters, "shard", "left")
        .where("capacity IS NULL OR count > 0.8 * capacity OR length(slots) = 0")
        .select("shard")
    )
    changes = (
        now.join(full, "shard", "left_semi").withColumn("added", F.lit(True))
        .unionByName(now.join(before, KEY, "left_anti").join(full, "shard", "left_anti").withColumn("added", F.lit(True)))
        .unionByName(before.join(now, KEY, "left_anti").join(full, "shard", "left_anti").withColumn("added", F.lit(False)))
    )
    kept = old.filters.join(full, "shard", "left_anti")
    edited = changes.unionByName(kept, allowMissingColumns=True).groupBy("shard").applyInArrow(_edit_filter, _FILTERS)
    return reliable(edited)


def insert(
    index: LineIndex, docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
    shard_lines: int = SHARD_LINES,
) -> LineIndex:
    """The index with more documents; pairs that it already has change nothing."""
    fresh = line_keys(docs, min_chars).distinct().join(index.references, [*KEY, "doc_id"], "left_anti")
    fresh = reliable(fresh)
    merged = index.counts.unionByName(_count(fresh)).groupBy(KEY)
    counts = reliable(merged.agg(F.sum("n_documents").alias("n_documents"), F.max("last_doc").alias("last_doc")))
    shards, lines = index.shards, counts.count()
    while lines > shards * shard_lines:
        shards *= 2
    filters = _refresh_filters(index, counts, min_documents, shards)
    return LineIndex(index.references.unionByName(fresh), counts, filters, shards)


def delete(index: LineIndex, docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> LineIndex:
    """The index without the given documents, with only the lines they held counted anew."""
    ids = docs.select(F.col("doc_id").cast("long")).distinct()
    touched = index.references.join(ids, "doc_id", "left_semi").select(KEY).distinct()
    references = reliable(index.references.join(ids, "doc_id", "left_anti"))
    counts = index.counts.join(touched, KEY, "left_anti").unionByName(_count(references.join(touched, KEY, "left_semi")))
    counts = reliable(counts)
    return LineIndex(references, counts, _refresh_filters(index, counts, min_documents, index.shards), index.shards)


def _through_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The references that their shard's filter lets through; the filter comes first in each shard."""
    own, shard = None, None
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            part = batch.slice(start, end - start)
            if not part.num_rows:
                continue
            if shards[start] != shard:
                own, shard = None, shards[start]
            heads = part.num_rows - part.column("slots").null_count
            for data in part.column("slots").slice(0, heads).to_pylist():
                own = CuckooFilter.from_bytes(data) if data else True
            part = part.slice(heads)
            if own is None or not part.num_rows:
                continue
            if own is not True:
                part = part.filter(pa.array(own.contains(part.column("k1").to_numpy().view(np.uint64))))
            yield part.select([*KEY, "doc_id"])


def repeated_lines(index: LineIndex, min_documents: int = MIN_DOCUMENTS, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Per document, the keys of the lines it loses: common ones, except in the last document
    holding them. Salts spread a line that a large share of the documents hold."""
    most = index.counts.agg(F.max("n_documents")).first()[0] or 0
    salts = max(SALTS, -(-most // task_pairs))
    rows = index.references.select("*", _shard(index.shards), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
    filters = index.filters.select("shard", "slots", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    tagged = rows.unionByName(filters, allowMissingColumns=True).withColumn("shard", F.col("shard") * salts + F.col("salt"))
    sent = tagged.repartition("shard").sortWithinPartitions("shard", F.col("k1").isNotNull())
    maybe = sent.mapInArrow(_through_filter, _REFERENCES)
    common = index.counts.where(F.col("n_documents") >= min_documents)
    lost = maybe.join(common, KEY).where("doc_id < last_doc")
    return lost.groupBy("doc_id").agg(F.collect_list("k1").alias("lost"))


def _without(min_chars: int):
    kind = pa.struct([("text", pa.string()), ("n_dropped", pa.int64())])

    def cut(texts: pa.Array, lost: pa.Array) -> pa.Array:
        out = []
        for text, keys in zip(texts, lost, strict=True):
            if not keys.is_valid:
                out.append(None)
                continue
            gone = set(np.array(keys.as_py(), np.int64).view("V8").tolist())
            lines = text.as_py().split("\n")
            digests = [_digest(x.encode().lower(), min_chars) for x in lines]
            kept = [x for x, d in zip(lines, digests, strict=True) if d is None or d[:8] not in gone]
            out.append({"text": "\n".join(kept), "n_dropped": len(lines) - len(kept)})
        return pa.array(out, kind)

    return F.arrow_udf(cut, "text string, n_dropped long")


def drop_repeated(docs: DataFrame, index: LineIndex, min_chars: int = MIN_CHARS, **limits: int) -> DataFrame:
    """Each row as the struct ``doc``, with ``kept_text``, ``n_lines`` and ``n_dropped``."""
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"))
    joined = rows.join(repeated_lines(index, **limits), "doc_id", "left")
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    cut = _without(min_chars)(F.when(F.col("lost").isNotNull(), F.col("doc.text")), F.col("lost"))
    return joined.withColumn("cut", cut).select(
        "doc",
        F.coalesce("cut.text", text).alias("kept_text"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.coalesce("cut.n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to common lines, and the digest of the rest."""
    docs = documents(spark, data_dir)
    kept = drop_repeated(docs, insert(empty_index(spark), docs))
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
