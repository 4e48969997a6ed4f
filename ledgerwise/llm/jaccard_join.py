"""Near-duplicate documents: an exact Jaccard join on sets of word n-grams.

Two documents link when their sets of five-word shingles (A-Z lower-cased)
share at least 75% of their union. The join compares only documents that share
a shingle in their prefixes: with every set in one global order, sets that are
similar enough must meet in their first quarter. The order puts rare shingles
first, so that passages which many documents share hardly ever bring two of
them together. Candidates then pass filters on length, on the positions of the
common shingle and on the suffix (parities of hash bins), and the
rest are verified once, on whole sets.

Documents with equal sets are one class and are compared once. A group of near
copies isn't compared pair by pair: two rounds check a few promising pairs for
each class, and a last one checks every pair that is still in different
components, so no link that joins two groups is lost.

The frequency order comes from a table of hashed counts with a fixed size,
summed over all documents. It decides how fast the join is, not what it finds.
Sets and shingles are identified by 64-bit hashes.

Shorter texts are one shingle; null and blank texts have none and link with
nothing. Rows without ``doc_id`` are not compared. Repeated rows are equal sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.components import components
from ledgerwise.llm.text import documents, find_words, mix, slices, windows
from ledgerwise.session import reliable

SHINGLE_WORDS = 5
MIN_PERCENT = 75
SKETCH_BITS = 20
SKETCH_PARTS = 32
LEAST_MARKS, MOST_MARKS = 1 << 10, 1 << 17
NEIGHBOURS = 4
PARTNERS = 8
BROADCAST_ROWS = 1_000_000  # three numbers each

_SETS = "doc_id long, copy long, class long, n_shingles long, marks array<long>"
_PREFIX = "token long, n int, class long, place int"


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = find_words(texts)
    hashes = words.hashes(fold_case=True)
    grams, n = windows(hashes, words.counts, width)
    ends, last = np.cumsum(n), np.cumsum(words.counts)
    sets = []
    for i, count in enumerate(words.counts.tolist()):
        if 0 < count < width:
            whole, _ = windows(hashes[last[i] - count : last[i]], np.array([count]), count)
            sets.append(whole)
        else:
            sets.append(np.unique(grams[ends[i] - n[i] : ends[i]]))
    return sets


def _class(shingles: np.ndarray) -> int:
    """Identifies a set of shingles, whatever document holds it."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for part in slices(batch):
            yield part, shingle_sets(part.column("text"))


def _marks(shingles: np.ndarray) -> np.ndarray:
    """The parity of a set's shingle count in each of at least twice as many hash bins, as bits."""
    bins = min(max(LEAST_MARKS, 2 << (len(shingles) - 1).bit_length()), MOST_MARKS)
    odd = np.bincount((shingles % np.uint64(bins)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The class and size of each text's set, and the marks of each distinct set of a task."""
    seen: set[int | None] = {None}
    for part, sets in _each(batches):
        classes = [_class(x) if len(x) else None for x in sets]
        marks = []
        for own, shingles in zip(classes, sets, strict=True):
            marks.append(None if own in seen else _marks(shingles))
            seen.add(own)
        columns = [part.column("doc_id"), part.column("copy"), pa.array(classes, pa.int64()), pa.array([len(x) for x in sets], pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(marks, pa.list_(pa.int64()))], ["doc_id", "copy", "class", "n_shingles", "marks"])


def _new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct set of a task once, so that copies shrink before any shuffle."""
    seen: set[int] = set()
    for _, sets in _each(batches):
        for shingles in sets:
            if len(shingles) and (own := _class(shingles)) not in seen:
                seen.add(own)
                yield own, shingles


def _bins(shingles: np.ndarray, bits: int) -> np.ndarray:
    return (shingles >> np.uint64(64 - bits)).astype(np.int64)


def _count_bins(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    counts, waiting, n = np.zeros(1 << bits, np.int64), [], 0
    for _, shingles in _new_sets(batches):
        waiting.append(_bins(shingles, bits))
        n += len(shingles)
        if n >= 1 << bits:
            counts += np.bincount(np.concatenate(waiting), minlength=1 << bits)
            waiting, n = [], 0
    counts += np.bincount(np.concatenate([*waiting, np.zeros(0, np.int64)]), minlength=1 << bits)
    parts = [x.tobytes() for x in counts.reshape(SKETCH_PARTS, -1)]
    yield pa.RecordBatch.from_pydict({"part": pa.array(range(SKETCH_PARTS), pa.int64()), "counts": parts})


def _sum_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, total = None, 0
    for batch in batches:
        part = batch.column("part")[0].as_py()
        for data in batch.column("counts"):
            total = total + np.frombuffer(data.as_py(), np.int64)
    yield pa.RecordBatch.from_pydict({"part": [part], "counts": [total.tobytes()]})


def frequency_sketch(docs: DataFrame, bits: int = SKETCH_BITS) -> np.ndarray:
    """How many sets have a shingle in each of ``2 ** bits`` hash bins: 8 MB for any input."""
    counted = docs.mapInArrow(partial(_count_bins, bits=bits), "part long, counts binary")
    rows = counted.groupBy("part").applyInArrow(_sum_bins, "part long, counts binary").collect()
    if not rows:
        return np.zeros(1 << bits, np.int64)
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows, key=lambda r: r.part)])


def _prefixes(batches: Iterator[pa.RecordBatch], sketch, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, with their places in the global order."""
    counts = sketch.value
    bits = int(len(counts)).bit_length() - 1
    tokens, sizes, owners = [], [], []

    def rows() -> pa.RecordBatch:
        lengths = [len(x) for x in tokens]
        columns = [np.concatenate(tokens).view(np.int64), np.repeat(np.array(sizes, np.int32), lengths),
                   np.repeat(np.array(owners, np.int64), lengths), np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["token", "n", "class", "place"])

    for own, shingles in _new_sets(batches):
        n = len(shingles)
        order = np.argsort(counts[_bins(shingles, bits)], kind="stable")  # ties stay in hash order
        tokens.append(shingles[order[: n - -(-percent * n // 100) + 1]])
        sizes.append(n)
        owners.append(own)
        if len(tokens) >= 500:
            yield rows()
            tokens, sizes, owners = [], [], []
    if tokens:
        yield rows()


def _similar(percent: int):
    def verify(first: pa.Array, second: pa.Array) -> pa.Array:
        """Whether two texts link. Each distinct text of a slice is cut into shingles once."""
        out = []
        for part in slices(pa.RecordBatch.from_arrays([first, second], ["text", "other"])):
            distinct = pa.concat_arrays(part.columns).unique()
            sets = dict(zip(distinct.to_pylist(), shingle_sets(distinct), strict=True))
            for a, b in ((sets[x], sets[y]) for x, y in zip(*(c.to_pylist() for c in part.columns), strict=True)):
                union = len(np.union1d(a, b))
                out.append(100 * (len(a) + len(b) - union) >= percent * union)
        return pa.array(out, pa.bool_())

    return F.arrow_udf(verify, "boolean")


def _needed(a: str, b: str, percent: int) -> Column:
    """The common shingles that two sets of sizes ``a`` and ``b`` need to link."""
    return F.ceil(percent * (F.col(a) + F.col(b)) / F.lit(100.0 + percent) - F.lit(1e-9))


def _folded(marks: str, other: str) -> Column:
    """Marks over as many bins as those of the other set, which may have half as many."""
    half = F.size(other)
    halves = F.slice(marks, 1, half), F.slice(marks, half + 1, half)
    return F.when(F.size(marks) > half, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(marks))


def _sizes_fit(percent: int) -> Column:
    """The length filter."""
    return (100 * F.col("n_a") >= percent * F.col("n_b")) & (100 * F.col("n_b") >= percent * F.col("n_a"))


def _close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may link by their sizes and marks. Bins whose parity differs each
    hold a shingle of one set only."""
    side = lambda x: sets.select(F.col("class").alias(x), *(F.col(w).alias(f"{w}_{x}") for w in ("n", "marks")))
    marked = pairs.join(side("a"), "a").join(side("b"), "b").where(_sizes_fit(percent))
    differs = F.zip_with(_folded("marks_a", "marks_b"), _folded("marks_b", "marks_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differs, F.lit(0), lambda total, x: total + x)
    sizes = marked.select("a", "b", "n_a", "n_b", apart.alias("apart"))
    return sizes.where((F.col("n_a") + F.col("n_b") - F.col("apart")) / 2 >= _needed("n_a", "n_b", percent)).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that link. Only texts of pairs that pass the suffix filter are read again."""
    close = reliable(_close(pairs, sets, percent))
    wanted = close.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    owners = reliable(sets.join(wanted, "class", "left_semi").select("class", "doc_id", "copy"))
    few = owners.count() <= BROADCAST_ROWS
    found = texts.join(F.broadcast(owners) if few else owners, ["doc_id", "copy"]).select("class", "text").dropDuplicates(["class"])
    side = lambda x: found.select(F.col("class").alias(x), F.col("text").alias(f"text_{x}"))
    return close.join(side("a"), "a").join(side("b"), "b").where(_similar(percent)("text_a", "text_b")).select("a", "b")


def _early(percent: int) -> Column:
    """Whether a set can have its first common shingle with a set of its size or larger here."""
    return F.col("n") - F.col("place") >= _needed("n", "n", percent)


def _most_met(pairs: DataFrame, partners: int) -> DataFrame:
    """Of candidate pairs with their number of common prefix shingles, the best few of each class."""
    order = Window.partitionBy("a").orderBy(F.desc("met"), "b")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= partners).select("a", "b")


def _neighbours(shared: DataFrame) -> DataFrame:
    """A few promising pairs for each class: those next to it in size, at most of its shingles."""
    met = shared.select(F.col("class").alias("a"), F.explode("near").alias("b")).where("a != b")
    return _most_met(met.groupBy("a", "b").agg(F.count("*").alias("met")), PARTNERS)


def _still_apart(shared: DataFrame, links: DataFrame, percent: int, few: bool) -> DataFrame:
    """The pairs of classes in different components that pass the length and positional filters.

    With ``few``, a class only meets some others of each of its shingles: the one with the fewest
    rarer shingles, which is the closest to what the rest were copied from, and a few in hashed order."""
    roots = components(links).withColumnRenamed("node", "class")
    rooted = shared.join(roots, "class", "left")
    by_token, by_chance = Window.partitionBy("token"), Window.partitionBy("token").orderBy(F.xxhash64("class"), "class")
    root = F.coalesce("root", "class")
    rows = rooted.select("token", "class", "n", "place", root.alias("root"), F.min(root).over(by_token).alias("main"),
                         F.max(root).over(by_token).alias("other")).where("main != other")
    own = ("class", "n", "place", "root")
    side = lambda x, rows: rows.select("token", *(F.col(c).alias(f"{c}_{x}") for c in own))
    if few:
        others = [F.lag(F.struct(*own), k).over(by_chance) for k in range(1, NEIGHBOURS + 1)]
        near = F.array_compact(F.array(F.min_by(F.struct(*own), F.struct("place", "class")).over(by_token), *others))
        met = rows.withColumn("near", near).select(*(F.col(c).alias(f"{c}_a") for c in own), F.explode("near").alias("b"))
        met = met.select("*", *(F.col(f"b.{c}").alias(f"{c}_b") for c in own))
    else:
        # Only sets that hold the shingle early meet larger ones, so a passage that many texts share but
        # that comes late in all of them pairs none.
        early, minor = _early(percent), F.col("root") != F.col("main")
        up = side("a", rows.where(minor & early)).join(side("b", rows), "token").where("n_a <= n_b")
        down = side("a", rows.where(minor)).join(side("b", rows.where(early)), "token").where("n_a > n_b")
        met = up.unionByName(down)
    # Nothing in common comes before a pair's first common shingle, so a pair that links passes there.
    most = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    met = met.where(F.col("root_a") != F.col("root_b")).where(_sizes_fit(percent) & (most >= _needed("n_a", "n_b", percent)))
    return met.groupBy(F.col("class_a").alias("a"), F.col("class_b").alias("b")).agg(F.count("*").alias("met"))


def _groups(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``copy`` (the hashed text), ``n_shingles`` and ``root``, which the rows of a
    group share; it is null for texts without shingles."""
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("copy")).where("doc_id IS NOT NULL")
    owners = reliable(texts.mapInArrow(_sets, _SETS))
    sketch = docs.sparkSession.sparkContext.broadcast(frequency_sketch(texts))
    prefixes = texts.mapInArrow(partial(_prefixes, sketch=sketch, percent=percent), _PREFIX)
    by_token, by_size = Window.partitionBy("token"), Window.partitionBy("token").orderBy("n", "class")
    near = F.array_compact(F.array(*(F.lag("class", k).over(by_size) for k in range(1, NEIGHBOURS + 1))))
    ends = {"near": near, "low": F.min("class").over(by_token), "high": F.max("class").over(by_token),
            "early": F.bool_or(_early(percent)).over(by_token)}
    shared = reliable(prefixes.withColumns(ends).where("low != high AND early").drop("low", "high", "early"))
    sets = owners.where("marks IS NOT NULL").join(shared.select("class").distinct(), "class", "left_semi").dropDuplicates(["class"])
    sets = reliable(sets.withColumnRenamed("n_shingles", "n"))
    tried = reliable(_neighbours(shared))
    links = reliable(_verified(tried, sets, texts, percent))
    for few in (True, False):  # a few pairs for each class that is still apart, then all that are left
        apart = _still_apart(shared, links, percent, few).join(tried, ["a", "b"], "left_anti")
        pairs = reliable(_most_met(apart, PARTNERS) if few else apart.select("a", "b"))
        links = reliable(links.unionByName(_verified(pairs, sets, texts, percent)))
        tried = tried.unionByName(pairs)
    roots = components(links)
    placed = owners.join(roots.withColumnRenamed("node", "class"), "class", "left")
    return placed.withColumn("root", F.coalesce("root", "class"))


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to."""
    placed = _groups(docs, percent)
    first = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first"))
    return placed.join(first, "root", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """The document with the smallest id of each group, and every row without an id.

    Different texts may share an id: each is judged by its own group."""
    placed, own = _groups(docs, percent), F.struct("doc_id", "copy").alias("own")
    firsts = placed.where("root IS NOT NULL").groupBy("root").agg(F.min(own).alias("own")).select("own.*")
    firsts = firsts.unionByName(placed.where("root IS NULL").select("doc_id", "copy")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"))
    kept = rows.join(firsts, ["doc_id", "copy"], "left_semi").dropDuplicates(["doc_id", "copy"]).select("doc.*")
    return kept.unionByName(docs.where("doc_id IS NULL"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, data_dir))
