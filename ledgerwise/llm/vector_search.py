"""Nearest vectors by inner product through an inverted multi-index.

Each vector is cut into two halves, and each half gets the nearest of
``CENTROIDS`` centroids; the pair is the vector's cell. A query visits the
cells in order of the most that an entry there can score, taken from a heap,
and ranks their entries by exact inner products. It stops where no further cell
can hold one of its nearest, so the results are those of comparing all pairs.
Clustered data needs few cells; vectors without clusters need most of them.

The centroids are fitted on at most ``SAMPLE`` vectors, which also show how much
the nearest score at least; every vector is indexed. Cells and queries meet in blocks of bounded size, so a vector with
very many copies fills several blocks. Vectors that are null, zero, of another
length than most, or hold null or non-finite numbers take no part. Repeated
rows of one id count once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.text import mix
from ledgerwise.session import reliable

CENTROIDS = 32
SAMPLE = 20_000
BLOCK_ROWS = 10_000
NEAREST = 20
QUERY_ROWS = 128

_ROWS = "cell int, block int, turn int, id long, second int, vector array<float>, wanted array<int>"
_FOUND = "query_id long, vec_id long, score double"


def _matrix(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * points @ centroids.T, axis=1)


def k_means(points: np.ndarray, k: int = CENTROIDS, rounds: int = 10, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = points[rng.permutation(len(points))[:k]].astype(np.float64)
    for _ in range(rounds):
        own = _nearest(points, centroids)
        sizes = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


class MultiIndex(NamedTuple):
    """Centroids of the two halves, the number of entries in each cell, and how far from
    each centroid its entries reach."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray
    reach: np.ndarray

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The centroids of both halves of each vector, and the distances to them."""
        halves = np.split(vectors.astype(np.float64), [self.first.shape[1]], axis=1)
        own = [_nearest(x, c) for x, c in zip(halves, self[:2], strict=True)]
        return *own, *(np.linalg.norm(x - c[k], axis=1) for x, c, k in zip(halves, self[:2], own, strict=True))

    def visit(self, query: np.ndarray, least: float) -> dict[int, list[int]]:
        """The cells where an entry can score ``least`` or more: second halves by first half."""
        halves = np.split(query, [self.first.shape[1]])
        near = [c @ x + np.linalg.norm(x) * r for c, x, r in zip(self[:2], halves, self.reach, strict=True)]
        # Room for rounding, so that equal scores are never missed.
        least -= 1e-9 * np.linalg.norm(query) * sum((np.linalg.norm(c, axis=1) + r).max() for c, r in zip(self[:2], self.reach, strict=True))
        order = [np.argsort(-x, kind="stable") for x in near]
        a, b = (x[o].tolist() for x, o in zip(near, order, strict=True))
        first, second = (o.tolist() for o in order)
        heap, out = [(-a[0] - b[0], 0, 0)], {}
        while heap and -heap[0][0] >= least:
            _, i, j = heappop(heap)
            if self.sizes[first[i], second[j]]:
                out.setdefault(first[i], []).append(second[j])
            if j + 1 < len(b):
                heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
        return out


def _least(scores: np.ndarray, nearest: int) -> np.ndarray:
    """What the nearest of each row score at least, given the scores of some vectors."""
    return -np.partition(-scores, nearest - 1, axis=1)[:, nearest - 1] if scores.shape[1] >= nearest else np.full(len(scores), -np.inf)


def _turns(ids: np.ndarray, turns: int) -> np.ndarray:
    """The group of each query, evenly dealt even if all ids are multiples of one number."""
    return (mix(ids.astype(np.uint64)) % np.uint64(turns)).astype(np.int32)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part, once each."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where("vec_id IS NOT NULL")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    sound = rows.where(finite & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])
    length = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("embedding") == (length.n if length else 0))


def _search(nearest: int):
    def block(table: pa.Table) -> pa.Table:
        """The nearest entries of one block for each of its queries."""
        asks = pa.compute.is_valid(table.column("wanted"))
        queries, entries = table.filter(asks), table.filter(pa.compute.invert(asks))
        out: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and entries.num_rows:
            ids, own = entries.column("id").to_numpy(), entries.column("second").to_numpy()
            vectors = _matrix(entries.column("vector")).astype(np.float64)
            asked, asking = queries.column("id").to_numpy(), _matrix(queries.column("vector")).astype(np.float64)
            visits = np.zeros((len(asked), own.max() + 1), bool)
            for i, cells in enumerate(queries.column("wanted").to_pylist()):
                visits[i, [c for c in cells if c < visits.shape[1]]] = True
            for start in range(0, len(asked), QUERY_ROWS):
                rows = slice(start, start + QUERY_ROWS)
                scores = np.where(visits[rows][:, own] & (asked[rows, None] != ids), asking[rows] @ vectors.T, -np.inf)
                bound = -np.partition(-scores, min(nearest, len(ids)) - 1, axis=1)[:, min(nearest, len(ids)) - 1]
                for i, low in enumerate(bound):
                    near = np.flatnonzero((scores[i] >= low - 1e-9) & (scores[i] > -np.inf))
                    near = near[np.lexsort((ids[near], -scores[i][near].round(9)))][: 2 * nearest]
                    # Summed in one fixed order, so equal vectors get equal scores.
                    exact = (vectors[near] * asking[start + i]).T.copy().cumsum(axis=0)[-1]
                    best = np.lexsort((ids[near], -exact))[:nearest]
                    out.append((np.full(len(best), asked[start + i]), ids[near][best], exact[best]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return block


def search(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``. Both tables come from ``usable``."""
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "embedding").toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = np.stack(sample["embedding"].to_list())
    cut = (points.shape[1] + 1) // 2
    halves = [k_means(points[:, :cut]), k_means(points[:, cut:])]
    index = MultiIndex(*halves, np.zeros((CENTROIDS, CENTROIDS), np.int64), np.zeros((2, len(halves[0]))))
    known = spark.sparkContext.broadcast((sample["vec_id"].to_numpy(), points))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second, *far = index.cells(_matrix(batch.column(1)))
                columns = [batch.column(0), pa.array(first.astype(np.int32)), pa.array(second.astype(np.int32)), batch.column(1), *map(pa.array, far)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cell", "second", "vector", "far", "far_second"])

    kind = "id long, cell int, second int, vector array<float>, far double, far_second double"
    placed = reliable(vectors.select("vec_id", "embedding").mapInArrow(place, kind))
    for row in placed.groupBy("cell", "second").agg(F.count("*").alias("n"), F.max("far").alias("a"), F.max("far_second").alias("b")).collect():
        index.sizes[row.cell, row.second] = row.n
        index.reach[0, row.cell] = max(index.reach[0, row.cell], row.a)
        index.reach[1, row.second] = max(index.reach[1, row.second], row.b)
    blocks = np.maximum(1, -(-index.sizes.sum(1) // BLOCK_ROWS)).tolist()
    turns = max(1, -(-queries.count() // BLOCK_ROWS))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, some = known.value
        some = some.astype(np.float64)
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(start, QUERY_ROWS)
                asked, asking = part.column(0).to_numpy(), _matrix(part.column(1)).astype(np.float64)
                least = _least(np.where(asked[:, None] != ids, asking @ some.T, -np.inf), nearest)
                rows, turn = [], _turns(asked, turns).tolist()
                for i, (own, query) in enumerate(zip(asked.tolist(), asking, strict=True)):
                    cells = index.visit(query, least[i])
                    rows += [(c, b, turn[i], own, i, wanted) for c, wanted in cells.items() for b in range(blocks[c])]
                cell, block, group, own, at, wanted = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int32()), pa.array(block, pa.int32()), pa.array(group, pa.int32()), pa.array(own, pa.int64()),
                     pa.nulls(len(own), pa.int32()), part.column(1).take(pa.array(at)), pa.array(wanted, pa.list_(pa.int32()))],
                    ["cell", "block", "turn", "id", "second", "vector", "wanted"],
                )

    parts = F.element_at(F.array(*map(F.lit, blocks)), F.col("cell") + 1)
    entries = placed.select(
        "cell", F.pmod(F.xxhash64("id"), parts).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"),
        "id", "second", "vector", F.lit(None).cast("array<int>").alias("wanted"),
    )
    met = entries.unionByName(queries.select("vec_id", "embedding").mapInArrow(ask, _ROWS))
    found = met.groupBy("cell", "block", "turn").applyInArrow(_search(nearest), _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = reliable(usable(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))))
    return search(vectors, vectors.where("vec_id % 20 = 0"))
