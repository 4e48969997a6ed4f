"""Hard negatives: vectors of other labels that score almost as high as a true match.

Vectors are packed into an R-tree by sort-tile-recursive order. Its upper level is cut
on a bounded sample and deals all vectors to tiles; every tile is split into blocks of
bounded size, and the task that gets a block packs the lower levels. A box of smallest
and largest components limits the inner product of an anchor with any vector inside,
coordinate by coordinate. Each search takes boxes from a queue, the highest possible
score first, and leaves out those outside its score window or strictly below its k-th
best. It starts from the k-th best of the sample, so most blocks return few rows.

Results are exact. On vectors without clusters the boxes exclude little, and the work is
that of comparing the anchors with all vectors.

Components are floor(256 * x), so scores are whole numbers. Rows with a null id, label or
vector take no part, nor do vectors with null, non-finite or huge (32,768 or more)
components or of another length than most. Repeated rows of one id count once. An anchor
without positives, or whose windows hold nothing, has no rows.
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

POSITIVES = NEGATIVES = 5
LOWEST_PERCENT = 80
SAMPLE = 20_000
BLOCK_ROWS = 8192
MOST_TILES = 256
LEAF_ROWS = 256
FANOUT = 8
ASKED_AT_ONCE = 128

_ASKED = "tile int, block int, turn int, anchor_id long, label int, vector array<int>, keys array<long>, caps array<long>, least array<double>"
_FOUND = "anchor_id long, key long, cap long, vec_id long, score long"


def usable(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (whole numbers) of the rows that take part."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 32768))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = rows.where("vec_id IS NOT NULL AND label IS NOT NULL").where(sound).select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"), vector.alias("vector")
    ).dropDuplicates(["vec_id"])
    length = kept.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("vector") == (length.n if length else 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _slabs(leaves: int, axes: int) -> int:
    return int(np.ceil(leaves ** (1 / axes) - 1e-9))


class Tiles:
    """Sort-tile-recursive cuts of a sample: along one axis into slabs, then each slab along the next."""

    def __init__(self, points: np.ndarray, tiles: int, axes: list[int], first: int = 0):
        self.first, self.axis, self.cuts, self.inner = first, axes[0] if axes else 0, np.zeros(0), []
        self.size = 1
        if tiles > 1 and axes and len(points) >= tiles:
            slabs = _slabs(tiles, len(axes))
            points = points[np.argsort(points[:, self.axis], kind="stable")]
            parts = np.array_split(points, slabs)
            self.cuts, self.size = np.array([x[0, self.axis] for x in parts[1:]]), 0
            for part in parts:
                self.inner.append(Tiles(part, -(-tiles // slabs), axes[1:], first + self.size))
                self.size += self.inner[-1].size

    def place(self, points: np.ndarray) -> np.ndarray:
        out = np.full(len(points), self.first, np.int32)
        slab = np.searchsorted(self.cuts, points[:, self.axis], side="right") if self.inner else None
        for k, inner in enumerate(self.inner):
            out[slab == k] = inner.place(points[slab == k])
        return out


class Boxes(NamedTuple):
    """The smallest and largest components, and labels, of groups of vectors."""

    low: np.ndarray
    high: np.ndarray
    low_label: np.ndarray
    high_label: np.ndarray

    def scores(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the most that each asked vector can score in each box."""
        up, down = np.maximum(asked, 0), np.minimum(asked, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def allowed(self, label: int, same: bool) -> np.ndarray:
        if same:
            return (self.low_label <= label) & (label <= self.high_label)
        return (self.low_label != label) | (self.high_label != label)

    def joined(self, starts: np.ndarray) -> Boxes:
        """One box around all those from each start up to the next."""
        return Boxes(*(f.reduceat(x, starts) for f, x in zip((np.minimum, np.maximum) * 2, self, strict=True)))


def packed_order(points: np.ndarray, rows: np.ndarray, axes: list[int]) -> np.ndarray:
    """Rows in sort-tile-recursive order: every ``LEAF_ROWS`` of them form a compact leaf."""
    leaves = -(-len(rows) // LEAF_ROWS)
    if leaves <= 1 or not axes:
        return rows
    size = -(-leaves // _slabs(leaves, len(axes))) * LEAF_ROWS
    rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
    return np.concatenate([packed_order(points, rows[k : k + size], axes[1:]) for k in range(0, len(rows), size)])


class Tree:
    """A packed R-tree over one block of vectors; labels are its first axis."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        points = np.column_stack([labels, vectors])
        axes = [0, *(1 + np.argsort(-np.ptp(vectors, axis=0), kind="stable")).tolist()]
        order = packed_order(points, np.arange(len(ids)), axes)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        rows = Boxes(self.vectors, self.vectors, self.labels, self.labels)
        self.levels = [rows.joined(np.arange(0, len(ids), LEAF_ROWS))]
        while len(self.levels[-1].low) > 1:
            self.levels.append(self.levels[-1].joined(np.arange(0, len(self.levels[-1].low), FANOUT)))

    def search(self, ask: Ask, limits: list[tuple[np.ndarray, np.ndarray]], same: bool, k: int) -> Iterator[tuple[int, int, int]]:
        """For each of the ask's windows its number and the best ``k`` ids with their scores."""
        allowed, leaves = [level.allowed(ask.label, same) for level in self.levels], {}
        for window, (low, cap, least) in enumerate(ask.windows()):
            best: list[tuple[int, int]] = []
            bar, top = max(low, least), len(self.levels) - 1
            queue = [(-limits[top][1][0], top, 0)]
            while queue and -queue[0][0] >= bar:
                _, level, node = heappop(queue)
                if level:
                    for child in range(node * FANOUT, min((node + 1) * FANOUT, len(allowed[level - 1]))):
                        least_there, most = (x[child] for x in limits[level - 1])
                        if allowed[level - 1][child] and most >= bar and least_there <= cap:
                            heappush(queue, (-most, level - 1, child))
                    continue
                rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
                if node not in leaves:
                    fits = (self.labels[rows] == ask.label) == same
                    leaves[node] = np.where(fits & (self.ids[rows] != ask.anchor), self.vectors[rows] @ ask.vector, -np.inf)
                scores = leaves[node]
                near = np.flatnonzero((scores >= bar) & (scores <= cap) & (scores > -np.inf))
                best += zip((-scores[near]).tolist(), self.ids[rows][near].tolist(), strict=True)
                best = sorted(best)[:k]
                bar = max(bar, -best[-1][0]) if len(best) == k else bar
            yield from ((window, own, int(-score)) for score, own in best)


class Ask(NamedTuple):
    """An anchor that looks for the best vectors in one or more windows of scores."""

    anchor: int
    label: int
    vector: np.ndarray
    caps: list[int | None]
    least: list[float]

    def windows(self) -> Iterator[tuple[float, float, float]]:
        """The lowest and highest score of each window, and what its k-th best scores at least."""
        for cap, least in zip(self.caps, self.least, strict=True):
            yield (-np.inf, np.inf, least) if cap is None else (-(-LOWEST_PERCENT * cap // 100), cap, least)


def _asks(table: pa.Table | pa.RecordBatch) -> list[Ask]:
    anchors, labels, caps, least = (table.column(x).to_pylist() for x in ("anchor_id", "label", "caps", "least"))
    return list(map(Ask, anchors, labels, _matrix(table.column("vector")), caps, least))


def _bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of rows of each tile and the box around them, from rows or from such boxes."""
    known: dict[int, list] = {}
    for batch in batches:
        tiles, n = batch.column("tile").to_numpy(), batch.column("n").to_numpy()
        rows = [_matrix(batch.column(x)) for x in ("low", "high")] + [batch.column(x).to_numpy() for x in ("low_label", "high_label")]
        for tile in np.unique(tiles).tolist():
            own = tiles == tile
            box = [int(n[own].sum()), *(f(x[own], axis=0) for f, x in zip((np.min, np.max) * 2, rows, strict=True))]
            old = known.get(tile, box)
            known[tile] = [box[0] + (old[0] if tile in known else 0), *(f(a, b) for f, a, b in zip((np.minimum, np.maximum) * 2, old[1:], box[1:], strict=True))]
    if known:
        n, low, high, low_label, high_label = zip(*known.values(), strict=True)
        lists = [pa.array([x.astype(np.int32) for x in part], pa.list_(pa.int32())) for part in (low, high)]
        labels = [pa.array(np.array(x, np.int32)) for x in (low_label, high_label)]
        yield pa.RecordBatch.from_arrays([pa.array(list(known), pa.int32()), pa.array(n, pa.int64()), *lists, *labels],
                                         ["tile", "n", "low", "high", "low_label", "high_label"])


class Index:
    """All vectors dealt to tiles and blocks, with what every task needs to know of them."""

    def __init__(self, vectors: DataFrame):
        spark = vectors.sparkSession
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
        points = _matrix(sample.column("vector")) if sample.num_rows else np.zeros((0, 1))
        axes = np.argsort(-points.std(axis=0), kind="stable").tolist() if len(points) else []
        tiles = Tiles(points, min(MOST_TILES, -(-vectors.count() // BLOCK_ROWS)), axes)
        self.sample = spark.sparkContext.broadcast((*(sample.column(x).to_numpy() for x in ("vec_id", "label")), points.astype(np.int32)))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield batch.append_column("tile", pa.array(tiles.place(_matrix(batch.column("vector")))))

        self.placed = reliable(vectors.mapInArrow(place, "vec_id long, label int, vector array<int>, tile int"))
        rows = self.placed.selectExpr("tile", "1L AS n", "vector AS low", "vector AS high", "label AS low_label", "label AS high_label")
        kind = "tile int, n long, low array<int>, high array<int>, low_label int, high_label int"
        found = sorted(rows.mapInArrow(_bounds, kind).groupBy("tile").applyInArrow(_bounds, kind).collect())
        self.tiles = [r.tile for r in found]
        self.blocks = [-(-r.n // BLOCK_ROWS) for r in found]
        self.boxes = Boxes(*(np.array([r[k] for r in found]) for k in range(2, 6)))

    def search(self, asked: DataFrame, same: bool, k: int) -> DataFrame:
        """The best ``k`` vectors of the same label, or of others, for each key of each anchor.

        ``asked`` has ``anchor_id``, ``label``, ``vector`` and two lists: ``keys``, and for each key
        the highest score allowed (``caps``, null: any)."""
        sample, tiles, blocks, boxes = self.sample, self.tiles, self.blocks, self.boxes
        turns = max(1, -(-asked.count() // BLOCK_ROWS))

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, labels, points = sample.value
            points = points.astype(np.float64)
            for part in (b.slice(at, ASKED_AT_ONCE) for b in batches for at in range(0, b.num_rows, ASKED_AT_ONCE)):
                part = part.append_column("least", pa.array([[-np.inf] * len(x) for x in part.column("caps").to_pylist()]))
                asks = _asks(part)
                vectors = np.stack([a.vector for a in asks])
                scores, (lowest, highest) = vectors @ points.T, boxes.scores(vectors)
                rows, least = [], []
                for i, ask in enumerate(asks):
                    own = scores[i][((labels == ask.label) == same) & (ids != ask.anchor)]
                    bars, open_ = [], np.zeros(len(tiles), bool)
                    for low, cap, _ in ask.windows():
                        inside = own[(own >= low) & (own <= cap)]
                        bars.append(float(np.partition(inside, -k)[-k]) if len(inside) >= k else -np.inf)
                        open_ |= (highest[i] >= max(low, bars[-1])) & (lowest[i] <= cap)
                    turn = int(mix(np.array([ask.anchor]).astype(np.uint64))[0] % np.uint64(turns))
                    for t in np.flatnonzero(open_ & boxes.allowed(ask.label, same)):
                        rows += [(tiles[t], block, turn, i) for block in range(blocks[t])]
                        least += [bars] * blocks[t]
                if rows:
                    *place, at = (pa.array(x, pa.int32()) for x in zip(*rows, strict=True))
                    known = [part.column(x).take(at) for x in ("anchor_id", "label", "vector", "keys", "caps")]
                    yield pa.RecordBatch.from_arrays([*place, *known, pa.array(least)], [x.split()[0] for x in _ASKED.split(", ")])

        def block(asked: pa.Table, entries: pa.Table) -> pa.Table:
            out: list[tuple] = []
            if asked.num_rows and entries.num_rows:
                tree = Tree(*(entries.column(x).to_numpy() for x in ("vec_id", "label")), _matrix(entries.column("vector")))
                asks, keys = _asks(asked), asked.column("keys").to_pylist()
                for start in range(0, len(asks), ASKED_AT_ONCE):
                    some = asks[start : start + ASKED_AT_ONCE]
                    limits = [level.scores(np.stack([a.vector for a in some])) for level in tree.levels]
                    for i, ask in enumerate(some):
                        found = tree.search(ask, [(low[i], high[i]) for low, high in limits], same, k)
                        out += [(ask.anchor, keys[start + i][w], ask.caps[w], own, score) for w, own, score in found]
            columns = zip(*out, strict=True) if out else [[]] * 5
            return pa.table([pa.array(x, pa.int64()) for x in columns], [x.split()[0] for x in _FOUND.split(", ")])

        parts = F.element_at(F.create_map(*(F.lit(x) for pair in zip(tiles, blocks, strict=True) for x in pair)), F.col("tile")) if tiles else F.lit(1)
        entries = self.placed.select(
            "tile", F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"),
            "vec_id", "label", "vector",
        )
        place = ["tile", "block", "turn"]
        met = asked.mapInArrow(visit, _ASKED).groupBy(*place).cogroup(entries.groupBy(*place)).applyInArrow(block, _FOUND)
        order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
        return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: str, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` comes from ``usable``; ``anchors`` is the condition that picks the anchors."""
    index = Index(vectors)
    chosen = index.placed.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    alone = chosen.select("*", F.array("anchor_id").alias("keys"), F.array(F.lit(None).cast("long")).alias("caps"))
    best = index.search(alone, True, positives)
    matched = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best"))
    windows = chosen.join(matched, "anchor_id").select(*chosen.columns, F.col("best.vec_id").alias("keys"), F.col("best.score").alias("caps"))
    return index.search(reliable(windows), False, negatives).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("cap").alias("positive_score"), F.col("score").alias("negative_score"),
    )


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 100. Where an id is divisible by 7,
    the label first moves on by one of ten, so that some close vectors differ in label."""
    rows = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(usable(rows.withColumn("label", moved)), "vec_id % 100 = 0")
