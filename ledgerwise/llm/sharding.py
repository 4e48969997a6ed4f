"""Shards of near-equal bytes, cut by a k-d tree over document metadata.

The tree splits every cell at a weighted median along its widest dimension:
length, or the bytes that its characters take, which tells scripts apart. So a
shard holds documents of a kind, and all shards have nearly the same size.
Documents with equal coordinates are told apart by their text's checksum and
then by id: copies stay together unless the median falls among them, and even
one huge group of copies can be divided.

Medians come from sums per histogram bin, refined inside the bin that holds
the median. The driver sees at most ``BINS`` sums for each cell, never rows.
Everything runs on built-in functions. A null text counts as empty; repeated
rows are placed one by one, side by side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.ranks import number_within
from ledgerwise.llm.text import documents
from ledgerwise.session import reliable

SHARDS = 16
BIN_BITS = 10
BINS = 1 << BIN_BITS
DIMENSION_BITS = 20
PLACE_BITS = 60
TOLERANCE = 1e-4


def _by_cell(values: dict[int, Column]) -> Column:
    """The value given for a row's cell."""
    return reduce(lambda whole, x: whole.when(F.col("cell") == x[0], x[1]), list(values.items())[1:],
                  F.when(F.col("cell") == next(iter(values)), next(iter(values.values()))))


def _scaled(value: Column, low: float, high: float) -> Column:
    """A dimension as an integer of ``DIMENSION_BITS`` bits."""
    return F.least(F.greatest((value - low) / (high - low), F.lit(0.0)), F.lit(1.0)) * ((1 << DIMENSION_BITS) - 1)


def metadata(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and the coordinates of every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    per_character = F.octet_length(text) / F.greatest(F.length(text), F.lit(1))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        _scaled(F.log2(size.cast("double")), 0.0, 40.0).cast("long").alias("length"),
        _scaled(per_character, 1.0, 4.0).cast("long").alias("script"),
    )
    tie = F.shiftleft(F.shiftright("text_crc32", 12), 20) + F.shiftrightunsigned(F.xxhash64("doc_id"), 44)
    return rows.withColumn("tie", tie)


DIMENSIONS = ("length", "script")


def _medians(rows: DataFrame, fractions: dict[int, float]) -> dict[int, int]:
    """For each cell, the place below which the given fraction of its bytes lies."""
    low, below, whole = dict.fromkeys(fractions, 0), dict.fromkeys(fractions, 0), {}
    found: dict[int, int] = {}
    for shift in range(PLACE_BITS - BIN_BITS, -1, -BIN_BITS):
        open_ = [c for c in fractions if c not in found]
        if not open_:
            break
        start = _by_cell({c: F.lit(low[c]) for c in open_})
        bin_ = F.shiftright(F.col("place") - start, shift).alias("bin")
        inside = rows.where(F.col("cell").isin(open_)).select("cell", bin_, "size")
        if whole:
            inside = inside.where(F.col("bin").between(0, BINS - 1))
        sums = inside.groupBy("cell", "bin").agg(F.sum("size").alias("size")).orderBy("cell", "bin").collect()
        for cell in open_:
            own = [(r.bin, r.size) for r in sums if r.cell == cell]
            whole.setdefault(cell, sum(n for _, n in own))
            goal = fractions[cell] * whole[cell]
            for at, n in own:
                if below[cell] + n > goal:
                    break
                below[cell] += n
            low[cell] += at << shift
            if n <= TOLERANCE * whole[cell] or not shift:
                nearer_end = below[cell] + n - goal < goal - below[cell]
                found[cell] = low[cell] + (nearer_end << shift)
    return found


def shard(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` to a stored metadata table."""
    leaves = {0: shards}
    placed = rows.withColumn("cell", F.lit(0))
    while open_ := [c for c, n in leaves.items() if n > 1]:
        edges = [f(d).alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max)]
        widths = {r.cell: r for r in placed.where(F.col("cell").isin(open_)).groupBy("cell").agg(*edges).collect()}
        if not widths:
            break
        widest = {c: max(DIMENSIONS, key=lambda d: r[f"max_{d}"] - r[f"min_{d}"]) for c, r in widths.items()}
        place = F.shiftleft(_by_cell({c: F.col(d) for c, d in widest.items()}), PLACE_BITS - DIMENSION_BITS) + F.col("tie")
        coded = reliable(placed.withColumn("place", place))  # every refinement reads it again
        medians = _medians(coded, {c: (leaves[c] // 2) / leaves[c] for c in widest})
        right = _by_cell({c: F.when(F.col("place") >= m, c + leaves[c] // 2) for c, m in medians.items()})
        placed = coded.withColumn("cell", F.coalesce(right, "cell")).drop("place")
        leaves = {k: v for c, n in leaves.items() for k, v in ({c: n // 2, c + n // 2: n - n // 2} if n > 1 else {c: n}).items()}
    return placed.withColumnRenamed("cell", "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its slot there."""
    placed = shard(reliable(metadata(documents(spark, data_dir))))
    return number_within(placed, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
