"""Mixing sources to target weights by cube-method balanced sampling.

Every source has a target number of words. Its documents are taken ``r`` times
on average, ``r`` being target over size of the source: each document is taken
``floor(r)`` times for sure and once more with the probability that is left.
The cube method turns these probabilities into decisions: it moves three of
them at a time along the direction that changes neither the expected number of
documents nor that of words, until one is 0 or 1. Groups of documents fly in
parallel; the few undecided ones of all groups of a source fly again together.
The two at most that the last group leaves land on the choice nearest the
target.

Choices depend on ids and sizes only, so reruns agree. Repeated rows share one
decision. A null text has size 0; rows of size 0 count as documents but add no
words. A missing source is a source of its own, last in order.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.text import count_words, documents
from ledgerwise.session import reliable

MAX_REPEATS = 3
GROUP_ROWS = 1_000

_UNITS = "source string, doc_id long, size long, weight long, chance double"


def weights_one_two_three(place: Column) -> Column:
    """1, 2, 3, 1, ... for places 0, 1, 2, 3, ..."""
    return place % 3 + 1


def targets(sizes: DataFrame, weigh: Callable[[Column], Column] = weights_one_two_three) -> DataFrame:
    """``source``, ``source_size`` and ``target``, from one row for each source and its size.

    All targets together equal all sizes. A target stops at three times its
    source's size, and the rest is shared by weight: each target is the
    smaller of its cap and a common level times its weight. Sorted by cap per
    weight, the capped sources come first, so running sums give the level.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weighed = sizes.withColumn("share", weigh(F.row_number().over(by_name) - 1).cast("double"))
    cap = F.lit(float(MAX_REPEATS)) * F.col("source_size")
    ranked = Window.orderBy(cap / F.col("share"), F.col("source").isNull(), "source")
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum(F.col("source_size").cast("double")).over(everything)
    capped = F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    left = F.sum("share").over(everything) - F.coalesce(F.sum("share").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", (total - capped) / left).withColumn("cap", cap)
    level = F.max(F.when(F.col("level") * F.col("share") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least("cap", level * F.col("share")).alias("target"))


def fly(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and that of chance times size.

    Largest documents first, so those left undecided, two at most, are small.
    """
    out = chance.copy()
    sizes, values, draws = size.tolist(), chance.tolist(), rng.random(len(size)).tolist()
    held: list[int] = []
    for i in np.lexsort((np.arange(len(size)), -size)).tolist():
        if not 1e-9 < values[i] < 1 - 1e-9:
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = (sizes[k] for k in held)
        move = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
        up = min((1 - values[k]) / m if m > 0 else -values[k] / m for k, m in zip(held, move, strict=True) if m)
        down = min(values[k] / m if m > 0 else (values[k] - 1) / m for k, m in zip(held, move, strict=True) if m)
        step = up if draws[i] * (up + down) < down else -down
        for k, m in zip(held, move, strict=True):
            values[k] += step * m
        held = [k for k in held if 1e-9 < values[k] < 1 - 1e-9]
    out[:] = values
    return np.where(out <= 1e-9, 0.0, np.where(out >= 1 - 1e-9, 1.0, out))


def land(size: np.ndarray, expected: float, chance: np.ndarray) -> np.ndarray:
    """Decide the last few chances so that the words taken come nearest ``expected``.

    If a document too large for its source leaves a gap, single decisions
    change as long as each brings the words nearer.
    """
    out = chance.copy()
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    sure, number = size[chance == 1].sum(), chance[open_].sum()
    out[open_] = min(
        product((0.0, 1.0), repeat=len(open_)),
        key=lambda x: (abs(sure + np.dot(x, size[open_]) - expected), abs(sum(x) - number), x),
    )
    while len(out):
        off = np.dot(out, size) - expected
        after = np.abs(off + np.where(out == 1, -size, size))
        nearest = int(np.argmin(after))
        if after[nearest] >= abs(off) - 0.5:
            return out
        out[nearest] = 1 - out[nearest]
    return out


def _flight(seed: int):
    def one_group(units: pd.DataFrame) -> pd.DataFrame:
        units = units.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        rng = np.random.default_rng([seed, len(units), int(units["doc_id"].fillna(0).iloc[0]) & (2**63 - 1)])
        weight, chance = units["weight"].to_numpy(float), units["chance"].to_numpy(float)
        expected, chance = np.dot(weight, chance), fly(weight, chance, rng)
        if units["last"].iloc[0]:
            chance = land(weight, expected, chance)
        return units.assign(chance=chance).drop(columns=["part", "last"])

    return one_group


def sample(units: DataFrame, seed: int = 0, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Turn each ``chance`` into 0 or 1, balanced within every source."""
    decided, open_ = None, units
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    while decided is None or not open_.isEmpty():
        parts = open_.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / group_rows).alias("parts"))
        dealt = open_.join(parts, F.col("source").eqNullSafe(F.col("of"))).select(
            *open_.columns, F.pmod(F.xxhash64("doc_id", "size"), "parts").alias("part"), (F.col("parts") == 1).alias("last")
        )
        flown = reliable(dealt.groupBy("source", "part").applyInPandas(_flight(seed), _UNITS))
        done = flown.where(~undecided)
        decided = done if decided is None else decided.unionByName(done)
        open_ = flown.where(undecided)
    return decided


def decide(sized: DataFrame, seed: int = 0) -> DataFrame:
    """``source``, ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` for each
    document of a table with the first three columns."""
    sized = sized.select("source", F.col("doc_id").cast("long"), "size")
    aims = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumnRenamed("source", "of")
    units = sized.groupBy("source", "doc_id", "size").agg((F.count("*") * F.col("size")).alias("weight"))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    aimed = units.join(aims, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("rate", rate)
    chances = aimed.select("source", "doc_id", "size", "weight", (F.col("rate") - F.floor("rate")).alias("chance"))
    extra = sample(chances, seed).select(
        F.col("source").alias("s"), F.col("doc_id").alias("d"), F.col("size").alias("z"), F.col("chance").cast("int").alias("extra")
    )
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("size") == F.col("z"))
    copies = (F.floor("rate") + F.col("extra")).cast("int").alias("copies")
    return aimed.join(extra, same).select("source", "doc_id", "size", "source_size", "target", copies)


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("source", F.col("doc_id").cast("long").alias("doc_id"), count_words(F.col("text")).alias("size"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    taken = decide(reliable(_sized(docs)), seed).where("copies > 0").select(
        F.col("source").alias("s"), F.col("doc_id").alias("d"), F.col("size").alias("z"), "copies"
    )
    rows = docs.select(F.struct("*").alias("doc"), *(F.col(c) for c in ("source", "doc_id")), count_words(F.col("text")).alias("size"))
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("size") == F.col("z"))
    repeated = rows.join(taken, same).select("doc", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    sized = reliable(_sized(documents(spark, data_dir)))
    chosen = decide(sized).select(
        F.col("source").alias("s"), F.col("doc_id").alias("d"), F.col("size").alias("z"), "source_size", "target", "copies"
    )
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("size") == F.col("z"))
    return sized.join(chosen, same).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
