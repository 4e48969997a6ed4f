"""Bounded samples of labelled documents, and the split into learning and held-out rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """The id's CRC-32, taken of its decimal text, modulo ``modulus``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "labels.parquet"))


def sample(docs: DataFrame, marks: DataFrame, label: str, per_class: int) -> list[tuple[str, int]]:
    """Whole texts with label 0 or 1, at most ``per_class`` of each, chosen and ordered by hashed id."""
    known = marks.select(F.col("doc_id").cast("long").alias("id"), F.col(label).cast("int").alias("mark")).where("mark IN (0, 1)")
    chosen = [known.where(F.col("mark") == k).distinct().orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("text IS NOT NULL")
    rows = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").withColumn("place", F.xxhash64("id")).collect()
    return [(r.text, r.mark) for r in sorted(rows, key=lambda r: (r.place, r.id))]


def of_both(texts: list[tuple[str, int]], most: int) -> list[tuple[str, int]]:
    """The first ``most`` texts, half of them of each label; where one has fewer, the other fills up."""
    split = [[x for x in texts if x[1] == k] for k in (0, 1)]
    ones = min(len(split[1]), max(most // 2, most - len(split[0])))
    return split[0][: most - ones] + split[1][:ones]


def log_odds(marks: DataFrame, label: str) -> float | None:
    """How much commoner label 1 is than 0 among all labelled rows; None if one is missing."""
    counts = {r[label]: r["count"] for r in marks.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    return float(np.log(counts[1] / counts[0])) if len(counts) == 2 else None


def recentre(weights: np.ndarray, marks: np.ndarray, odds: float | None) -> np.ndarray:
    """Logistic weights fitted on a sample, moved to the share of label 1 among all rows."""
    if odds is None:
        return weights
    out = weights.copy()
    out[-1] += odds - np.log(marks.sum() / (len(marks) - marks.sum()))
    return out
