"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64


def number_within(df: DataFrame, group: str, order: list[str], name: str, salts: int = SALTS) -> DataFrame:
    """Add ``name``: 0, 1, ... within each value of ``group``.

    Rows are numbered in salted parts of their group, and each part starts
    where the smaller salts end, so a group that holds a large share of the
    rows is still spread over many tasks. Rows equal in ``order`` get
    neighbouring numbers, in any order.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    parts = salted.groupBy(group, "_salt").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)) - 1
    return salted.withColumn(name, within).join(starts, [group, "_salt"]).withColumn(name, F.col(name) + F.col("_start")).drop("_salt", "_start")
