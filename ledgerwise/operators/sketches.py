"""Approximate per-group statistics from mergeable sketches.

``percentile_approx`` (a Greenwald-Khanna summary) and
``approx_count_distinct`` (HyperLogLog++) keep a fixed-size state per group
that map tasks build and reducers merge, so a hot book costs no more memory
than a small one and nothing is gathered row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of the quantile sketch is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def spend_quantiles(kept: DataFrame) -> DataFrame:
    """Median and 90th percentile of expense sizes per book and category.

    Sizes are minus the negative amounts of categorised rows; ``n`` counts
    the rows exactly. Each quantile is one of the group's sizes.
    """
    sizes = kept.where(F.col("category").isNotNull() & (F.col("amount") < 0)).select(
        "ledger_id", "category", (-F.col("amount")).alias("size")
    )
    summary = sizes.groupBy("ledger_id", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("size", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return summary.select(
        "ledger_id",
        "category",
        "n",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
    )


def distinct_descriptions(ledger: DataFrame) -> DataFrame:
    """Rows and approximate distinct non-null descriptions per book.

    Texts compare exactly (case, spaces and Unicode form count); the empty
    text is a value.
    """
    return ledger.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("description", DISTINCT_RSD).alias("distinct_descriptions"),
    )
