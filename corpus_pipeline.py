"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the data folder. ``run`` stores every stage's result in the checkpoint folder
and reads it again for the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import jaccard_join, line_dedup, mixing, packing, quality_rules
from ledgerwise.llm.text import documents
from ledgerwise.session import reliable, run_folder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return quality_rules.keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that many documents share stay in one of them only."""
    index = line_dedup.insert(line_dedup.empty_index(spark), docs)
    kept = line_dedup.drop_repeated(docs, index).select("doc.*", F.col("kept_text").alias("_kept"), "n_dropped")
    changed = F.col("n_dropped") > 0
    text = F.when(changed, F.col("_kept")).otherwise(F.col("text"))
    n_chars = F.when(changed, F.length("_kept").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumns({"text": text, "n_chars": n_chars}).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return jaccard_join.keep_one(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are dropped or repeated until every source has its target share of words."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in training sequences of at most 4,096 tokens."""
    pieces = packing.token_pieces(docs, packing.default_tokenizer())
    return packing.pack(reliable(pieces), ["doc_id", "piece"])


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("source mix", mixture),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs, folder = documents(spark, sf_dir), run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
