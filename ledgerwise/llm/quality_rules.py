"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every rule bounds a ratio of counts taken from the whole text with standard
Spark functions, so the filter is a single map-only pass without user
functions. A null or blank text has no words and fails the base rules. Rows
are judged one by one: repeated rows get the same verdict, and columns of the
input never clash with the counts, since the input row is kept as one struct.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.text import documents, words

SYMBOL = "[#*$%&|<>]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "be", "by", "on", "as", "are", "this",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht",
    "le", "la", "les", "de", "et", "du", "un", "une", "que", "est", "dans", "qui", "par", "pour", "au", "sur",
    "el", "los", "las", "y", "en", "del", "se", "por", "con", "una", "su", "para", "es", "al", "lo", "como",
)


class Rule(NamedTuple):
    """A text passes when ``low <= numerator / denominator <= high``."""

    numerator: str
    denominator: str
    low: float
    high: float


#: Clean prose in any of the four languages lies well inside these limits.
RULES = (
    Rule("word_chars", "n_words", 2.0, 14.0),
    Rule("n_symbols", "n_words", 0.0, 0.1),
    Rule("n_stop_words", "n_words", 0.03, 1.0),
    Rule("n_dup_lines", "n_lines", 0.0, 0.5),
)


def _window(place: Column) -> Column:
    """The smallest place that a window equal to the one at ``place`` can have."""
    return place - place % F.size("words")


def measure(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``doc``, with the counts that the rules use.

    ``n_repeat_words`` counts the words covered by three-word windows found at
    least twice in the text. A window's hash and position share one long, the
    position in the remainder by the text's word count; once sorted, equal
    windows are neighbours. The work grows as n log n in the length of a text,
    however often it repeats itself.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    split = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias("lines"),
    )
    n = F.greatest(F.size("words") - 2, F.lit(0))
    grams = F.arrays_zip(F.slice("words", 1, n), F.slice("words", 2, n), F.slice("words", 3, n))
    hashes = F.transform(grams, lambda g: F.shiftrightunsigned(F.xxhash64(g), 1))
    places = F.transform(hashes, lambda h, i: F.coalesce(h - h % F.size("words") + i, F.lit(0).cast("long")))
    by_hash = split.withColumn("places", F.sort_array(places))
    neighbours = F.arrays_zip(
        F.col("places").alias("own"),
        F.concat(F.array(F.lit(-1).cast("long")), "places").alias("before"),
        F.slice("places", 2, F.greatest(F.size("places"), F.lit(1))).alias("after"),
    )
    repeated = F.filter(neighbours, lambda x: (x["before"] >= _window(x["own"])) | (_window(x["after"]) <= x["own"]))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(*(x["own"] % F.size("words") + k for k in range(3)))))
    return by_hash.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
    )


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one condition; a text without a denominator passes that rule."""
    return reduce(
        and_,
        (
            (F.col(r.numerator) >= r.low * F.col(r.denominator)) & (F.col(r.numerator) <= r.high * F.col(r.denominator))
            for r in rules
        ),
        F.lit(True),
    )


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measure`` with ``base_failed`` (too short, or mostly repeated words) and ``kept``."""
    measured = measure(docs)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "kept": ~failed & passes(rules)})


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows that pass, unchanged.

    Spark would push a plain filter on ``kept`` below the projections and so
    work out the counts anew for every word. It doesn't move one that names a
    partition id.
    """
    judged = judge(docs, rules).withColumn("part", F.spark_partition_id())
    return judged.where("kept AND part >= 0").select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(documents(spark, data_dir)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
