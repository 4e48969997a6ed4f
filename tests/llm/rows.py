"""Small document tables that the tests build themselves; every text is made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, sources=("a", "b", None)):
    """Documents numbered from 1, with the columns of the stored table."""
    rows = [(i, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = [None, "", " \t\n", "one", "\n\n\n", "ünï cödé   \x0b x\x0cy", "a b c " * 2000, "same text here", "same text here"]
