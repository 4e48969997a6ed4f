"""Category suggestions learnt from each book's categorised movements.

A category that differs from a domain category only in letter case or
surrounding spaces (``HOUSING``, `` groceries``) is mapped to it directly.
Otherwise a multinomial naive Bayes model over description words, one per
book, picks the category:
counts of (book, category, word) come from a grouped aggregate over the
words of every valid row, so training is a single shuffle of small partial
counts. A movement is scored against every category of its own book's
domain (a few names per book, from the catalog), and the best one is
suggested with its posterior probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.operators.catalog import off_domain
from ledgerwise.session import reliable

# Words are maximal runs of letters or digits, compared in lower case.
_NON_WORD = r"[^\p{L}\p{N}]+"


def words(text: F.Column) -> F.Column:
    """The distinct words of a whole text, in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), _NON_WORD), lambda w: w != ""))


def fit(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-book word counts by category, and per-category row and word totals."""
    tokens = train.select("ledger_id", "category", F.explode(words(F.col("description"))).alias("word"))
    # Stored, since the other counts of words are sums over these, far fewer rows than words.
    word_counts = reliable(tokens.groupBy("ledger_id", "category", "word").agg(F.count(F.lit(1)).alias("n_cw")))
    vocab = word_counts.groupBy("ledger_id").agg(F.count_distinct("word").alias("vocab"))
    cat_words = word_counts.groupBy("ledger_id", "category").agg(F.sum("n_cw").alias("w_c"))
    cat_rows = train.groupBy("ledger_id", "category").agg(F.count(F.lit(1)).alias("n_c"))
    book_rows = cat_rows.groupBy("ledger_id").agg(F.sum("n_c").alias("n_b"))
    priors = (
        cat_rows.join(cat_words, ["ledger_id", "category"], "left")
        .join(book_rows, "ledger_id")
        .join(vocab, "ledger_id", "left")
        .select(
            "ledger_id",
            "category",
            F.log(F.col("n_c") / F.col("n_b")).alias("log_prior"),
            # Laplace smoothing: P(word | category) = (n_cw + 1) / (w_c + vocab).
            F.log(F.coalesce(F.col("w_c"), F.lit(0)) + F.coalesce(F.col("vocab"), F.lit(1))).alias("log_norm"),
        )
    )
    return word_counts, priors


def predict(rows: DataFrame, categories: DataFrame, word_counts: DataFrame, priors: DataFrame) -> DataFrame:
    """Best category of each row among its book's domain, with its probability.

    Categories never seen in training keep a zero prior and are not
    suggested; a row of a book without training rows gets no suggestion.
    """
    domain = categories.select("ledger_id", F.col("category").alias("candidate")).distinct()
    model = priors.withColumnRenamed("category", "candidate")
    items = rows.select("ledger_id", "txn_id", words(F.col("description")).alias("_words"))
    base = items.join(domain, "ledger_id").join(model, ["ledger_id", "candidate"]).select(
        "ledger_id",
        "txn_id",
        "candidate",
        (F.col("log_prior") - F.size("_words") * F.col("log_norm")).alias("_base"),
    )
    hits = (
        items.select("ledger_id", "txn_id", F.explode("_words").alias("word"))
        .join(word_counts.withColumnRenamed("category", "candidate"), ["ledger_id", "word"])
        .groupBy("ledger_id", "txn_id", "candidate")
        .agg(F.sum(F.log(F.col("n_cw") + F.lit(1))).alias("_hit"))
    )
    scored = base.join(hits, ["ledger_id", "txn_id", "candidate"], "left").withColumn(
        "score", F.col("_base") + F.coalesce(F.col("_hit"), F.lit(0.0))
    )
    # Each window holds one row's candidates: its book's domain.
    per_row = Window.partitionBy("txn_id")
    ranked = scored.withColumns(
        {
            "_best": F.max("score").over(per_row),
            "_rank": F.row_number().over(per_row.orderBy(F.desc("score"), F.asc("candidate"))),
        }
    ).withColumn("_mass", F.sum(F.exp(F.col("score") - F.col("_best"))).over(per_row))
    return ranked.where(F.col("_rank") == 1).select(
        "ledger_id",
        "txn_id",
        F.col("candidate").alias("suggested_category"),
        (F.lit(1.0) / F.col("_mass")).alias("confidence"),
    )


def _loose(c: F.Column) -> F.Column:
    return F.lower(F.trim(c))


def respelled(targets: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows whose category is a domain category spelt with other case or spaces."""
    domain = categories.select(
        "ledger_id", F.col("category").alias("suggested_category"), _loose(F.col("category")).alias("_key")
    )
    matches = targets.where(F.col("category").isNotNull()).select(
        "ledger_id", "txn_id", _loose(F.col("category")).alias("_key")
    )
    return (
        matches.join(domain, ["ledger_id", "_key"])
        .groupBy("ledger_id", "txn_id")
        .agg(F.min("suggested_category").alias("suggested_category"))
        .withColumns({"confidence": F.lit(1.0), "method": F.lit("respelled")})
    )


def suggest_categories(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Suggestions for every uncategorised or off-domain row: the domain
    category it respells, else the one learnt from the book's rows whose
    category lies in its domain. ``method`` says which."""
    targets = off_domain(ledger, categories, "category")
    domain = categories.select("ledger_id", "category").distinct()
    train = ledger.join(domain, ["ledger_id", "category"], "left_semi")
    word_counts, priors = fit(train)
    by_spelling = respelled(targets, categories)
    rest = targets.join(by_spelling.select("ledger_id", "txn_id"), ["ledger_id", "txn_id"], "left_anti")
    learned = predict(rest, categories, word_counts, priors).withColumn("method", F.lit("learned"))
    suggested = by_spelling.unionByName(learned)
    return targets.select("ledger_id", "txn_id", "category", "description").join(
        suggested, ["ledger_id", "txn_id"], "left"
    )
