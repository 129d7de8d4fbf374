"""Quality rules: fixed counts of repetition and symbols, and a likelihood ratio of n-grams.

Words and word pairs are hashed into buckets.  The counts of all documents make
one multinomial, those of trusted documents another.  A document's score is the
log-likelihood ratio of the two over its n-grams, divided by their number, so
long and short texts compare.  Documents below a fixed threshold go.

Everything is built from DataFrame functions and runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regioncast.llm.mixing import WORD
from regioncast.llm.shared import stored

WINDOW = 5
BUCKETS = 1 << 18
#: Trusted documents used to estimate the target, at most.
TRUSTED = 20_000
#: Mean log-likelihood ratio below which a document goes.
THRESHOLD = -0.25


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and deep it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def removed(text: Column, characters: str) -> Column:
    """The number of the given characters in a text."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the given positions, in ascending order."""
    step = F.transform(
        starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)))
    )
    return F.aggregate(step, F.lit(0), lambda total, n: total + n)


def repeated_words(hashes: Column) -> Column:
    """Words in windows of five words that occur twice or more in the text, the first time included."""

    def starts(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda x: F.filter(
            x, lambda w, k: (F.get(x, k + 1)["h"] == w["h"]) | (F.when(k > 0, F.get(x, k - 1)["h"]) == w["h"])
        )
        return F.sort_array(F.transform(with_value(ordered, again), lambda w: w["i"]))

    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]),
    )
    return with_value(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(with_value(starts(w), _covered)),
    )


def ngram_buckets(hashes: Column) -> Column:
    """The buckets of all words and of all pairs of neighbours."""
    return F.concat(
        F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")),
        F.transform(
            F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
            lambda h, i: F.pmod(F.xxhash64(F.get(hashes, i), h), F.lit(BUCKETS)).cast("int"),
        ),
    )


def word_hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def ratio_weights(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row with the log ratio of target and corpus probability of every bucket, as an array.

    The target's estimate leans on the corpus where it has seen little.
    """
    chosen = (
        trusted.select(F.col(trusted.columns[0]).alias("_id"))
        .filter("_id is not null")
        .distinct()
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(TRUSTED)
        .withColumn("_trusted", F.lit(1))
    )
    marked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        F.broadcast(chosen), "_id", "left"
    )
    counts = (
        marked.select("_trusted", F.explode(with_value(word_hashes(F.col("_text")), ngram_buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count("_trusted").alias("t"))
    )
    counts = stored(counts, "ngram-counts")
    sums = counts.agg(F.sum("n").alias("all_n"), F.sum("t").alias("all_t"))
    share = F.col("n") / F.col("all_n")
    weight = F.log((F.col("t") + BUCKETS * share) / (F.col("all_t") + BUCKETS) / share)
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    rows = every.join(counts, "bucket", "left").join(F.broadcast(sums))
    return rows.agg(
        F.sort_array(F.collect_list(F.struct("bucket", F.coalesce(weight, F.lit(0.0)).cast("float").alias("w"))))["w"].alias(
            "weights"
        )
    )


def quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, score and verdict of every document.

    ``trusted`` holds ids of good documents in its first column.  Returns one row
    for each row of ``docs``: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, score, kept``.

    Null, empty and wordless texts count nothing and fail for too few words.
    Without trusted documents every score is 0 and the fixed rules alone decide.
    Other columns are ignored; an empty table gives no rows.
    """
    weights = stored(ratio_weights(docs, trusted, id_col, text_col), "ngram-weights").scalar()
    text = F.col("_text")
    counted = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"), weights.alias("_weights")
    ).select(
        "doc_id",
        (F.length(text) - removed(text, " \t\n\x0b\x0c\r")).cast("long").alias("word_chars"),
        removed(text, "#*$%&|<>").cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        with_value(
            word_hashes(text),
            lambda h: F.struct(
                F.size(h).cast("long").alias("n_words"),
                repeated_words(h).cast("long").alias("n_repeat_words"),
                with_value(
                    ngram_buckets(h),
                    lambda b: F.aggregate(b, F.lit(0.0), lambda total, x: total + F.get("_weights", x))
                    / F.greatest(F.size(b), F.lit(1)),
                ).alias("score"),
            ),
        ).alias("of"),
    )
    failed = (F.col("of.n_words") < 10) | (100 * F.col("of.n_repeat_words") > 20 * F.col("of.n_words"))
    return counted.select(
        "doc_id",
        "of.n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "of.n_repeat_words",
        failed.alias("base_failed"),
        "of.score",
        (~failed & (F.col("of.score") >= THRESHOLD)).alias("kept"),
    )
