"""Groups spelling variants: words that differ by one character, led by the far more frequent one.

The method is a permuterm index.  Every word is closed by a terminator and
rotated in all ways.  Two words that differ by one replaced character have
rotations that end with that character and are equal before it; if a word has one
character more than another, a rotation of it that ends with this character
continues a whole rotation of the other.  So near words meet where rotations are
grouped by what stands before their last character.  Such a group holds at most
one word for each character of the alphabet and one whole rotation.  Its best
members are found by one ordered scan, and no pairs are written.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regioncast.llm.shared import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
END = "$"


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 6) -> DataFrame:
    """How often each word occurs in all texts: ``word, n``.  Only A to Z are lower-cased; a null text has no words."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), 0)).alias("run"))
    # Runs are counted as they stand first, so that only distinct ones are lower-cased.
    counts = runs.where(F.length("run") >= least_length).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return counts.groupBy(word.alias("word")).agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """The near words of the distinct ``word, n``, for each that has any: ``word, n_near, best``.

    Words are near if they differ by exactly one inserted, deleted or replaced character.  ``best`` is the most
    frequent one, as a struct of its count, negated, and the word; ties go to the word that sorts first.
    """
    at = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    tail, head = F.substring("word", F.col("at") + 1, F.length("word")), F.substring("word", F.lit(1), F.col("at"))
    rotations = words.select("word", "n", at).select(
        F.struct((-F.col("n")).alias("less"), "word").alias("rank"), "at", F.concat(tail, F.lit(END), head).alias("rotation")
    )
    last, first = F.substring("rotation", -1, 1), F.substring("rotation", 1, 1)
    before = F.substring("rotation", F.lit(1), F.length("rotation") - 1)
    # A character can be taken out anywhere in a run of equal ones; only the run's end counts, so a pair meets once.
    edited = F.struct(before.alias("before"), F.lit(True).alias("edited"), (last != first).alias("run_end"))
    whole = F.struct(F.col("rotation").alias("before"), F.lit(False).alias("edited"), F.lit(False).alias("run_end"))
    entries = rotations.select("rank", F.inline(F.when(F.col("at") == 0, F.array(whole)).otherwise(F.array(whole, edited))))

    group = Window.partitionBy("before").orderBy(F.desc("edited"), "rank").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = F.when(F.col("edited"), F.col("rank"))
    scanned = entries.select(
        "rank",
        "edited",
        "run_end",
        F.count_if("edited").over(group).alias("n_edited"),
        F.count_if("run_end").over(group).alias("n_ends"),
        F.first(ranked).over(group).alias("best"),
        F.nth_value(ranked, 2).over(group).alias("second"),
        F.min(F.when(F.col("run_end"), F.col("rank"))).over(group).alias("best_end"),
        F.min(F.when(~F.col("edited"), F.col("rank"))).over(group).alias("shorter"),
    )
    other = F.when(F.col("best") == F.col("rank"), F.col("second")).otherwise(F.col("best"))
    shorter = F.when(F.col("run_end"), F.col("shorter"))
    others = F.col("n_edited") - 1 + shorter.isNotNull().cast("int")
    found = scanned.select(
        F.col("rank.word").alias("word"),
        F.when(F.col("edited"), others).otherwise(F.col("n_ends")).alias("near"),
        F.when(F.col("edited"), F.least(other, shorter)).otherwise(F.col("best_end")).alias("best"),
    ).where("near > 0")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(links: DataFrame, steps: int) -> DataFrame:
    """The last word of each chain of ``word, root`` links that has up to ``steps`` links."""
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        # Each round doubles the distance covered.
        links = stored(links, "spelling-links")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return links


def spelling_variants(
    docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Every word with its leading form: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters in lower case, with ``least_length`` characters and ``least_count`` occurrences
    or more.  A word's ``form`` is its most frequent near word, if that occurs at least ``ratio`` (above 1) times as
    often, or else null; ties go to the word that sorts first.  ``root`` is where a chain of forms ends, the word
    itself if it has no form.  ``n_near`` counts the near words.

    A null or empty text has no words, a repeated row counts again, and without words there are no rows.  All other
    columns are ignored.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    words = stored(word_counts(docs, text_col, least_length).where(F.col("n") >= least_count), "spelling-words")
    better = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(better, F.col("best.word")).alias("form"),
            F.when(better, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    most = words.agg(F.max("n")).first()[0] or 1
    # Counts grow by the ratio at each link, so chains are short.
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")), int(math.log(most, ratio)) + 1)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
