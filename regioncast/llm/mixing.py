"""Mix documents of several sources so that each source comes near a target number of words.

Every document of a source is wanted the same expected number of copies, the
source's target over its size.  The whole part is certain; the fraction is
settled by pivotal dependent rounding: two documents exchange probability,
weighted by their sizes, until one of them is certain to be in or out, and the
other goes on to the next exchange.  Blocks of documents are settled in
parallel and leave one undecided document each; these form the blocks of the
next level, up to a single one per source.  The expected words of a source
never change on the way, so its total misses the target by half a document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regioncast.llm.shared import stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
BLOCK = 256
SOURCE = ["source_missing", "source_name"]


def word_count(text: Column) -> Column:
    """The number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_unit(id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> Column:
    """What is taken or left as one: rows with the same id, source and size; without an id, the same text as well."""
    source = F.col(source_col).cast("string")
    return F.xxhash64(
        id_col,
        source.isNull(),
        F.coalesce(source, F.lit("")),
        word_count(F.col(text_col)),
        F.when(F.col(id_col).isNull(), F.xxhash64(text_col)),  # a null leaves the hash as it is
    )


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    source = F.col(source_col).cast("string")
    return docs.select(
        F.col(id_col).alias("doc_id"),
        source.isNull().alias("source_missing"),
        F.coalesce(source, F.lit("")).alias("source_name"),
        word_count(F.col(text_col)).alias("size"),
        document_unit(id_col, text_col, source_col).alias("unit"),
    )


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Share all words among the sources by weight: ``source_missing, source_name, source_size, target``.

    Sources in order of their names, a missing name last, weigh 1, 2, 3, 1, 2, ...
    No target exceeds ``most_repeats`` times its source's size; what is over goes
    to the other sources by weight.  In order of that limit per unit of weight,
    the sources that reach it form a prefix, so two running sums find the level
    at which the rest share alike.
    """
    totals = sizes.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
    weighted = totals.withColumn(
        "weight", ((F.row_number().over(Window.orderBy(*SOURCE)) - 1) % 3 + 1).cast("double")
    ).withColumn("most", most_repeats * F.col("source_size").cast("double"))
    ordered = Window.orderBy(F.col("most") / F.col("weight"), *SOURCE)
    so_far, everything = ordered.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    level = F.col("most") / F.col("weight")
    summed = weighted.select(
        "*",
        F.sum("source_size").over(everything).cast("double").alias("words"),
        (F.sum("most").over(so_far) + level * (F.sum("weight").over(everything) - F.sum("weight").over(so_far))).alias("reached"),
    ).withColumn("full", F.col("reached") < F.col("words"))
    shared = F.col("words") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    weights = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", F.col("weight") * shared / weights))
    return summed.select(*SOURCE, "source_size", target.alias("target"))


def _chance(*of: Column | str, seed: int) -> Column:
    """A number from 0 up to 1 that depends on its inputs and the seed alone."""
    return F.pmod(F.xxhash64(*of, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)


def _exchange(state: Column, other: Column, seed: int) -> Column:
    """One exchange between the undecided document and the next one of the block."""
    one = state["open"]
    scale = other["mass"] / one["mass"]
    up = F.least(1 - one["p"], other["p"] * scale)
    down = F.least(one["p"], (1 - other["p"]) * scale)
    raised = _chance(one["unit"], other["unit"], seed=seed) * (up + down) < down
    # Which of the two reaches 0 or 1, so that it does so exactly.
    one_ends = F.when(raised, 1 - one["p"] <= other["p"] * scale).otherwise(one["p"] <= (1 - other["p"]) * scale)
    one_p = F.when(raised, one["p"] + up).otherwise(one["p"] - down)
    other_p = F.when(raised, other["p"] - up / scale).otherwise(other["p"] + down / scale)

    def unit(of: Column, p: Column) -> Column:
        return F.struct(of["unit"].alias("unit"), of["mass"].alias("mass"), p.alias("p"))

    ended = F.when(one_ends, F.struct(one["unit"].alias("unit"), raised.alias("taken"))).otherwise(
        F.struct(other["unit"].alias("unit"), (~raised).alias("taken"))
    )
    inside = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.when(one_ends, other_p).otherwise(one_p)))
    left = F.when(one_ends, unit(other, inside)).otherwise(unit(one, inside))
    return F.struct(left.alias("open"), F.concat(state["ended"], F.array(ended)).alias("ended"))


def _settle(units: DataFrame, seed: int) -> DataFrame:
    """Fold each block of ``units``: the documents that became certain, and the one left open.

    Large documents come first, so that the many small ones after them can still settle them.
    """
    block = F.sort_array(F.collect_list(F.struct((-F.col("mass")).alias("order"), F.xxhash64("unit", F.lit(seed)).alias("tie"), "unit", "mass", "p")))
    first = F.struct(*[F.col("block")[0][c].alias(c) for c in ("unit", "mass", "p")])
    none = F.array().cast("array<struct<unit:bigint,taken:boolean>>")
    return (
        units.repartition(*SOURCE, "part")  # else a join by source before leaves all of a large source in one task
        .groupBy(*SOURCE, "part")
        .agg(block.alias("block"))
        .select(
            *SOURCE,
            F.aggregate(
                F.slice("block", 2, F.greatest(F.size("block") - 1, F.lit(0))),
                F.struct(first.alias("open"), none.alias("ended")),
                lambda state, other: _exchange(state, other, seed),
            ).alias("fold"),
        )
        .select(*SOURCE, "fold.open", "fold.ended")
    )


def rounded(units: DataFrame, seed: int = 7, block: int = BLOCK) -> DataFrame:
    """Round the probability ``p`` of every unit (``unit`` long, ``mass`` > 0, by source) to taken or not.

    The probabilities are kept in expectation, and the taken mass of a source
    differs from its expected mass by at most half the mass of one unit.
    """
    decided, level = None, 0
    counts = units.groupBy(*SOURCE).agg(F.count("*").alias("n"))
    most = counts.agg(F.max("n")).first()[0] or 0
    units = units.join(counts, SOURCE)
    while True:
        parts = F.ceil(F.col("n") / F.lit(block)).cast("long")
        folded = stored(
            _settle(units.withColumn("part", F.pmod(F.xxhash64("unit", F.lit(seed + level)), parts)), seed + level),
            "mixing-level",
        )
        ended = folded.select(F.explode("ended").alias("e")).select("e.unit", "e.taken")
        decided = ended if decided is None else decided.unionByName(ended)
        if most <= block:
            # The nearer side for the last document of a source: its total is off by half that document at most.
            last = folded.select("open.unit", (F.col("open.p") >= 0.5).alias("taken"))
            return decided.unionByName(last)
        most = -(-most // block)
        units = folded.select(*SOURCE, "open.*").join(
            folded.groupBy(*SOURCE).agg(F.count("*").alias("n")), SOURCE
        )
        level += 1


def _unit_copies(
    docs: DataFrame, id_col: str, text_col: str, source_col: str, most_repeats: int, seed: int
) -> DataFrame:
    """The columns of ``mixed_copies`` and the unit of each row."""
    sizes = stored(document_sizes(docs, id_col, text_col, source_col), "mixing-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(sizes, most_repeats).withColumn("rate", rate), "mixing-targets")
    units = (
        sizes.filter(F.col("size") > 0)
        .groupBy(*SOURCE, "unit")
        .agg(F.sum("size").cast("double").alias("mass"))
        .join(targets, SOURCE)
        .select(*SOURCE, "unit", "mass", (F.col("rate") - F.floor("rate")).alias("p"))
    )
    taken = rounded(units, seed).filter("taken").select("unit", F.lit(1).alias("extra"))
    copies = F.floor("rate").cast("long") + F.coalesce("extra", F.lit(0))
    return (
        sizes.join(targets, SOURCE)
        .join(taken, "unit", "left")
        .select("doc_id", *SOURCE, "size", "source_size", "target", copies.alias("copies"), "unit")
    )


def mixed_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most_repeats: int = MOST_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row for each row of ``docs``: ``doc_id, source_missing,
    source_name, size, source_size, target, copies``.  The same input and seed
    give the same mix.  A null source is a source of its own; null and empty
    texts have no words and never count toward a target.  Rows that repeat an id
    within a source, with equally many words, get the same number of copies; so
    do rows without an id that have the same text.  Other columns are ignored; an
    empty table gives no rows.
    """
    return _unit_copies(docs, id_col, text_col, source_col, most_repeats, seed).drop("unit")


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most_repeats: int = MOST_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """The rows of the mix, each as often as ``mixed_copies`` takes it, with all their own columns.

    Repeated rows, missing ids, sources and texts count as there; a row without
    words is never taken.  An empty table gives no rows.
    """
    copies = _unit_copies(docs, id_col, text_col, source_col, most_repeats, seed).filter("copies > 0")
    # Once for each unit, however many rows it has.
    copies = copies.groupBy("unit").agg(F.max("copies").cast("int").alias("copies"))
    # A row travels as one value, so its columns can have any names.
    rows = docs.select(document_unit(id_col, text_col, source_col).alias("unit"), F.struct("*").alias("row"))
    return rows.join(copies, "unit").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
