"""Hard negatives for contrastive training: rows of other labels that score just below an anchor's positives.

Anchors and rows are compared in blocks.  A block of anchors stays in memory while
the rows of its group pass by in order of their ids, and only the best so far are
kept.  The windows that an anchor's positives open overlap, so scores are split at
the windows' upper limits into disjoint slots.  The best few of each slot answer
every window: from its limit down, the first rows of its slot and those below.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regioncast.llm.shared import stored

# Anchors that a task holds, and scores that it works out at once.
ANCHORS = 16_384
SCORES = 1 << 22
# Rows that pass by one block of anchors in a task.
ROWS = 4_000_000


class Best:
    """The first ``k`` of each anchor's slot: highest scores first, ties by arrival."""

    def __init__(self, anchors: int, slots: int, k: int):
        self.slots, self.k = slots, k
        #: The score that a later row must exceed.
        self.floor = np.full((anchors, slots), -np.inf)
        self.place, self.score, self.other = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, place: np.ndarray, score: np.ndarray, other: np.ndarray) -> None:
        place, score, other = (
            np.concatenate(pair) for pair in ((self.place, place), (self.score, score), (self.other, other))
        )
        order = np.lexsort((-score, place))  # stable, so that earlier rows stay first among equal scores
        place, score, other = place[order], score[order], other[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        self.floor.reshape(-1)[place[rank == self.k - 1]] = score[rank == self.k - 1]
        keep = rank < self.k
        self.place, self.score, self.other = place[keep], score[keep], other[keep]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """The batches cut where the cell or the kind of row changes."""
    for batch in batches:
        cell, passing = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("cell", "passing"))
        cuts = np.flatnonzero((np.diff(cell) != 0) | (np.diff(passing.astype(np.int8)) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if b > a:
                yield (int(cell[a]), bool(passing[a])), batch.slice(a, b - a)


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter ones end with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), max(sizes.max(initial=0), 1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _column(batches: list[pa.RecordBatch], name: str) -> pa.Array:
    return pa.concat_arrays([batch.column(name) for batch in batches])


def best_rows(cells: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each anchor and slot, the first ``k`` rows of a cell: ``anchor_id, other_id, score``.

    A cell is a block of anchors (``passing`` false) with a group of rows.  The column ``limits`` of an anchor holds
    the slots' upper limits, highest first, and the least score wanted.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: list[pa.RecordBatch] = []
        held = None
        for (cell, passing), parts in groupby(_runs(batches), key=lambda run: run[0]):
            if not passing:
                anchors, held = [part for _, part in parts], cell
                continue
            if held != cell:
                continue  # no anchor has come to this cell
            ids = _column(anchors, "vec_id").to_numpy()
            vectors, limits = _matrix(_column(anchors, "vector")), _column(anchors, "limits")
            labels = _column(anchors, "label").to_numpy(zero_copy_only=False)
            limits = limits.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
            best, chunk = Best(len(ids), limits.shape[1] - 1, k), 4 * k
            for _, part in parts:
                others, rows = part.column("vec_id").to_numpy(), _matrix(part.column("vector"))
                kinds, at = part.column("label").to_numpy(zero_copy_only=False), 0
                while at < len(others):
                    to = slice(at, at + chunk)
                    shared = min(vectors.shape[1], rows.shape[1])
                    score = vectors[:, :shared] @ rows[to, :shared].T
                    fits = (labels[:, None] == kinds[None, to]) == same_label
                    fits &= ids[:, None] != others[None, to]
                    found = []
                    for slot in range(best.slots):
                        above = np.maximum(best.floor[:, slot], limits[:, slot + 1] - (slot == best.slots - 1))
                        anchor, row = np.nonzero(fits & (score > above[:, None]) & (score <= limits[:, slot, None]))
                        found.append((anchor * best.slots + slot, score[anchor, row], others[to][row]))
                    best.add(*map(np.concatenate, zip(*found)))
                    at += chunk
                    # The more rows have passed, the fewer of the next are among the best.
                    chunk = min(2 * chunk, max(4 * k, SCORES // len(ids)))
            columns = [pa.array(ids[best.place // best.slots]), pa.array(best.other), pa.array(best.score.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "other_id", "score"])

    return cells.mapInArrow(search, "anchor_id bigint, other_id bigint, score bigint")


def _cells(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int) -> DataFrame:
    """Every block of anchors beside every group of rows, each such cell in one task and in order."""
    blocks = -(-n_anchors // ANCHORS)
    groups = max(-(-n_rows // ROWS), -(-rows.sparkSession.sparkContext.defaultParallelism // blocks))
    block, group = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    columns = ["cell", "passing", "vec_id", "label", "vector", "limits"]
    held = anchors.withColumn("other", every(groups)).withColumn("cell", block * groups + F.col("other"))
    passing = rows.withColumn("other", every(blocks)).withColumn("cell", F.col("other") * groups + group)
    held = held.withColumn("passing", F.lit(False))
    passing = passing.withColumns({"passing": F.lit(True), "limits": F.lit(None).cast("array<bigint>")})
    cells = held.select(columns).unionByName(passing.select(columns))
    return cells.repartition(blocks * groups, "cell").sortWithinPartitions("cell", "passing", "vec_id")


def _firsts(found: DataFrame, k: int | None = None) -> DataFrame:
    """Each anchor's rows as one array, highest score first, ties by id; it holds at most a few rows of each cell."""
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "other_id")))
    return found.groupBy("anchor_id").agg((F.slice(ranked, 1, k) if k else ranked).alias("firsts"))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    lowest: int = 30,
    highest: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The hard negatives of each anchor's positives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of the results.  An
    anchor's positives are the first ``positives`` other rows of its label.  The negatives of a positive are the
    first ``negatives`` rows of other labels that score from ``lowest`` to ``highest`` percent of it.  Higher scores
    come first, ties by the smaller id.  ``is_anchor`` is a condition on the columns of ``vectors``.

    Ids are integers.  Rows without an id, a label or a vector take no part, nor do those with a component that is
    null, not finite or so large that scores would need over 53 bits.  A shorter vector ends with zeros.  Of rows that
    share an id, the one with the smallest label and vector counts.  Without anchors there are no rows.
    """
    value = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    bound = F.sqrt(F.lit(2.0**53) / F.greatest(F.size(vector_col), F.lit(1)))
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < bound - 1, F.lit(False)))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    row = F.struct(F.col(label_col).alias("label"), value.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = usable.groupBy(F.col(id_col).cast("long").alias("vec_id")).agg(F.min(row).alias("row"))
    rows = stored(rows.select("vec_id", "row.*"), "vectors")
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    columns = (
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    )
    if not counts.anchors:
        return vectors.sparkSession.createDataFrame([], columns)

    anchors = rows.where("anchor")
    anything = F.array(F.lit(2**62), F.lit(-(2**62)))
    cells = _cells(rows, anchors.withColumn("limits", anything), counts.rows, counts.anchors)
    chosen = stored(_firsts(best_rows(cells, positives, same_label=True), positives), "positives")

    # Whole numbers that lie within the percentages; a negative score has none.
    upper = F.transform("firsts", lambda p: F.floor(-p["less"] * F.lit(highest) / 100))
    least = F.array_min(F.transform("firsts", lambda p: F.ceil(-p["less"] * F.lit(lowest) / 100)))
    missing = F.array_repeat(F.lit(-(2**62)), F.lit(positives) - F.size("firsts"))
    limits = F.concat(upper, missing, F.array(least)).cast("array<bigint>")
    cells = _cells(
        rows,
        anchors.join(chosen.select(F.col("anchor_id").alias("vec_id"), limits.alias("limits")), "vec_id"),
        counts.rows,
        counts.anchors,
    )
    slots = _firsts(best_rows(cells, negatives, same_label=False))

    pairs = chosen.select("anchor_id", F.explode("firsts").alias("positive")).join(slots, "anchor_id")
    score = -F.col("positive.less")
    below = F.slice(F.filter("firsts", lambda x: -x["less"] * 100 <= score * highest), 1, negatives)
    within = F.filter(below, lambda x: -x["less"] * 100 >= score * lowest)
    return pairs.select("anchor_id", "positive", F.posexplode(within).alias("at", "negative")).select(
        "anchor_id",
        F.col("positive.other_id").alias("positive_id"),
        (F.col("at") + 1).alias("rank"),
        F.col("negative.other_id").alias("negative_id"),
        score.alias("positive_score"),
        (-F.col("negative.less")).alias("negative_score"),
    )
