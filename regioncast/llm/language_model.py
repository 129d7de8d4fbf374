"""Score texts with a word-pair model kept in Elias-Fano coded tries.

The corpus is dealt out by context word.  Each part counts its training pairs,
builds a trie of them (contexts, then the successors of each context, with
quantised smoothed probabilities) and scores the pairs of all texts against it.
Only sums leave a part, for the texts that it has tokens of, so neither the counts
nor the model have to fit into one machine.

The probability of a word w after a context v is

    (pairs(v, w) + STRENGTH * p(w)) / (count(v) + STRENGTH)

where p(w) is the probability of w in the base, the model of single words.  The
counts of the most frequent words are sent to all tasks.  A part gets those of its
other successors by a join on the word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.llm import elias_fano
from regioncast.llm.shared import stored
from regioncast.llm.toxicity import in_fold
from regioncast.llm.wordhash import hashed_words, mix, sliced

FOLDS = 10
STRENGTH = 200.0
#: What the base adds to every count.
ADDED = 0.1
#: Words whose counts are sent to all tasks.
FREQUENT = 1 << 17
#: Texts for each part; a part holds the pairs of about as many texts.
PART_TEXTS = 4_500
LEAST_PARTS = 32
#: The token that ends a text and is the context of the next one's first word.
END = np.uint64(0x0123456789ABCDEF)
BATCH_BYTES = 8 << 20
#: Steps of a quantised natural logarithm.
STEPS = 4096.0
#: What a part says of one text of a batch: known tokens and the logarithms of base and model, summed over its own tokens.
SUMS = np.dtype([("text", "<u2"), ("known", "<u4"), ("base", "<f8"), ("score", "<f4")])


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed tokens of each text, its end token first, and their row offsets."""
    words, rows = hashed_words(column)
    return np.insert(words, rows[:-1], END), rows + np.arange(len(rows))


def token_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``token, n`` over all training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token, n = np.unique(tokens(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])

    training = docs.filter(~in_fold(F.col(id_col), FOLDS)).select(text_col)
    return training.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


class Words:
    """The counts of the most frequent tokens, and what turns counts into probabilities."""

    def __init__(self, token: np.ndarray, n: np.ndarray, total: int, distinct: int, parts: int):
        order = np.argsort(token)
        self.token, self.n = token[order], n[order]
        self.mass = total + ADDED * (distinct + 1)
        # Contexts with more than a quarter of a part's tokens are dealt out by successor as well.
        self.hot = self.token[self.n * 4 * parts > total]
        self.short, first = np.unique(self.token.astype(np.uint32), return_index=True)
        self.short_n = self.n[first]

    def count(self, token: np.ndarray) -> np.ndarray:
        """The counts of hot contexts."""
        return self.n[np.searchsorted(self.token, token)]

    def rare(self, token: np.ndarray) -> np.ndarray:
        """Which tokens have their counts elsewhere."""
        return ~np.isin(token.astype(np.uint32), self.short)

    def shares(self, successor: np.ndarray, rare: np.ndarray, rare_n: np.ndarray) -> np.ndarray:
        """p(w) by the lower half of the hash, given the counts of the rare tokens among the successors."""
        short, first = np.unique(np.concatenate([self.short, rare.astype(np.uint32)]), return_index=True)
        n = np.zeros(len(successor))
        if len(short):
            at = np.minimum(np.searchsorted(short, successor), len(short) - 1)
            n = np.where(short[at] == successor, np.concatenate([self.short_n, rare_n])[first][at], 0)
        return (n + ADDED) / self.mass


def _placed(column: pa.Array, words: Words, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each token of the texts as a context, its successor and its part, and the row offsets."""
    context, rows = tokens(column)
    following = np.append(context[1:], END)
    following[rows[1:] - 1] = END
    spread = context + mix(following & np.uint64(0xFFFFFFFF))
    return context, following, mix(np.where(np.isin(context, words.hot), spread, context)) % np.uint64(parts), rows


def _rare_counts(docs: DataFrame, every: DataFrame, shared: Broadcast, parts: int, text_col: str) -> DataFrame:
    """The training counts of the successors in each part that are not among the most frequent: ``part, token, n``."""

    def successors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in sliced(batches, 0, BATCH_BYTES):
            _, following, part, _ = _placed(batch.column(0), words, parts)
            rare = words.rare(following)
            following, part = following[rare], part[rare]
            order = np.lexsort((following, part))
            following, part = following[order], part[order]
            new = np.ones(len(part), dtype=bool)
            new[1:] = (following[1:] != following[:-1]) | (part[1:] != part[:-1])
            columns = [pa.array(x[new].view(np.int64)) for x in (part, following)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "token"])

    needed = docs.select(text_col).mapInArrow(successors, "part long, token long")
    return needed.join(every.hint("merge"), "token").select("part", "token", "n")  # the words grow with the texts


def _dealt(docs: DataFrame, shared: Broadcast, parts: int, id_col: str, text_col: str) -> DataFrame:
    """The pairs of all texts by part and batch.

    A row holds the contexts of one part, how often each occurs in the batch, and
    for each occurrence the successor and the text.  A batch also has one row with a
    negative part that lists its texts.  Texts for training come first in a batch, so
    their number says which they are.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, words = TaskContext.get().partitionId() << 32, shared.value
        for batch in sliced(batches, 2, BATCH_BYTES):
            held = batch.column(1).to_numpy(zero_copy_only=False)
            turn = np.argsort(held, kind="stable")
            place = np.empty(len(held), dtype=np.uint16)
            place[turn] = np.arange(len(held))
            context, following, part, rows = _placed(batch.column(2), words, parts)
            text = np.repeat(place, np.diff(rows))
            order = np.lexsort((context, part))
            context, following, text = context[order], following[order].astype(np.uint32), text[order]
            cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
            out = [(-1 - number % parts, b"", np.diff(rows)[turn].tobytes(), b"", b"")]
            for p in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[p], cuts[p + 1])
                distinct, n = np.unique(context[own], return_counts=True)
                pairs = (distinct, n.astype(np.uint32), following[own], text[own])
                out.append((int(p), *(x.tobytes() for x in pairs)))
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], pa.int64()),
                    pa.array([number] * len(out), pa.int64()),
                    pa.array([int((~held).sum())] * len(out), pa.int64()),
                    pa.array([batch.column(0).take(pa.array(turn)).to_pylist()] + [None] * (len(out) - 1), pa.list_(batch.column(0).type)),
                    *(pa.array(x, pa.binary()) for x in columns[1:]),
                ],
                ["part", "batch", "training", "ids", "contexts", "counts", "successors", "texts"],
            )
            number += 1

    rows = docs.select(id_col, in_fold(F.col(id_col), FOLDS).alias("held_out"), text_col)
    return rows.mapInArrow(
        deal,
        f"part long, batch long, training long, ids array<{docs.schema[id_col].dataType.simpleString()}>, "
        "contexts binary, counts binary, successors binary, texts binary",
    )


class Trie:
    """Contexts and their successors, each level coded as an ascending sequence.

    A successor is searched relative to its context: the rank of the context is the
    upper half of its number.  Probabilities are quantised logarithms.
    """

    def __init__(self, context: np.ndarray, successor: np.ndarray, words: Words):
        """Count the pairs of training texts."""
        contexts, rank, count = np.unique(context, return_inverse=True, return_counts=True)
        hot = np.isin(contexts, words.hot)
        count[hot] = words.count(contexts[hot])
        pairs, n = np.unique(rank.astype(np.uint64) << np.uint64(32) | successor, return_counts=True)
        self.contexts = elias_fano.Sequence(elias_fano.encode(contexts))
        self.pairs = elias_fano.Sequence(elias_fano.encode(pairs))
        self.count = count
        self.seen = np.round(-np.log(n / (count[pairs >> np.uint64(32)] + STRENGTH)) * STEPS).astype(np.uint32)

    def log10(
        self, context: np.ndarray, successor: np.ndarray, share: np.ndarray, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """The count of each context in training, and the logarithm of each successor's probability.

        ``share`` is p(w) of each successor.
        """
        rank = self.contexts.find(context)
        count = np.zeros(len(context), dtype=np.int64)
        count[rank >= 0] = self.count[rank[rank >= 0]]
        hot = np.isin(context, words.hot)
        count[hot] = words.count(context[hot])
        chance = STRENGTH * share / (count + STRENGTH)
        known = np.flatnonzero(rank >= 0)
        at = self.pairs.find(rank[known].astype(np.uint64) << np.uint64(32) | successor[known])
        chance[known[at >= 0]] += np.exp(self.seen[at[at >= 0]] / -STEPS)
        return count, np.log10(chance)


def _column(rows: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in rows[name].to_pylist()]


def _part_sums(rows: pa.Table, rare: pa.Table, words: Words) -> pa.Table:
    """Known tokens and logarithms of base and model, summed over one part, for the texts of each batch."""
    if rows["part"][0].as_py() < 0:
        return rows.select(["batch", "training", "ids", "counts"])
    texts = _column(rows, "texts", np.uint16)
    counts = np.concatenate(_column(rows, "counts", np.uint32))
    context = np.repeat(np.concatenate(_column(rows, "contexts", np.uint64)), counts)
    successor = np.concatenate(_column(rows, "successors", np.uint32))
    training = np.concatenate([t < n for n, t in zip(rows["training"].to_pylist(), texts, strict=True)])
    share = words.shares(successor, rare["token"].to_numpy(), rare["n"].to_numpy())
    count, score = Trie(context[training], successor[training], words).log10(context, successor, share, words)
    base, sums, at = np.log10(count + ADDED), [], 0
    for t in texts:
        own = slice(at, at + len(t))
        used = np.flatnonzero(np.bincount(t))
        told = np.empty(len(used), SUMS)
        told["text"] = used
        for name, x in (("known", count > 0), ("base", base), ("score", score)):
            told[name] = np.bincount(t, x[own])[used]
        sums.append(told.tobytes())
        at += len(t)
    return rows.select(["batch", "training", "ids"]).append_column("counts", pa.array(sums, pa.binary()))


def _text_sums(rows: pa.Table) -> pa.Table:
    """Add up the parts of one batch and put the ids of its texts beside them."""
    own = rows["ids"].is_valid()
    texts, parts = rows.filter(own), rows.filter(pa.compute.invert(own))
    sizes = np.frombuffer(texts["counts"][0].as_py(), np.int64)
    total = {name: np.zeros(len(sizes)) for name in SUMS.names[1:]}
    for part in parts["counts"].to_pylist():
        told = np.frombuffer(part, SUMS)
        for name, x in total.items():
            x[told["text"]] += told[name]
    return pa.table(
        {
            "doc_id": texts["ids"].combine_chunks().flatten(),
            "held_out": np.arange(len(sizes)) >= texts["training"][0].as_py(),
            "n_tokens": sizes,
            "n_known": total["known"].astype(np.int64),
            "base": total["base"],
            "score": total["score"],
        }
    )


def language_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with models of single words and of word pairs.

    Texts whose id has a CRC-32 divisible by ``FOLDS`` are held out of training.
    Returns one row for each row of ``docs``: ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``; both scores are base-10 logarithms of the
    text's probability.  The base adds 0.1 to the count of every word.

    Words are in lower case (A-Z); each text ends with one token of its own, so null
    and empty texts have one token.  Repeated rows count each time; a null id is
    never held out.  Other columns are ignored; an empty table gives no rows.
    """
    every = stored(token_counts(docs, id_col, text_col), "token-counts")
    total, distinct = every.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = every.orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow()
    parts = max(LEAST_PARTS, docs.count() // PART_TEXTS)
    words = Words(top["token"].to_numpy().view(np.uint64), top["n"].to_numpy(), total, distinct, parts)
    shared = docs.sparkSession.sparkContext.broadcast(words)  # at most FREQUENT entries
    kind = docs.schema[id_col].dataType.simpleString()
    sums = (
        # As many tasks as parts, whatever the session's own number of shuffle partitions is.
        _dealt(docs, shared, parts, id_col, text_col)
        .repartition(parts, "part")
        .groupBy("part")
        .cogroup(_rare_counts(docs, every, shared, parts, text_col).repartition(parts, "part").groupBy("part"))
        .applyInArrow(
            lambda rows, rare: _part_sums(rows, rare, shared.value), f"batch long, training long, ids array<{kind}>, counts binary"
        )
    )
    scored = sums.groupBy("batch").applyInArrow(
        _text_sums, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, score double"
    )
    scale = math.log10(total + ADDED * (distinct + 1))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(scale)).alias("base_score"),
        "score",
    )
