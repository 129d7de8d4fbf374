"""Toxicity by weak supervision: voters, a generative label model and a linear classifier.

Voters look at a text for the words of a lexicon or for a pattern; annotators,
where a text has a label, are one more voter.  None of them is always right.  A
generative model of how often each voter speaks up on toxic and on clean texts,
and of which voters repeat one another, turns the votes into a posterior
probability.  A linear classifier over words learns from these posteriors, so
it also knows abusive words that no lexicon has.

Models are fitted on a bounded sample of training texts.  Every text is scored
whole, on its words alone: in lower case (A-Z), without punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regioncast.llm.wordhash import LOWER, mix, sliced, span_hashes, text_bytes, word_spans

#: Abusive words, one voter for each list.
LEXICONS = {
    "insults": "idiot idiots moron morons loser losers clown clowns fool imbecile cretin dimwit jerk dumbass",
    "contempt": "pathetic worthless disgusting stupid dumb ugly filthy useless vile repulsive",
    "dehumanising": "scum trash vermin garbage filth parasite parasites subhuman maggot maggots",
    "profanity": "fuck fucking fucker shit bitch bastard asshole cunt whore slut damn",
}
#: Phrases that turn against someone, in texts in lower case.
PATTERNS = {
    "address": r"\byou(?:'re| are) (?:an? |such an? |so |all )?(?:\w+ )?(?:idiot|moron|loser|fool|stupid|worthless)",
    "dismissal": r"\b(?:shut up|get lost|drop dead|go to hell|kill yourself|nobody likes you|i hate you)\b",
}
#: Training texts used to fit the models, and the longest of them in characters.
SAMPLE, SAMPLE_CHARS = 10_000, 100_000
#: A word is a feature if it is this many times more frequent in toxic texts, beyond chance.
LIFT, SIGMAS, FEATURES = 3.0, 3.3, 500

STEM = 4
#: Toxic texts of the sample that a feature stands in, at least.
LEAST_TEXTS = 3

_KEPT = np.zeros(256, dtype=bool)
_KEPT[[*b"0123456789abcdefghijklmnopqrstuvwxyz'", *range(128, 256)]] = True
PLAIN = np.where(_KEPT[LOWER], LOWER, np.uint8(32))


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words of a text column and of their stems, and the word offsets of its rows.

    A stem is a word's first bytes: abuse is inflected, and some forms are rare.
    """
    data, offsets = text_bytes(column)
    data = PLAIN[data]
    starts, ends, rows = word_spans(data, offsets)
    stems = span_hashes(data, starts, np.minimum(ends, starts + STEM))
    return span_hashes(data, starts, ends), mix(stems + np.uint64(1)), rows


@dataclass
class ToxicityModel:
    """Sorted hashes of words and stems, their weights and the intercept of the linear classifier."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; a word counts once."""
        words, stems, rows = word_features(column)
        total, found = np.full(len(column), self.intercept), [np.zeros(0, np.int64)]
        for hashes in (words, stems) if len(self.words) else ():
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hits = np.flatnonzero(self.words[at] == hashes)
            found.append((np.searchsorted(rows, hits, side="right") - 1) * len(self.words) + at[hits])
        text, feature = np.divmod(np.unique(np.concatenate(found)), max(len(self.words), 1))
        if len(text):
            total += np.bincount(text, self.weights[feature], minlength=len(column))
        return 1 / (1 + np.exp(-total))


def in_fold(id_col: Column, folds: int) -> Column:
    """Whether a row belongs to the fold that is held out of training."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == 0, F.lit(False))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lexicons = [set(words.split()) for words in LEXICONS.values()]
    patterns = [re.compile(p) for p in PATTERNS.values()]
    for batch in sliced(batches, 0):
        votes, words = [], []
        found, stems, rows = word_features(batch.column(0))
        for i, text in enumerate(batch.column(0).to_pylist()):
            text = (text or "").lower()
            own = set(re.findall(r"[\w']+", text))
            votes.append([not own.isdisjoint(x) for x in lexicons] + [bool(p.search(text)) for p in patterns])
            own = slice(rows[i], rows[i + 1])
            words.append(np.unique(np.concatenate([found[own], stems[own]])).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array(votes, pa.list_(pa.bool_())), pa.array(words, pa.list_(pa.int64()))],
            ["label", "votes", "words"],
        )


def posteriors(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of toxicity given votes of 1, 0 or missing (nan), by expectation maximisation.

    A voter's evidence counts less the more its errors go along with those of others.
    """
    known = ~np.isnan(votes)
    values = np.where(known, votes, 0)
    odds = np.where(known[:, -1], votes[:, -1], values[:, :-1].any(axis=1)).astype(float)
    for _ in range(rounds):
        rate = np.clip(odds.mean(), 1e-3, 1 - 1e-3)
        toxic = (odds @ values + 0.9) / (odds @ known + 1)
        clean = np.minimum(((1 - odds) @ values + 0.01) / ((1 - odds) @ known + 1), toxic)
        errors = np.where(known, values - np.outer(odds, toxic) - np.outer(1 - odds, clean), 0)
        spread = np.sqrt((errors**2).sum(axis=0)) + 1e-9
        alike = np.clip(errors.T @ errors / np.outer(spread, spread), 0, 1)
        weight = 1 / (1 + alike.sum(axis=1) - np.diag(alike))
        toxic, clean = np.clip(toxic, 1e-4, 1 - 1e-4), np.clip(clean, 1e-4, 1 - 1e-4)
        evidence = np.where(values > 0, np.log(toxic / clean), np.log((1 - toxic) / (1 - clean)))
        odds = 1 / (1 + np.exp(-np.log(rate / (1 - rate)) - (known * evidence) @ weight))
    return odds


def fit(docs: DataFrame, labels: DataFrame, folds: int = 5, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit the label model and the classifier on labelled texts outside the held-out fold.

    At most ``SAMPLE`` texts, chosen by a hash of their ids, reach the driver.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("double").alias("label"))
    sample = (
        docs.filter(~in_fold(F.col(id_col), folds))
        .filter(F.length(F.coalesce(text_col, F.lit(""))) <= SAMPLE_CHARS)
        .select(F.col(id_col).alias("_id"))
        .join(known, "_id")
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(SAMPLE)
    )
    texts = F.broadcast(sample).join(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_id")
    rows = texts.select("_text", "label").mapInArrow(_votes, "label double, votes array<boolean>, words array<long>").toArrow()
    if not len(rows):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    label = rows["label"].to_numpy()
    votes = np.array(rows["votes"].to_pylist(), dtype=float)
    toxic = posteriors(np.column_stack([votes, label]))
    words = rows["words"].combine_chunks()
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(words.offsets.to_numpy()))
    word = words.flatten().to_numpy().view(np.uint64)
    # A feature stands in several toxic texts; the many other words needn't be counted.
    vocabulary, n = np.unique(word[toxic[owner] > 0.5], return_counts=True)
    vocabulary = vocabulary[n >= LEAST_TEXTS]
    if not len(vocabulary):
        return ToxicityModel(vocabulary, np.zeros(0), -5.0)
    place = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
    found = vocabulary[place] == word
    word, owner = place[found], owner[found]
    in_toxic = np.bincount(word, toxic[owner], minlength=len(vocabulary))
    in_clean = np.bincount(word, 1 - toxic[owner], minlength=len(vocabulary))
    share = toxic.mean()
    expected = (in_toxic + in_clean) * share
    beyond = (in_toxic - expected) / np.sqrt(expected * (1 - share) + 1)
    lift = (in_toxic + 0.5) * (1 - share) / ((in_clean + 0.5) * max(share, 1e-9))
    chosen = np.flatnonzero((beyond >= SIGMAS) & (lift >= LIFT))
    chosen = np.sort(chosen[np.argsort(-beyond[chosen], kind="stable")][:FEATURES])
    x = np.zeros((len(rows), len(chosen) + 1))
    x[:, -1] = 1
    place = np.searchsorted(chosen, word)
    used = np.flatnonzero(np.append(chosen, -1)[place] == word)
    x[owner[used], place[used]] = 1
    weights = _logistic(x, toxic)
    return ToxicityModel(vocabulary[chosen], weights[:-1], float(weights[-1]))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Logistic regression on probabilities by Newton steps, with a small penalty on all weights."""
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(weights)), slope)
        weights += np.clip(step, -2, 2)
    return weights


def toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The probability that each text is toxic: ``doc_id, held_out, score``.

    ``labels`` (``doc_id, toxic``) may cover some of the texts.  Rows whose CRC-32
    of the id as text is divisible by ``folds`` are held out of training.  Null,
    empty and wordless texts have the low score of a text without abusive words;
    a null id is never held out.  Without any labelled text nothing is toxic.
    Other columns are ignored; an empty table gives no rows.
    """
    model = fit(docs, labels, folds, id_col, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2):
            columns = [batch.column(0), batch.column(1), pa.array(model.scores(batch.column(2)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), in_fold(F.col(id_col), folds).alias("held_out"), text_col)
    return rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, with all their columns."""
    model = fit(docs, labels, id_col=id_col, text_col=text_col)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, at):
            yield batch.filter(pa.array(model.scores(batch.column(at)) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
