"""Remove passages of 100 bytes or more that stand earlier in the corpus.

Each batch of texts gets a sparse suffix array: its anchors (see ``anchors``),
ordered by a fingerprint of what follows them.  The arrays of one share of all
fingerprints go through a logarithmic family of levels, in which levels of equal
size are merged, and every anchor is looked up in the result.  An anchor whose
whole surroundings stand earlier gives a removed run at once.  At the edges of
passages, where surroundings differ but anchors agree, the single strings of 100
bytes are looked up in the same way.

Whatever is sent to one task is bounded by the share of fingerprints, not by how
often one passage occurs: a batch sends each distinct entry once.  An entry carries
the number of its text, so a share gets nothing about texts that it has no entry of,
and what is sent grows with the texts alone, not with the number of shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regioncast.llm.anchors import GRAM, LENGTH, Rolling, anchor_of
from regioncast.llm.shared import stored
from regioncast.llm.wordhash import mix, sliced, text_bytes

#: Just under a power of two, the size of the tables of powers that a worker keeps for the rolling hashes.
BATCH_BYTES = (4 << 20) - 2
PART_TEXTS = 8_000
LEAST_PARTS = 32
#: Stands for a null id.
BEFORE_ALL = -(1 << 63)
#: What a look-up says of an entry: it stands earlier, or the same anchor stands in other surroundings.
SEEN, EDGE = 1, 2


def earliest(key: np.ndarray, text: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The position of the earliest entry of each key, by key, and the key's rank of every entry."""
    order = np.argsort(key)
    ranked = key[order]
    fresh = np.ones(len(key), dtype=bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    run = np.cumsum(fresh) - 1
    rank = np.empty(len(key), dtype=np.int64)
    rank[order] = run
    chosen = order[fresh]
    # Few keys occur more than once, and only those need their entries in order.
    several = order[np.bincount(run, minlength=1)[run] > 1] if len(key) else order
    several = several[np.lexsort((place[several], text[several], rank[several]))]
    fresh = np.ones(len(several), dtype=bool)
    fresh[1:] = rank[several[1:]] != rank[several[:-1]]
    chosen[rank[several[fresh]]] = several[fresh]
    return chosen, rank


class Levels:
    """Sorted tables of ``key, group, text, place`` with the earliest place of each key."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, entries: np.ndarray) -> None:
        """Take in a new table and merge levels while the last is no larger than it."""
        entries = self._merged([entries])
        while self.levels and len(self.levels[-1]) <= len(entries):
            entries = self._merged([self.levels.pop(), entries])
        self.levels.append(entries)

    def whole(self) -> np.ndarray:
        self.levels = [self._merged(self.levels)]
        return self.levels[0]

    @staticmethod
    def _merged(tables: list[np.ndarray]) -> np.ndarray:
        every = np.concatenate(tables)
        return every[earliest(every["key"].copy(), every["text"], every["place"])[0]]


ENTRY = np.dtype([("key", "<u8"), ("group", "<u8"), ("text", "<i8"), ("place", "<i8")])
#: An entry on its way to its share, of an anchor and of a string, which is its own group.
ANCHOR = np.dtype([("text", "<i8"), ("row", "<u2"), ("place", "<u4"), ("key", "<u8"), ("group", "<u8")])
STRING = np.dtype([("text", "<i8"), ("row", "<u2"), ("place", "<u4"), ("group", "<u8")])
FOUND = np.dtype([("row", "<u2"), ("place", "<u4"), ("what", "u1")])


def _entries(rows: pa.Table, i: int, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    sent = np.frombuffer(rows["entries"][i].as_py(), kind)
    out = np.empty(len(sent), ENTRY)
    out["key"], out["group"] = sent[kind.names[3]], sent["group"]
    out["text"], out["place"] = sent["text"], sent["place"]
    return sent, out


def _looked_up(rows: pa.Table, kind: np.dtype) -> pa.Table:
    """Look all entries of one share up among themselves."""
    if rows["part"][0].as_py() < 0:
        return rows.select(["batch", "keys", "entries"]).rename_columns(["batch", "keys", "found"])
    levels = Levels()
    for i in range(len(rows)):
        levels.add(_entries(rows, i, kind)[1])
    index = levels.whole()
    group, which, count = np.unique(index["group"], return_inverse=True, return_counts=True)
    several = count[which] > 1
    found = []
    for i in range(len(rows)):
        sent, own = _entries(rows, i, kind)
        at = np.searchsorted(index["key"], own["key"])
        first = (index["text"][at] == own["text"]) & (index["place"][at] == own["place"])
        what = np.where(first, np.where(several[at], EDGE, 0), SEEN).astype(np.uint8)
        found.append(_told(*(x[what > 0] for x in (sent["row"], sent["place"], what))))
    return pa.table({"batch": rows["batch"], "keys": rows["keys"], "found": pa.array(found, pa.binary())})


def _by_text(rows: pa.Table) -> pa.Table:
    """Bring together what all shares say of the texts of one batch: ``key, found``."""
    told = np.concatenate([np.frombuffer(x, FOUND) for x in rows["found"].to_pylist()])
    told = told[np.lexsort((told["place"], told["row"]))]
    keys = np.frombuffer(rows["keys"].drop_null()[0].as_py(), np.int64)
    row, start = np.unique(told["row"], return_index=True)
    found = [x.tobytes() for x in np.split(told, start[1:])] if len(row) else []
    return pa.table({"key": keys[row], "found": pa.array(found, pa.binary())})


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[Rolling, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rolling hashes, and for each anchor its text's row, its place and its first and last string of 100 bytes."""
    rolling = Rolling(data)
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return rolling, none, none, none, none
    anchor = anchor_of(rolling.all(GRAM)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= offsets[row + 1])
    fresh = np.ones(len(start), dtype=bool)
    fresh[1:] = (anchor[start[1:]] != anchor[start[:-1]]) | (row[start[1:]] != row[start[:-1]])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    return rolling, row[start[first]], anchor[start[first]], start[first], start[last]


def _told(row: np.ndarray, place: np.ndarray, what: np.ndarray | int) -> bytes:
    told = np.empty(len(row), FOUND)
    told["row"], told["place"], told["what"] = row, place, what
    return told.tobytes()


def _dealt(find: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]], parts: int, kind: np.dtype) -> Callable:
    """Deal the entries ``row, place, key, group`` of each batch out by group.

    Only the earliest entry of a key is sent.  The others have been seen within the
    batch, which a row with a negative part says; it also has the keys of the batch's texts.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in sliced(batches, 2, BATCH_BYTES):
            row, place, key, group = find(batch)
            numbers = batch.column(1).to_numpy()
            first, rank = earliest(key, numbers[row], place)
            first = first[rank]
            sent = (numbers[row] == numbers[row[first]]) & (place == place[first])
            seen = _told(row[~sent], place[~sent], SEEN)
            row, place, key, group = (x[sent] for x in (row, place, key, group))
            entries = np.empty(len(row), kind)
            entries[kind.names[3]], entries["group"] = key, group
            entries["text"], entries["row"], entries["place"] = numbers[row], row, place
            part = (mix(group) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            entries, cuts = entries[order], np.searchsorted(part[order], np.arange(parts + 1))
            used = np.flatnonzero(np.diff(cuts))
            parcels = [entries[cuts[p] : cuts[p + 1]].tobytes() for p in used]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([-1 - number % parts, *used], pa.int64()),
                    pa.array([number] * (len(used) + 1), pa.int64()),
                    pa.array([batch.column(0).to_numpy().tobytes()] + [None] * len(used), pa.binary()),
                    pa.array([seen, *parcels], pa.binary()),
                ],
                ["part", "batch", "keys", "entries"],
            )
            number += 1

    return deal


def _surroundings(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Every anchor, keyed by all bytes of the strings that it stands for."""
    data, offsets = text_bytes(batch.column(2))
    rolling, row, anchor, first, last = _anchors(data, offsets)
    group = rolling.of(anchor, anchor + GRAM)
    key = mix(rolling.of(first, last + LENGTH) ^ mix(group + (anchor - first).astype(np.uint64)))
    return row, first - offsets[row], key, group


def _edge_strings(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The strings of 100 bytes around the anchors at the edges of passages."""
    data, offsets = text_bytes(batch.column(2))
    rolling, row, _, first, last = _anchors(data, offsets)
    edges = [np.frombuffer(x, FOUND) for x in batch.column(3).to_pylist()]
    wanted = np.concatenate([e["place"][e["what"] == EDGE].astype(np.int64) + o for e, o in zip(edges, offsets, strict=False)])
    own = np.isin(first, wanted)
    row, first, length = row[own], first[own], (last - first + 1)[own]
    before = np.cumsum(length) - length
    start = np.repeat(first - before, length) + np.arange(length.sum())
    row = np.repeat(row, length)
    key = rolling.of(start, start + LENGTH)
    return row, start - offsets[row], key, key


def _lookup(rows: DataFrame, find: Callable, parts: int, kind: np.dtype) -> DataFrame:
    sent = rows.mapInArrow(_dealt(find, parts, kind), "part long, batch long, keys binary, entries binary")
    # As many tasks as parts, whatever the session's own number of shuffle partitions is.
    told = sent.repartition(parts, "part").groupBy("part").applyInArrow(lambda rows: _looked_up(rows, kind), "batch long, keys binary, found binary")
    return told.groupBy("batch").applyInArrow(_by_text, "key long, found binary").dropDuplicates(["key"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut out what stands earlier: spans and the bytes that are left."""
    for batch in sliced(batches, 1, BATCH_BYTES):
        data, offsets = text_bytes(batch.column(1))
        known = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
        spans, kept = [], []
        some = pa.array(known)
        some_data, some_offsets = text_bytes(batch.column(1).filter(some))
        _, row, _, first, last = _anchors(some_data, some_offsets)
        cuts, which = np.searchsorted(row, np.arange(len(some_offsets))), 0
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            text = data[a:b]
            if not known[i]:
                spans.append([])
                kept.append(text.tobytes())
                continue
            own, shift = slice(cuts[which], cuts[which + 1]), some_offsets[which]
            which += 1
            begin, end = first[own] - shift, last[own] - shift + LENGTH
            told = np.frombuffer(batch.column(2)[i].as_py(), FOUND)
            whole = np.isin(begin, told["place"][told["what"] == SEEN])
            change = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(change, begin[whole], 1)
            np.add.at(change, end[whole], -1)
            if batch.column(3)[i].is_valid:
                strings = np.frombuffer(batch.column(3)[i].as_py(), FOUND)
                strings = strings["place"][strings["what"] == SEEN].astype(np.int64)
                np.add.at(change, strings, 1)
                np.add.at(change, strings + LENGTH, -1)
            covered = np.cumsum(change)[:-1] > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
            spans.append([{"start": int(x), "stop": int(y)} for x, y in turns.reshape(-1, 2)])
            kept.append(text[~covered].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(offsets)), pa.array(spans, SPAN_TYPE), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"],
        )


SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier.

    Earlier is a smaller id, or the same text at a smaller place.  Strings are
    judged on the texts as they came, and never cross texts.  Returns one row for
    each row of ``docs``: ``doc_id, n_bytes, spans`` (maximal removed runs, in
    bytes) and ``kept``, the bytes that remain.

    Ids are whole numbers; a null id comes before all others.  A null text is
    empty.  Rows that repeat an id and a text are one text.  Other columns are
    ignored; an empty table gives no rows.
    """
    number: Column = F.coalesce(F.col(id_col).cast("long"), F.lit(BEFORE_ALL))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.xxhash64(id_col, text_col).alias("key"), number.alias("number"), text.alias("text"))
    parts = max(LEAST_PARTS, docs.count() // PART_TEXTS)
    anchors = stored(_lookup(rows.select("key", "number", "text"), _surroundings, parts, ANCHOR), "passage-anchors")
    # Both joins take the same columns of the texts, so these are shuffled once for both.
    texts = rows.hint("merge")
    marked = texts.join(anchors.withColumnRenamed("found", "anchors"), "key")
    strings = _lookup(marked.select("key", "number", "text", "anchors"), _edge_strings, parts, STRING).withColumnRenamed("found", "strings")
    whole = texts.join(anchors.withColumnRenamed("found", "anchors"), "key", "left").join(strings, "key", "left")
    kind = docs.schema[id_col].dataType.simpleString()
    doc_id = F.when(F.col("number") != BEFORE_ALL, F.col("number")).cast(kind).alias("doc_id")
    return whole.select(doc_id, "text", "anchors", "strings").mapInArrow(
        _removed, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary"
    )
