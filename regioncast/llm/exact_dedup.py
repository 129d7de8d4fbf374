"""Exact duplicates by immutable snapshots with static membership filters.

Texts are equal when they are identical after lower-casing A-Z.  A batch of
texts that is already known forms a snapshot: one row per distinct digest, in
buckets, with a binary fuse filter for each bucket.  The digests of an incoming
batch are grouped among themselves first, then screened by the filters.  Only
positives are joined with the exact rows of their bucket, and one text of each
side is compared byte for byte before the two groups count as one.  A digest that
the filters rule out is new: its group never meets the snapshot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regioncast.llm import fuse_filter
from regioncast.llm.shared import stored
from regioncast.llm.wordhash import LOWER, sliced, text_bytes

UPPER_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEYS_PER_BUCKET = 100_000
LEAST_BUCKETS = 256


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null is an empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER_LETTERS, UPPER_LETTERS.lower())


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The SHA-256 digest of every normalised text: ``doc_id, digest``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1):
            data, offsets = text_bytes(batch.column(1))
            lowered = memoryview(LOWER[data])
            digests = [hashlib.sha256(lowered[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], ["doc_id", "digest"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(digest, f"doc_id {kind}, digest binary")


def _keys(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), dtype="<u8")[::4]


def snapshot_filters(groups: DataFrame) -> DataFrame:
    """One filter for each bucket of a snapshot's distinct digests: ``bucket, members``."""

    def build(rows: pa.Table) -> pa.Table:
        members = fuse_filter.build(_keys(rows["digest"]))
        return pa.table({"bucket": rows["bucket"][:1], "members": pa.array([members], pa.binary())})

    return groups.select("bucket", "digest").groupBy("bucket").applyInArrow(build, "bucket long, members binary")


def screened(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """The distinct incoming digests that a snapshot's filters don't rule out: ``digest``."""

    def screen(rows: pa.Table, found: pa.Table) -> pa.Table:
        if not len(rows) or not len(found):
            return rows.select(["digest"])[:0]
        return rows.select(["digest"]).filter(
            pa.array(fuse_filter.contains(found["members"][0].as_py(), _keys(rows["digest"])))
        )

    incoming = groups.select("bucket", "digest").groupBy("bucket")
    return incoming.cogroup(filters.groupBy("bucket")).applyInArrow(screen, "digest binary")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts and keep the row with the largest id of each group.

    Half of the table, chosen by a hash of the id, is the known snapshot and the
    other half the incoming batch.  Returns one row for each row of ``docs``:
    ``doc_id, keep_id, group_size, kept, digest``.

    Null and empty texts are equal.  Rows that repeat an id with an equal text
    all count in ``group_size`` and share one verdict.  A null id is smaller than
    any other.  Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    digests = stored(
        text_digests(docs, id_col, text_col).withColumn("incoming", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1),
        "text-digests",
    )
    buckets = max(LEAST_BUCKETS, digests.count() // KEYS_PER_BUCKET)
    groups = stored(
        digests.groupBy("digest", "incoming")
        .agg(F.max("doc_id").alias("largest"), F.count("*").alias("members"))
        .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets))),
        "text-groups",
    )
    known, incoming = groups.filter(~F.col("incoming")), groups.filter("incoming")
    positives = screened(incoming, snapshot_filters(known))
    side = lambda rows, name: rows.select("digest", F.struct("largest", "members").alias(name))
    candidates = stored(positives.join(side(known, "known"), "digest").join(side(incoming, "new"), "digest"), "text-candidates")
    # One text of each side: as many rows as texts that occur on both, not as their copies.  Ids can repeat with other
    # texts or be missing, so a text is found by its digest as well.
    sides = candidates.select("digest", F.explode(F.array("known.largest", "new.largest")).alias("largest"))
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body"))
    texts = texts.withColumn("own_digest", F.unhex(F.sha2("body", 256)))
    same = F.col("largest").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("own_digest"))
    differing = (
        sides.join(texts.hint("merge"), same)  # the ids grow with the table: never broadcast them
        .groupBy("digest")
        .agg((F.min("body") != F.max("body")).alias("differs"))
        .filter("differs")
    )
    joined = candidates.join(differing, "digest", "left_anti").select(
        "digest",
        F.greatest("known.largest", "new.largest").alias("keep_id"),
        (F.col("known.members") + F.col("new.members")).alias("group_size"),
    )
    whole = groups.join(joined, "digest", "left").select(
        "digest",
        "incoming",
        F.coalesce("keep_id", "largest").alias("keep_id"),
        F.coalesce("group_size", "members").alias("group_size"),
    )
    return digests.join(whole, ["digest", "incoming"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
