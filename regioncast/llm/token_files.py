"""Files of token ids: a whole corpus tokenised, in the order of its ids, entropy-coded and readable in parallel.

A folder of token files holds three Parquet tables:

``blocks``
    Runs of whole documents with about half a million ids, coded by
    :class:`~regioncast.llm.range_coder.RangeCoder`.  A block has a checksum and
    checkpoints and is read without any other.
``frequencies``
    How often each id occurs; all blocks are coded by this one table.
``shards``
    Where the ids of each shard (a run of blocks written by one task) begin in the
    corpus.  It is written last, so an unfinished folder can't be read.

Spark writes all of them, so a lost executor's blocks are written again.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.range_coder import Coded, RangeCoder
from regioncast.llm.shared import stored
from regioncast.llm.wordhash import sliced

BLOCK_IDS = 1 << 19
SHARD_IDS = 1 << 22
# Larger corpora have larger shards, so that their list stays short.
MOST_SHARDS = 20_000
# Parts of words whose ids a worker remembers.
REMEMBERED = 700_000
# Words of ASCII and Latin letters are the same tokens in lower case, and so are the punctuation marks after the last
# letter or digit without the rest.  Words with other characters are left whole, as normalisation may join these.
PLAIN = "^[!-~À-ÿ]+$"
SPECIAL = "<|"
LETTERS = re.compile("[0-9a-zÀ-ÖØ-öø-ÿ]+")
MARKS_LAST = r"([0-9a-zÀ-ÖØ-öø-ÿ])[!-/:-@\[-`{-~]+$"

BLOCK_FIELDS = (
    "shard int, block int, first_id bigint, n_ids bigint, lengths array<bigint>,"
    " states binary, ends array<bigint>, words binary, checksum bigint"
)


class WordTokenizer:
    """Tokenises texts word by word, for lower-casing tokenizers that split at white space and before punctuation.

    The ids of a word's parts are worked out once and remembered.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        mark = self.tokenizer.encode("!", add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None

    def parts(self, parts: pa.Array) -> list[bytes]:
        """The ids of each of these distinct parts of words, as 32-bit numbers."""
        parts = parts.to_pylist()
        ids = list(map(self.known.get, parts))
        new = [i for i, found in enumerate(ids) if found is None]
        if len(self.known) + len(new) > REMEMBERED:
            # Parts in use stay, frequent ones among them.
            self.known = {part: found for part, found in zip(parts, ids) if found is not None}
        self.learn([parts[i] for i in new])
        for i in new:
            ids[i] = self.known[parts[i]]
        return ids

    def learn(self, parts: list[str]) -> None:
        """Remember the ids of new parts; those of letters and digits are encoded a hundred at a time, with a mark after each."""
        plain = [part for part in parts if LETTERS.fullmatch(part)]
        others = [part for part in parts if not LETTERS.fullmatch(part)]
        for at in range(0, len(plain), 100):
            some = plain[at : at + 100]
            found = self.tokenizer.encode_batch_fast([" ! ".join(some) + " !"], add_special_tokens=False)[0]
            ids = np.array(found.ids, dtype="<u4")
            ends = np.flatnonzero(ids == self.mark)
            if len(ends) == len(some):
                packed, ends = ids.tobytes(), (4 * ends).tolist()
                self.known.update(zip(some, [packed[a:b] for a, b in zip([0, *[end + 4 for end in ends]], ends)]))
            else:  # a vocabulary in which the mark is not an id of its own
                others += some
        for at in range(0, len(others), 1000):
            some = others[at : at + 1000]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[part] = array("I", found.ids).tobytes()

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each word has."""
        plain = pc.and_not(pc.match_substring_regex(words, PLAIN), pc.match_substring(words, SPECIAL))
        words = pc.if_else(plain, pc.ascii_lower(words), words)
        stems = pc.if_else(plain, pc.replace_substring_regex(words, MARKS_LAST, r"\1"), words)
        # Marks are ASCII, so they have as many characters as bytes.
        n_marks = pc.subtract(pc.binary_length(words), pc.binary_length(stems)).to_numpy(zero_copy_only=False)
        cut = np.flatnonzero(n_marks)
        marks = [word[-n:] for word, n in zip(words.take(pa.array(cut)).to_pylist(), n_marks[cut].tolist())]
        coded = pa.concat_arrays([stems, pa.array(marks, stems.type)]).dictionary_encode()
        which = coded.indices.to_numpy(zero_copy_only=False)
        ids = self.parts(coded.dictionary)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = joined(np.frombuffer(b"".join(ids), "<u4"), sizes, np.insert(which[: len(words)], cut + 1, which[len(words) :]))
        sizes_of_words = sizes[which[: len(words)]]
        sizes_of_words[cut] += sizes[which[len(words) :]]
        return flat, sizes_of_words

    def texts(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by the end id, and the offsets of the texts."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = split.flatten().dictionary_encode()
        flat, sizes = self.words(coded.dictionary)
        flat, sizes = np.append(flat, np.uint32(end_id)), np.append(sizes, 1)
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        which = np.insert(coded.indices.to_numpy(zero_copy_only=False), ends, len(sizes) - 1)
        stops = np.cumsum(sizes[which])
        return joined(flat, sizes, which), np.concatenate([[0], stops[ends + np.arange(len(ends))]])


def joined(flat: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The runs numbered ``which``, one after the other; ``flat`` holds all runs, which have these ``sizes``."""
    firsts, wanted = np.cumsum(sizes) - sizes, sizes[which]
    stops = np.cumsum(wanted)
    return flat[np.repeat(firsts[which] - stops + wanted, wanted) + np.arange(wanted.sum())]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, built once and used by all of its tasks."""
    return WordTokenizer(definition)


def _packed(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of ids as one binary value each."""
    places = pa.py_buffer((offsets * ids.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, places, pa.py_buffer(np.ascontiguousarray(ids))])


def planes(ids: np.ndarray) -> bytes:
    """32-bit ids as all their lowest bytes, then the next ones: Spark's codecs make nothing of the empty high bytes."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(value: bytes) -> np.ndarray:
    return np.frombuffer(value, np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(-1)


def tokenised(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ids of every whole text with ``end_id`` last: ``doc_id, ids``, packed by :func:`planes`.

    ``tokenizer_file`` is a definition for the tokenizers library, of a tokenizer that lower-cases texts and splits
    them at white space and between letters and punctuation.  Special tokens are not added.  A null text is empty and
    has the end id only.  A repeated row is encoded again, other columns are ignored, and no documents give no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_tokenizer(definition)
        for batch in sliced(batches, 1, 8 << 20):
            if len(batch):
                ids, offsets = own.texts(batch.column(1), end_id)
                packed = [planes(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"doc_id {kind}, ids binary")


def id_counts(tokens: DataFrame) -> dict[int, int]:
    """How often each id occurs in the column ``ids``; as many numbers as the vocabulary has ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(from_planes(ids.as_buffer()), minlength=len(total))
                found[: len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    return {row.id: row.n for row in counts.collect()}


def _coder(counts: dict[int, int]) -> RangeCoder:
    dense = np.zeros(max(counts, default=-1) + 1)
    dense[list(counts)] = list(counts.values())
    return RangeCoder(dense)


def write_tokens(tokens: DataFrame, path: str) -> None:
    """Write a table of ``doc_id, ids``, as :func:`tokenised` makes it, to the new folder ``path``.

    Documents stand in ascending order of their ids.  Those without one come first; those that share one keep together, in
    any order.  No documents give a folder without blocks.
    """
    spark = tokens.sparkSession
    tokens = stored(tokens.withColumn("row", F.monotonically_increasing_id()), "token-ids", "zstd")
    counts = id_counts(tokens)
    coder = _coder(counts)
    wanted = min(MOST_SHARDS, sum(counts.values()) // SHARD_IDS)
    shards = max(spark.sparkContext.defaultParallelism, wanted)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, runs, held = [], [], 0

        def written() -> pa.RecordBatch:
            coded = coder.encode(np.concatenate(runs))
            values = {
                "shard": pa.array([shard], pa.int32()),
                "block": pa.array([block], pa.int32()),
                "first_id": pa.array([first]),
                "n_ids": pa.array([coded.length]),
                "lengths": pa.array([[len(run) for run in runs]]),
                "states": pa.array([coded.states]),
                "ends": pa.array([coded.ends.tolist()]),
                "words": pa.array([coded.words]),
                "checksum": pa.array([zlib.crc32(coded.words, zlib.crc32(coded.states))]),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(runs)], pa.int32()), pa.concat_arrays(doc_ids)),
            }
            return pa.RecordBatch.from_pydict(values)

        for batch in batches:
            for i, ids in enumerate(batch.column(1)):
                runs.append(from_planes(ids.as_buffer()))
                doc_ids.append(batch.column(0).slice(i, 1))
                held += len(runs[-1])
                if held >= BLOCK_IDS:
                    yield written()
                    block, first = block + 1, first + held
                    doc_ids, runs, held = [], [], 0
        if runs:
            yield written()

    kind = tokens.schema["doc_id"].dataType.simpleString()
    ordered = tokens.repartitionByRange(shards, "doc_id", "row").sortWithinPartitions("doc_id", "row")
    blocks = ordered.select("doc_id", "ids").mapInArrow(encode, f"{BLOCK_FIELDS}, doc_ids array<{kind}>")
    blocks.write.parquet(f"{path}/blocks")
    spark.createDataFrame(list(counts.items()), "id bigint, n bigint").coalesce(1).write.parquet(f"{path}/frequencies")
    # One row for each shard, of which there are at most MOST_SHARDS or the session's parallelism.
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect()
    starts = np.cumsum([0] + [row.n for row in sizes]).tolist()
    places = [(row.shard, start) for row, start in zip(sizes, starts)]
    spark.createDataFrame(places, "shard int, start bigint").coalesce(1).write.parquet(f"{path}/shards")


def _blocks(spark: SparkSession, path: str) -> tuple[DataFrame, RangeCoder]:
    """The blocks of a folder with ``start``, the place of their first id in the corpus, and their coder."""
    shards = spark.read.parquet(f"{path}/shards")
    counts = {row.id: row.n for row in spark.read.parquet(f"{path}/frequencies").collect()}
    placed = spark.read.parquet(f"{path}/blocks").join(F.broadcast(shards), "shard")
    return placed.withColumn("start", F.col("start") + F.col("first_id")), _coder(counts)


def _checked(row: dict) -> Coded:
    if zlib.crc32(row["words"], zlib.crc32(row["states"])) != row["checksum"]:
        raise ValueError(f"block {row['block']} of shard {row['shard']} is damaged")
    return Coded(row["n_ids"], row["states"], np.array(row["ends"], dtype=np.int64), row["words"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files: ``doc_id, start, n_ids, ids``.

    ``start`` is the number of ids before the document; ``ids`` are little-endian 32-bit numbers.
    """
    blocks, coder = _blocks(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_ids")
            for i, row in enumerate(batch.drop_columns(["doc_ids"]).to_pylist()):
                offsets = np.concatenate([[0], np.cumsum(row["lengths"])])
                columns = [
                    doc_ids[i].values,
                    pa.array(row["start"] + offsets[:-1]),
                    pa.array(np.diff(offsets)),
                    _packed(coder.decode(_checked(row)), offsets),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_ids", "ids"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(decode, f"doc_id {kind}, start bigint, n_ids bigint, ids binary")


def read_window(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """The ids of the corpus from place ``start`` to ``stop``, in pieces: ``start, ids``.

    Only blocks that reach into the window are read, each from its last checkpoint before the window on.
    """
    blocks, coder = _blocks(spark, path)
    touched = blocks.where((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)).drop("doc_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = max(start - row["start"], 0)
                ids = coder.decode(_checked(row), at, stop - row["start"])
                packed = _packed(ids, np.array([0, len(ids)]))
                yield pa.RecordBatch.from_arrays([pa.array([row["start"] + at]), packed], ["start", "ids"])

    return touched.mapInArrow(decode, "start bigint, ids binary")
