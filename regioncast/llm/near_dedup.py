"""Near duplicates by MinHash: universal minima, bands, exact checks and connected components.

A document is the set of its distinct five-word shingles.  Many universal hash
functions give each set a signature of minima; documents whose signatures agree
in a whole band are candidates.  Candidates that hang together are compared
within their cluster on their full sets, in tiles of bounded size, and the
links that hold join documents into components.

A large cluster is first dealt into tiles twice, at random, which joins most
groups of copies at a cost in proportion to their size.  Only documents that are
still apart are then compared with all others of the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regioncast.llm.components import components
from regioncast.llm.shared import stored
from regioncast.llm.wordhash import hashed_words, mix, shingles, sliced

SHINGLE = 5
PERCENT = 85
#: Hash functions, and how often bands may miss a pair that is just similar enough.
MINIMA, MISSED = 256, 1e-4
#: Documents compared in one task at a time, about.
TILE = 256


def banding(percent: int) -> tuple[int, int]:
    """The number of bands and their minima: the longest bands that still find pairs of this similarity."""
    for rows in range(16, 1, -1):
        bands = MINIMA // rows
        if (1 - (percent / 100) ** rows) ** bands <= MISSED:
            return bands, rows
    return MINIMA, 1


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found, rows = shingles(*hashed_words(column), SHINGLE)
    for a, b in zip(rows[:-1], rows[1:], strict=True):
        yield np.unique(found[a:b])


def _band_keys(members: np.ndarray, scale: np.ndarray, shift: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of minima of ``scale * x + shift`` over the set."""
    x = (members >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(scale), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(x), 4096):
        np.minimum(least, (scale[:, None] * x[at : at + 4096] + shift[:, None]).min(axis=1), out=least)
    keys = np.zeros(bands, dtype=np.uint64)
    for column in least.reshape(bands, -1).T:
        keys = mix(keys + column.astype(np.uint64) + np.uint64(1))
    return mix(keys + np.arange(bands, dtype=np.uint64))


def signatures(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, same`` (equal for equal sets, null for empty ones) and ``bands`` of every document."""
    n_bands, n_rows = banding(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(5)
        scale = random.integers(0, 1 << 32, n_bands * n_rows, dtype=np.uint32) | np.uint32(1)
        shift = random.integers(0, 1 << 32, n_bands * n_rows, dtype=np.uint32)
        for batch in sliced(batches, 1):
            sizes, same, bands = [], [], []
            for members in _sets(batch.column(1)):
                sizes.append(len(members))
                if len(members):
                    halves = mix(members).sum(dtype=np.uint64), mix(members ^ np.uint64(0xA5A5)).sum(dtype=np.uint64)
                    same.append(np.array(halves).tobytes())
                    bands.append(_band_keys(members, scale, shift, n_bands).view(np.int64))
                else:
                    same.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "bands"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, same binary, bands array<long>"
    )


def _tile_links(rows: pa.Table, percent: int) -> pa.Table:
    """Links that span the linked documents of one tile, checked on their full sets.

    All pairs of a tile are compared at once: the sets become rows of 0 and 1 over
    the shingles that occur twice, and their product holds the intersections.
    """
    ids = rows["doc_id"].combine_chunks()
    sets = list(_sets(rows["text"].combine_chunks()))
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    every, count = np.unique(np.concatenate(sets), return_counts=True)
    shared = every[count > 1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    places = [np.searchsorted(shared, s[np.isin(s, shared, assume_unique=True)]) for s in sets] if len(shared) else []
    for at in range(0, len(shared), 8192):
        block = np.zeros((len(sets), min(8192, len(shared) - at)), dtype=np.float32)
        for row, place in zip(block, places, strict=True):
            row[place[(place >= at) & (place < at + len(row))] - at] = 1
        common += block @ block.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    # Spread the smallest reachable position until nothing changes.
    root = np.arange(len(sets))
    while True:
        lower = np.where(linked, root[None, :], len(sets)).min(axis=1)
        if (lower == root).all():
            break
        root = lower
    moved = np.flatnonzero(root != np.arange(len(sets)))
    return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(root[moved]))})


def _links(tiles: DataFrame, percent: int) -> DataFrame:
    """The links within each tile of ``doc_id, text, component, x, y``: ``a, b``."""
    kind = tiles.schema["doc_id"].dataType.simpleString()
    return tiles.groupBy("component", "x", "y").applyInArrow(
        lambda rows: _tile_links(rows, percent), f"a {kind}, b {kind}"
    )


def _apart(members: DataFrame, joined: DataFrame) -> DataFrame:
    """The tiles that compare what is still apart in large clusters: ``node, component, x, y``.

    ``joined`` (``node, component``) holds the documents that are linked so far.  Each
    large group among them has blocks of its own, which needn't be compared with one
    another; smaller groups and single documents share blocks.
    """
    groups = joined.select("node", F.col("component").alias("group"))
    placed = (
        members.filter(F.col("n") > TILE)
        .select("node", "component")
        .join(groups, "node", "left")
        .withColumn("group", F.coalesce("group", "node"))
    )
    placed = stored(placed, "cluster-groups")
    # Tables of their own: a join with a stored table can split a large group.
    sizes = stored(placed.groupBy("component", "group").agg(F.count("*").alias("m")), "group-sizes")
    own = F.when(F.col("m") * 2 >= TILE, F.col("group"))
    sizes = sizes.withColumn("own", own)
    before = Window.partitionBy("component").orderBy("own").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("component")
    blocks = (
        sizes.groupBy("component", "own")
        .agg(F.ceil(F.sum("m") * 2 / TILE).cast("int").alias("blocks"))
        .select(
            "component",
            "own",
            "blocks",
            F.coalesce(F.sum("blocks").over(before), F.lit(0)).cast("int").alias("first"),
            F.sum("blocks").over(whole).cast("int").alias("all"),
        )
        .filter("own is null or blocks < all")  # else the whole cluster is one group already
    )
    blocks = stored(blocks.withColumnRenamed("component", "_component").withColumnRenamed("own", "_own"), "group-blocks")
    sized = placed.join(sizes, ["component", "group"])
    dealt = sized.join(
        blocks, (F.col("component") == F.col("_component")) & F.col("own").eqNullSafe(F.col("_own"))
    ).withColumn("block", F.col("first") + F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def numbers(start: Column, stop: Column) -> Column:
        return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array().cast("array<int>"))

    zero, last = F.lit(0), F.col("first") + F.col("blocks")
    others = F.when(
        F.col("own").isNull(), F.concat(numbers(zero, F.col("block")), numbers(F.col("block") + 1, F.col("all")))
    ).otherwise(F.concat(numbers(zero, F.col("first")), numbers(last, F.col("all"))))
    return dealt.select("node", "component", "block", F.explode(others).alias("other")).select(
        "node", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")
    )


def near_duplicates(
    docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Join documents that share at least ``percent`` of their shingles, directly or through others.

    Returns one row for each row of ``docs``: ``doc_id, n_shingles, component_id,
    kept``.  The component is named by its smallest id, and that document is kept.

    Words are lower-cased (A-Z).  A text of one to four words is one shingle of
    all its words; null texts and texts without words are linked with nothing.
    Rows that repeat an id are one document.  Other columns are ignored; an empty
    table gives no rows.
    """
    signed = stored(signatures(docs, percent, id_col, text_col), "signatures")
    # Equal sets first: one document stands for all of them from here on.
    equal = signed.filter("same is not null").groupBy("same").agg(F.min("doc_id").alias("first_id"))
    equal = stored(equal, "distinct-sets")  # a join with a stored table can split a large group of copies
    first = stored(signed.join(equal, "same").select("doc_id", "first_id", "bands"), "equal-sets")
    banded = first.filter("doc_id = first_id").select("doc_id", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    candidates = banded.join(least, "band").filter("doc_id > low").select("doc_id", "low").distinct()
    clusters = stored(components(candidates), "clusters")

    sizes = stored(clusters.groupBy("component").agg(F.count("*").alias("n")), "cluster-sizes")
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    members = stored(clusters.join(sizes, "component").join(texts.hint("merge"), "node"), "cluster-texts")
    deals = F.when(F.col("n") <= TILE, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    tiles = members.select(F.col("node").alias("doc_id"), "text", "component", "n", F.explode(deals).alias("x")).withColumn(
        "y", F.pmod(F.xxhash64("doc_id", "x"), F.ceil(F.col("n") / TILE))
    )
    links = _links(tiles.drop("n"), percent)
    if not sizes.filter(F.col("n") > TILE).isEmpty():
        joined = components(links)
        apart = _apart(members, joined).join(members.select("node", "text").hint("merge"), "node")
        links = joined.toDF("a", "b").unionByName(_links(apart.withColumnRenamed("node", "doc_id"), percent))

    copies = first.filter("doc_id > first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    found = components(copies.unionByName(links))
    return signed.join(found, signed["doc_id"] == found["node"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
    )
