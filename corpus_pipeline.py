"""Turn raw documents into a deduplicated, mixed and tokenised corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with their columns; the last one returns token ids.  ``run`` applies them
in order and writes a table after each stage, so a later stage starts from
stored rows and never repeats an earlier one.

Every stage judges rows, not ids: a row that occurs twice is two documents with
equal texts, and null ids, texts and sources are allowed.  Without documents each
stage gives an empty table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.exact_dedup import exact_duplicates
from regioncast.llm.landed import table
from regioncast.llm.mixing import mix
from regioncast.llm.near_dedup import near_duplicates
from regioncast.llm.piece_tokenizer import encoded
from regioncast.llm.shared import stored
from regioncast.llm.toxicity import without_toxic


def _numbered(docs: DataFrame) -> DataFrame:
    """``row, doc``: a number for each document and the document itself, whose columns can have any names.

    Ids can repeat or be null.  Written once, so that the numbers stay the same.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")


def _one_of_each(rows: DataFrame, groups: DataFrame, choose: Callable[[Column], Column]) -> DataFrame:
    """One document of each group (``row, group``): the one with the least or largest id, a null id only if all are null."""
    missing = F.col("doc_id").isNull()
    rank = F.struct((missing if choose is F.min else ~missing).alias("order"), "doc_id", "row")
    # Merge at every size: the rows grow with the documents.
    chosen = groups.join(rows.select("row", "doc.doc_id").hint("merge"), "row").groupBy("group").agg(choose(rank).alias("best"))
    return rows.join(chosen.select("best.row").hint("merge"), "row", "left_semi").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained by weak supervision, takes for toxic."""
    return without_toxic(docs, table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = _numbered(docs)
    found = exact_duplicates(rows.select("row", "doc.text"), id_col="row")
    return _one_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group")), F.max)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each component of near copies, which share 80 % of their five-word shingles."""
    rows = _numbered(docs)
    found = near_duplicates(rows.select("row", "doc.text"), percent=80, id_col="row")
    return _one_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")), F.min)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, so that sources come near their target shares."""
    return mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document of the mix."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a landed folder; the ids of the finished corpus."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
