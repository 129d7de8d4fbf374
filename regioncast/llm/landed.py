"""The corpus operators applied to a landed folder of ``<table>.parquet``.

Each function takes ``(spark, data_dir)``, runs one operator with its
production parameters over the whole table and returns a result of plain
columns (ids, counts and digests) that is easy to store and compare.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.llm.exact_dedup import exact_duplicates
from regioncast.llm.language_model import language_scores
from regioncast.llm.licenses import licenses
from regioncast.llm.mixing import mixed_copies
from regioncast.llm.near_dedup import near_duplicates
from regioncast.llm.piece_tokenizer import decoded, encoded
from regioncast.llm.quality import quality
from regioncast.llm.repeated_passages import without_repeats
from regioncast.llm.secrets import listed, secrets
from regioncast.llm.shared import shared_folder
from regioncast.llm.token_files import read_tokens, tokenised, write_tokens
from regioncast.llm.toxicity import toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays and the digest of its normalised text."""
    found = exact_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    return mixed_copies(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of near copies that it belongs to."""
    return near_duplicates(table(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them.

    ``model_file`` defaults to the 32,000-piece BPE model in the folder named by TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = decoded(encoded(table(spark, data_dir, "documents"), model_file), model_file)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels outside the held-out fifth."""
    scored = toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition, symbols and likelihood ratio of every document; documents labelled good are the target."""
    trusted = table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    return quality(table(spark, data_dir, "documents"), trusted)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, digest and places of the secrets of every document."""
    found = secrets(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed("assign", "access", "hex"), 256).alias("base_sha256"),
        listed("assign", "access", "hex", "linked").alias("spans"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under word and word-pair models of the other nine tenths."""
    return language_scores(table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document carries a notice of."""
    found = licenses(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")


def passage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and the digest of the rest."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_places(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where the token ids of every document stand in the corpus, and their checksum, as read back from token files.

    ``tokenizer_file`` defaults to the 49,408-word BPE definition in the folder named by TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = f"{shared_folder(spark)}/llm-tables/token-files-{uuid.uuid4().hex}"
    write_tokens(tokenised(table(spark, data_dir, "documents"), tokenizer_file, end_id=1), path)
    return read_tokens(spark, path).select("doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
