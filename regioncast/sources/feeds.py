"""Readers for the landed raw feeds.

Feeds land either as Parquet (the default) or as CSV with a header row.  The
schema is always declared, never inferred, and a landed file whose columns do
not match the declaration fails the read instead of yielding silent nulls.
"""

from __future__ import annotations

import tempfile
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regioncast.schemas import POPULATION_COLUMNS, RAW_BULLETIN_SCHEMA
from regioncast.sources.store import default_store_root, stable_id


class FeedSchemaError(ValueError):
    """A landed feed does not have the declared columns."""


def check_same_columns(found: StructType, declared: StructType, what: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise FeedSchemaError(f"{what}: landed columns {got} do not match the declared {want}")


def _layouts(spark: SparkSession, files: list) -> list[StructType]:
    """The different column layouts among some Parquet files, given by ``path`` and ``length``.

    Footers are read in parallel by the Parquet library; only one file of each
    layout is then opened by Spark.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    statuses = spark._jvm.java.util.ArrayList()
    for file in files:
        statuses.add(hadoop.FileStatus(file.length, False, 1, 1, 0, hadoop.Path(file.path)))
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    footers = reader.readAllFootersInParallel(spark._jsc.hadoopConfiguration(), statuses)
    examples = {}
    for footer in footers:
        examples.setdefault(footer.getParquetMetadata().getFileMetaData().getSchema().toString(), footer.getFile().toString())
    return [spark.read.parquet(path).schema for path in examples.values()]


def _status(spark: SparkSession, path: str):
    """The file-system entry of a file or folder, or None if the path is neither, such as a pattern."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath) if fs.exists(jpath) else None


class CheckedFiles:
    """A record of landed files whose columns have been compared with a declaration.

    It is a table in the shared folder, so a file is checked once and not by every
    query or session.  A file that has been written again counts as new.  Without a
    shared folder the record lasts as long as the session.
    """

    SCHEMA = "path string, length bigint, modificationTime timestamp"
    # Footers held in memory at a time.
    AT_ONCE = 1_000
    _unshared: dict[str, str] = {}

    def __init__(self, spark: SparkSession, declared: StructType):
        self.spark, self.declared = spark, declared
        name = f"checked-files/{stable_id(declared.json()):016x}"
        try:
            self.path = default_store_root(spark, name)
        except RuntimeError:  # no shared folder is set
            self.path = self._unshared.setdefault(name, tempfile.mkdtemp(prefix="regioncast-checked-"))

    def new_files(self, folders: list[str]) -> DataFrame:
        """The Parquet files of some folders that are not in the record; Spark lists them without opening any."""
        listing = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)
        listing = listing.select("path", "length", "modificationTime").where(F.col("length") > 0)
        if _status(self.spark, self.path) is None:
            return listing
        known = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        return listing.join(known, ["path", "length", "modificationTime"], "left_anti")

    def check(self, folders: list[str]) -> None:
        """Compare every new file with the declaration and add it to the record; raises at the first that differs."""
        # Gathered into few partitions, which reach the driver one at a time.
        rows = self.new_files(folders).repartition("path").toLocalIterator()
        while files := list(islice(rows, self.AT_ONCE)):
            for layout in _layouts(self.spark, files):
                check_same_columns(layout, self.declared, f"{files[0].path} or a file after it")
            self.spark.createDataFrame(files, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def check_files(spark: SparkSession, paths: list[str], declared: StructType) -> None:
    """Fail if a landed Parquet file has other columns than declared: Spark would read a missing one as nulls.

    Single files are opened at once.  Folders can hold many, so their files are checked once and recorded.
    """
    folders = []
    for path in paths:
        status = _status(spark, path)
        if status is not None and status.isFile():
            check_same_columns(spark.read.parquet(path).schema, declared, path)
        else:
            folders.append(path)
    if folders:
        CheckedFiles(spark, declared).check(folders)


def _read_csv(spark: SparkSession, path: str, schema: StructType, enforce_names: bool) -> DataFrame:
    # Notes hold commas, quotes and newlines, so records may span lines.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", not enforce_names)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def check_bulletin_files(spark: SparkSession, paths: list[str]) -> None:
    """Fail if any landed bulletin file has other columns than declared."""
    check_files(spark, paths, RAW_BULLETIN_SCHEMA)


def read_bulletin_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw bulletin rows exactly as landed, with the declared 30-column schema.

    Parquet: the columns of every file that was not read before are compared with
    the declaration (names, order, types) before the scan is planned.  CSV: the header is checked against the
    declared names by Spark itself (``enforceSchema=false``).
    """
    if fmt == "parquet":
        check_bulletin_files(spark, [path])
        return spark.read.schema(RAW_BULLETIN_SCHEMA).parquet(path)
    if fmt == "csv":
        return _read_csv(spark, path, RAW_BULLETIN_SCHEMA, enforce_names=True)
    raise ValueError(f"unsupported feed format {fmt!r}")


def name_population_columns(raw: DataFrame) -> DataFrame:
    """Name the twelve population columns by position and give them their types."""
    if len(raw.columns) != len(POPULATION_COLUMNS):
        raise FeedSchemaError(
            f"population feed has {len(raw.columns)} columns, expected {len(POPULATION_COLUMNS)}"
        )
    renamed = raw.toDF(*[n for n, _ in POPULATION_COLUMNS])
    return renamed.select(*[renamed[n].cast(t).alias(n) for n, t in POPULATION_COLUMNS])


def read_population_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw population rows with the twelve positional names; no fill, no dedup."""
    if fmt == "parquet":
        raw = spark.read.parquet(path)
        check_files(spark, [path], raw.schema)
        return name_population_columns(raw)
    if fmt == "csv":
        # Raw header names play no part, only the column count does.
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        return name_population_columns(raw)
    raise ValueError(f"unsupported feed format {fmt!r}")
