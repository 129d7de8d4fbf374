"""The table store: stats, regions, age and model documents as Parquet folders.

Layout under one root folder (local, HDFS or an object store)::

    _generations/<g>                       commit markers; the largest is current
    stats/gen=<g>/batch=<tag>/obs_date=<d>/  stats rows, one batch per load or append
    regions/gen=<g>/batch=<tag>/           regions rows
    age/gen=<g>/batch=<tag>/               age rows
    models/run_id=<r>/                     model documents of one run

A bootstrap or refresh writes a new generation of all three tables and only then
creates its commit marker, so readers switch from the old tables to the new
ones together, and a failed refresh leaves the old generation current.  Every
write targets its own folder in overwrite mode (one folder per batch tag or run
id), so retrying a job rewrites the same folder instead of adding copies.

Stats are partitioned by the parsed ``obs_date`` so the daily model run, which
needs only the last days, prunes every older partition at scan time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from regioncast.functions.dates import parse_date
from regioncast.schemas import MODEL_SCHEMA, TABLE_SCHEMAS

STORE_ROOT_CONF = "spark.regioncast.store.root"
# Folder layout version of stores made under the shared folder; a layout change
# gets a new version so stores written by older code are never misread.
LAYOUT_VERSION = 5

# Rows that one task writes, about.
ROWS_PER_WRITER = 2_000_000


def default_store_root(spark: SparkSession, name: str) -> str:
    """A store folder under the cluster's shared folder.

    Uses ``spark.regioncast.store.root`` when set, else the shared checkpoint
    folder named by ``spark.checkpoint.dir``.
    """
    base = spark.conf.get(STORE_ROOT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            f"set {STORE_ROOT_CONF} or spark.checkpoint.dir to a shared folder for the table store"
        )
    return f"{base.rstrip('/')}/regioncast/v{LAYOUT_VERSION}/{name}"


def stable_id(*parts: str) -> int:
    """A positive 63-bit id derived from text, stable across runs and machines."""
    digest = hashlib.sha256("\x1f".join(parts).encode("utf-8")).digest()
    return int.from_bytes(digest[:8], "big") & 0x7FFF_FFFF_FFFF_FFFF


class TableStore:
    """Generation-switched Parquet tables under ``root``."""

    TABLES = ("stats", "regions", "age")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._jpath = jvm.org.apache.hadoop.fs.Path
        self._fs = self._jpath(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # ---- file-system helpers ------------------------------------------------

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._jpath(path))

    def _children(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._jpath(path))]

    def _touch(self, path: str) -> None:
        self._fs.create(self._jpath(path), True).close()

    # ---- generations --------------------------------------------------------

    def current_generation(self) -> int | None:
        gens = [int(n) for n in self._children(f"{self.root}/_generations") if n.isdigit()]
        return max(gens) if gens else None

    def _table_dir(self, table: str, generation: int) -> str:
        return f"{self.root}/{table}/gen={generation}"

    def _schema(self, table: str) -> StructType:
        fields = list(TABLE_SCHEMAS[table].fields) + [StructField("batch", StringType())]
        if table == "stats":
            fields.append(StructField("obs_date", DateType()))
        return StructType(fields)

    def _write(self, table: str, df: DataFrame, generation: int, tag: str) -> int:
        out = df.select(*TABLE_SCHEMAS[table].fieldNames())
        if table == "stats":
            # Range-partition on (day, region, row): each task writes a few day folders,
            # and a large day, a large region of a day and the undated rows are split
            # over several tasks.  The number of tasks follows the number of rows; an
            # explicit one keeps adaptive coalescing from funnelling every day folder
            # through a single writer task.
            writers = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), df.count() // ROWS_PER_WRITER)
            out = out.withColumn("obs_date", parse_date(F.col("date"))).repartitionByRange(
                writers, "obs_date", "region_id", F.xxhash64(*out.columns)
            )
        # Counted on the way out, after the range sampling pass, so the count is exact.
        observed = Observation(f"{table}-{tag}")
        w = out.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if table == "stats":
            w = w.partitionBy("obs_date")
        w.parquet(f"{self._table_dir(table, generation)}/batch={tag}")
        return int(observed.get["rows"])

    def replace_tables(self, tables: dict[str, DataFrame], tag: str = "base") -> dict[str, int]:
        """Write a new generation of the given tables and switch readers to it.

        Tables not given are carried into the new generation unchanged.  The
        commit marker is created only after every write succeeded.
        """
        current = self.current_generation()
        generation = (current or 0) + 1
        counts = {}
        for table in self.TABLES:
            if table in tables:
                counts[table] = self._write(table, tables[table], generation, tag)
            elif current is not None:
                counts[table] = self._write(table, self.read(table), generation, tag)
            else:
                counts[table] = self._write(table, self.empty(table), generation, tag)
        self._touch(f"{self.root}/_generations/{generation}")
        return counts

    def append(self, table: str, df: DataFrame, tag: str) -> int:
        """Add rows to the current generation under ``tag``; the same tag rewrites."""
        generation = self.current_generation()
        if generation is None:
            raise RuntimeError(f"store {self.root} has no tables yet; bootstrap it first")
        return self._write(table, df, generation, tag)

    def batches(self, table: str) -> list[str]:
        generation = self.current_generation()
        if generation is None:
            return []
        return sorted(n[len("batch="):] for n in self._children(self._table_dir(table, generation))
                      if n.startswith("batch="))

    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], TABLE_SCHEMAS[table])

    def read(self, table: str, keep_partitions: bool = False) -> DataFrame:
        """The current rows of ``table``; ``keep_partitions`` adds batch (and obs_date)."""
        generation = self.current_generation()
        if generation is None:
            return self.empty(table)
        path = self._table_dir(table, generation)
        df = self.spark.read.schema(self._schema(table)).option("basePath", path).parquet(path)
        if keep_partitions:
            return df
        return df.select(*TABLE_SCHEMAS[table].fieldNames())

    def state_id(self) -> int:
        """An id of the current table contents: generation plus appended batch tags."""
        return stable_id(str(self.current_generation()), *self.batches("stats"))

    # ---- model documents ----------------------------------------------------

    def write_models(self, models: DataFrame, run_id: int) -> int:
        """Store one run's documents; writing the same run id again replaces them."""
        observed = Observation(f"models-{run_id}")
        out = models.select(*[c for c in MODEL_SCHEMA.fieldNames() if c != "run_id"]).observe(
            observed, F.count(F.lit(1)).alias("rows")
        )
        out.write.mode("overwrite").parquet(f"{self.root}/models/run_id={run_id}")
        return int(observed.get["rows"])

    def read_models(self) -> DataFrame:
        path = f"{self.root}/models"
        if not self._exists(path):
            return self.spark.createDataFrame([], MODEL_SCHEMA)
        schema = StructType([f for f in MODEL_SCHEMA.fields if f.name != "run_id"] + [MODEL_SCHEMA["run_id"]])
        df = self.spark.read.schema(schema).option("basePath", path).parquet(path)
        return df.select(*MODEL_SCHEMA.fieldNames())

    def read_run(self, run_id: int) -> DataFrame:
        return self.read_models().where(F.col("run_id") == F.lit(run_id))
