"""Streaming ingest of the message topic with ``foreachBatch``.

Each micro-batch:

1. drops redelivered copies (same partition and offset) inside the batch and
   against messages staged by earlier batches, reading only the staging
   folders (topic partition, offset bucket) the batch touches;
2. checks the new messages and stages them under (topic partition, offset bucket,
   batch id), and their per-load summaries and rejects under the batch id;
3. recomputes load status from the per-load summaries (one row per load, not
   per message; merged from a periodic snapshot plus the batches after it) and
   finds the loads that became applicable;
4. stores the valid rows of those loads, each load once, and records which batch
   holds it;
5. fits the model runs that those loads trigger or change, after their rows are
   stored, and records which batch holds each run's current documents.

Every write goes to a folder named by the batch id, in overwrite mode, so a
replayed batch rewrites the same folders and Structured Streaming's checkpoint
gives exactly-once results without a state store.  Readers take the loads that
make up a table from the current load status and the record, and open only the
batch folders that hold them.  So a header load that replaces a table hides the
older rows without deleting anything, and a run whose data vanishes when a load
arrives late ends up without documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from regioncast.functions.dates import parse_date
from regioncast.schemas import MESSAGE_SCHEMA, MODEL_SCHEMA, TABLE_SCHEMAS, WINDOW_DAYS
from regioncast.streaming import loads, protocol


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob.

    The file source treats a plain path as the base of partition discovery, which
    must be a folder; a one-file glob names the same file without that role.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


# Every this many micro-batches the per-load summaries are consolidated.
SNAPSHOT_EVERY = 50
# Landed topic files taken by one micro-batch, so that the first one is not the whole topic.
FILES_PER_BATCH = 200


RUN_KEYS = ["topic_partition", "run_id"]
STREAM_MODEL_SCHEMA = StructType(
    [f for f in MODEL_SCHEMA.fields if f.name != "run_id"]
    + [MESSAGE_SCHEMA["topic_partition"], StructField("run_id", LongType())]
)
STORED_LOADS_SCHEMA = StructType(
    [MESSAGE_SCHEMA["topic_partition"], MESSAGE_SCHEMA["load_id"], StructField("stored_in", LongType()),
     StructField("load_min", DateType()), StructField("load_max", DateType())]
)
MODEL_RUNS_SCHEMA = StructType([*STREAM_MODEL_SCHEMA.fields[-2:], StructField("stored_in", LongType())])


def _merge_stored_loads(record: DataFrame) -> DataFrame:
    # Every load is stored by one batch only.
    return record


def _merge_model_runs(record: DataFrame) -> DataFrame:
    return record.groupBy(*RUN_KEYS).agg(F.max("stored_in").alias("stored_in"))


class MessageIngest:
    """Keeps stats, regions and age, rejects, load status and models up to date from a topic."""

    # Offsets per staging folder of one topic partition.
    OFFSET_BUCKET = 1_000_000
    # Neighbouring offsets that one task stages.
    OFFSETS_PER_TASK = 100_000

    def __init__(self, spark: SparkSession, root: str, missing: bool = False):
        """``missing`` stores rows with missing values, for topics whose producer writes them."""
        self.spark = spark
        self.missing = missing
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._jpath = jvm.org.apache.hadoop.fs.Path
        self._fs = self._jpath(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # ---- paths and reads ------------------------------------------------------

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._jpath(path))

    def _read_batches(self, name: str, schema: StructType, before: int | None = None) -> DataFrame:
        """Rows of every batch folder of ``name`` (optionally only batches < ``before``)."""
        path = self._path(name)
        full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
        if not self._exists(path):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).option("basePath", path).parquet(path)
        if before is not None:
            df = df.where(F.col("batch_id") < F.lit(before))
        return df

    def _staged_read(self, paths: list[str]) -> DataFrame:
        schema = StructType(
            [*MESSAGE_SCHEMA.fields, StructField("valid", BooleanType()), StructField("offset_bucket", LongType()),
             StructField("batch_id", LongType())]
        )
        paths = [p for p in paths if self._exists(p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self._path("staged")).parquet(*paths)

    def _bucket_paths(self, buckets: list[tuple[int, int]], batch_id: int | None = None) -> list[str]:
        leaf = f"/batch_id={batch_id}" if batch_id is not None else ""
        return [
            self._path("staged", f"topic_partition={p}", f"offset_bucket={k}") + leaf for p, k in sorted(set(buckets))
        ]

    def staged(self) -> DataFrame:
        """Every message the stream has staged, each once."""
        return self._staged_read([self._path("staged")]).select(*MESSAGE_SCHEMA.fieldNames())

    def _parts_schema(self) -> StructType:
        text = {"header_table", "finish_table"}
        flags = {"has_info", "has_compute", "has_marker", "only_stats_rows"}
        fields = [MESSAGE_SCHEMA["topic_partition"], MESSAGE_SCHEMA["load_id"]]
        for name in loads.PART_COLUMNS:
            dtype = StringType() if name in text else BooleanType() if name in flags else LongType()
            fields.append(StructField(name, dtype))
        return StructType(fields)

    # ---- per-load summaries, merged over batches ------------------------------

    def _batch_ids(self, name: str) -> list[int]:
        path = self._path(name)
        if not self._exists(path):
            return []
        names = [st.getPath().getName() for st in self._fs.listStatus(self._jpath(path))]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))

    def _merged(self, name: str, schema: StructType, merge, upto: int | None = None) -> DataFrame:
        """Per-load rows of ``name`` merged over batches up to ``upto``.

        Reads the latest snapshot at or before ``upto`` and only the batch
        folders after it, by explicit path, so the cost per micro-batch stays
        bounded however long the stream has run.
        """
        snaps = [b for b in self._batch_ids(f"{name}_snapshots") if upto is None or b <= upto]
        base = max(snaps) if snaps else -1
        if upto is None:
            later = [b for b in self._batch_ids(name) if b > base]
        else:
            later = [b for b in range(base + 1, upto + 1) if self._exists(self._path(name, f"batch_id={b}"))]
        paths = [self._path(f"{name}_snapshots", f"batch_id={base}")] if snaps else []
        paths += [self._path(name, f"batch_id={b}") for b in later]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return merge(self.spark.read.schema(schema).parquet(*paths))

    def _snapshot(self, name: str, schema: StructType, merge, batch_id: int) -> None:
        if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
            merged = self._merged(name, schema, merge, upto=batch_id)
            merged.write.mode("overwrite").parquet(self._path(f"{name}_snapshots", f"batch_id={batch_id}"))

    def _stored_loads(self, upto: int | None = None) -> DataFrame:
        """The batch that holds each stored load's rows, and the first and last day of its stats rows."""
        return self._merged("stored_loads", STORED_LOADS_SCHEMA, _merge_stored_loads, upto)

    def _model_runs(self) -> DataFrame:
        """The batch that holds each run's current documents, of which there may be none."""
        return self._merged("model_runs", MODEL_RUNS_SCHEMA, _merge_model_runs)

    def status(self, upto: int | None = None) -> DataFrame:
        """Load status after all batches (or after batch ``upto``)."""
        return loads.load_status(self._merged("load_parts", self._parts_schema(), loads.merge_parts, upto))

    def load_status(self) -> DataFrame:
        return self.status().select(*loads.STATUS_COLUMNS)

    def rejects(self) -> DataFrame:
        schema = StructType(
            [MESSAGE_SCHEMA["topic_partition"], MESSAGE_SCHEMA["log_offset"], MESSAGE_SCHEMA["msg_key"],
             MESSAGE_SCHEMA["msg_value"], MESSAGE_SCHEMA["load_id"], StructField("reason", StringType())]
        )
        return self._read_batches("rejects", schema).drop("batch_id")

    def _stored_schema(self, table: str) -> StructType:
        fields = list(TABLE_SCHEMAS[table].fields)
        if table == "stats":
            fields += [
                StructField("obs_date", DateType()),
            ]
        fields += [MESSAGE_SCHEMA["topic_partition"], MESSAGE_SCHEMA["load_id"]]
        return StructType(fields)

    def _batch_rows(self, name: str, schema: StructType, holders: DataFrame) -> DataFrame:
        """Rows of ``name`` in the batch folders that ``holders`` names (``stored_in``), with that column.

        One number for each batch that holds any of them reaches the driver.
        """
        batches = sorted(row.stored_in for row in holders.select("stored_in").distinct().collect())
        full = StructType([*schema.fields, StructField("stored_in", LongType())])
        if not batches:
            return self.spark.createDataFrame([], full)
        path = self._path(name)
        rows = self.spark.read.schema(full).option("basePath", path)
        return rows.parquet(*[f"{path}/stored_in={batch}" for batch in batches])

    def _write_rows(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._path(name, f"stored_in={batch_id}"))

    def stored_rows(self, table: str, wanted: DataFrame, upto: int | None = None) -> DataFrame:
        """Valid rows of the ``wanted`` loads of ``table``, with their load keys."""
        holders = self._stored_loads(upto).join(wanted, loads.LOAD_KEYS, "left_semi")
        rows = self._batch_rows(f"tables/{table}", self._stored_schema(table), holders)
        return rows.drop("stored_in").join(wanted, loads.LOAD_KEYS, "left_semi")

    def table(self, table: str) -> DataFrame:
        """The table as the stream has built it so far."""
        current = loads.current_loads(self.status(), table)
        return self.stored_rows(table, current).select(*TABLE_SCHEMAS[table].fieldNames())

    def models(self) -> DataFrame:
        """Model documents of every run the stream triggered."""
        cols = ["topic_partition", "run_id", "name", "day", "region_id", "intercept", "coefficients", "predictions"]
        runs = self._model_runs().join(loads.retrain_runs(self.status()), RUN_KEYS, "left_semi")
        return self._batch_rows("models", STREAM_MODEL_SCHEMA, runs).join(
            runs, [*RUN_KEYS, "stored_in"], "left_semi"
        ).select(*cols)

    # ---- one micro-batch ------------------------------------------------------

    def _write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._path(name, f"batch_id={batch_id}"))

    def _bucket(self, offset: Column) -> Column:
        return F.floor(offset / F.lit(self.OFFSET_BUCKET)).cast("bigint")

    def _stage(self, batch: DataFrame, batch_id: int) -> list[tuple[int, int]]:
        """Stage the batch's new messages, checked; returns the (partition, bucket) folders it touched.

        Staged messages live under ``topic_partition=/offset_bucket=/batch_id=``,
        so dropping redelivered copies reads only the buckets this batch touches.
        """
        msgs = batch.select(*MESSAGE_SCHEMA.fieldNames())
        # One row for each bucket with a message of this batch.
        touched = msgs.groupBy("topic_partition", self._bucket(F.col("log_offset")).alias("bucket")).agg(
            F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi")
        ).collect()
        if not touched:
            return []
        buckets = [(r.topic_partition, r.bucket) for r in touched]
        known = [r for r in touched if self._exists(self._bucket_paths([(r.topic_partition, r.bucket)])[0])]
        in_range = reduce(
            lambda a, b: a | b,
            [(F.col("topic_partition") == r.topic_partition) & F.col("log_offset").between(r.lo, r.hi) for r in known],
            F.lit(False),
        )
        earlier = self._staged_read(self._bucket_paths([(r.topic_partition, r.bucket) for r in known])).where(
            (F.col("batch_id") < F.lit(batch_id)) & in_range
        )
        if known and not earlier.isEmpty():
            keys = ["topic_partition", "log_offset"]
            msgs = msgs.join(earlier.select(*keys), keys, "left_anti")
        # Runs of neighbouring offsets share a task, which drops their copies and writes them in order.
        run = ["topic_partition", "offset_bucket", "offset_run"]
        new = (
            msgs.withColumn("offset_bucket", self._bucket(F.col("log_offset")))
            .withColumn("offset_run", F.floor(F.col("log_offset") / F.lit(self.OFFSETS_PER_TASK)))
            .repartition(*run)
            .dropDuplicates([*run, "log_offset"])
            .sortWithinPartitions(*run, "log_offset")
        )
        (
            protocol.classify(new, self.missing)
            .drop("offset_run", "is_row")
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("topic_partition", "offset_bucket", "batch_id")
            .parquet(self._path("staged"))
        )
        return buckets

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        buckets = self._stage(batch, batch_id)
        new = self._staged_read(self._bucket_paths(buckets, batch_id))
        classified = protocol.classify(new, self.missing)
        self._write_batch(loads.load_parts(classified, classified=True), "load_parts", batch_id)
        self._write_batch(protocol.rejects(classified, classified=True), "rejects", batch_id)

        # Load status has one row per load; it is reused below, so keep it in memory.
        before = self.status(upto=batch_id - 1).where(F.col("applied")).select(*loads.LOAD_KEYS)
        after = self.status(upto=batch_id).persist()
        applied = after.where(F.col("applied")).select(*loads.LOAD_KEYS)
        # A load that arrives after later ones changes what those build on, so their runs
        # are fitted again together with it.  One row per topic partition.
        since = applied.join(before, loads.LOAD_KEYS, "left_anti").groupBy("topic_partition").agg(
            F.min("load_id").alias("since")
        )
        newly = applied.join(since, "topic_partition").where("load_id >= since").drop("since").persist()
        try:
            if not newly.isEmpty():
                unstored = newly.join(self._stored_loads(upto=batch_id - 1), loads.LOAD_KEYS, "left_anti")
                self._store_loads(unstored, after, batch_id)
                self._retrain(after, newly, batch_id)
        finally:
            newly.unpersist()
            after.unpersist()
        self._snapshot("load_parts", self._parts_schema(), loads.merge_parts, batch_id)
        self._snapshot("stored_loads", STORED_LOADS_SCHEMA, _merge_stored_loads, batch_id)
        self._snapshot("model_runs", MODEL_RUNS_SCHEMA, _merge_model_runs, batch_id)

    def _load_ranges(self, keys: DataFrame, column: str = "load_id"):
        """Filter on the (partition, id range) pairs of ``keys``: one row per topic partition.

        Staged files are written in offset order, so Parquet statistics let the
        scan skip files and row groups of unrelated loads.
        """
        ranges = keys.groupBy("topic_partition").agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()
        return reduce(
            lambda a, b: a | b,
            [
                F.col("topic_partition").eqNullSafe(F.lit(r.topic_partition)) & F.col("load_id").between(r.lo, r.hi)
                for r in ranges
            ],
            F.lit(False),
        )

    def _store_loads(self, unstored: DataFrame, status: DataFrame, batch_id: int) -> None:
        """Write the valid rows of loads that no earlier batch has stored, and record where they are."""
        unstored = unstored.persist()
        spans = status.join(unstored, loads.LOAD_KEYS, "left_semi")
        buckets = spans.select(
            "topic_partition",
            F.explode(F.sequence(self._bucket(F.col("min_offset")), self._bucket(F.col("max_offset")))).alias("bucket"),
        ).distinct().collect()
        paths = self._bucket_paths([(r.topic_partition, r.bucket) for r in buckets])
        candidates = protocol.classify(self._staged_read(paths).where(self._load_ranges(unstored)), self.missing)
        staged = candidates.join(F.broadcast(unstored), loads.LOAD_KEYS, "left_semi")
        for table in TABLE_SCHEMAS:
            rows = protocol.decoded_table_rows(staged, table, loads.LOAD_KEYS, self.missing, classified=True)
            if table == "stats":
                # Day-ordered files let model runs skip row groups outside their windows.
                rows = rows.withColumn("obs_date", parse_date(F.col("date"))).sortWithinPartitions("obs_date")
            self._write_rows(rows.select(*self._stored_schema(table).fieldNames()), f"tables/{table}", batch_id)
        written = self.spark.read.schema(self._stored_schema("stats")).parquet(
            self._path("tables", "stats", f"stored_in={batch_id}")
        )
        record = unstored.join(loads.load_dates(written), loads.LOAD_KEYS, "left").withColumn(
            "stored_in", F.lit(batch_id).cast("bigint")
        )
        self._write_batch(record, "stored_loads", batch_id)
        unstored.unpersist()

    def _retrain(self, status: DataFrame, newly: DataFrame, batch_id: int) -> None:
        """Fit the runs of the compute loads among ``newly``, after all rows are stored.

        The record names this batch for every one of them, also for a run without documents.
        """
        runs = loads.retrain_runs(status).join(newly.withColumnRenamed("load_id", "run_id"), RUN_KEYS, "left_semi")
        if runs.isEmpty():
            return
        stored = self._stored_loads(upto=batch_id).persist()
        try:
            # A run's window starts at or after its own load's latest day minus the window;
            # the earliest such start bounds the rows any of these runs can use.
            own_latest = (
                stored.join(runs.withColumnRenamed("run_id", "load_id"), loads.LOAD_KEYS, "right")
                .agg(F.min("load_max").alias("earliest"), F.count_if(F.col("load_max").isNull()).alias("undated"))
                .first()
            )
            wanted, reached = stored.join(runs, "topic_partition", "left_semi"), F.lit(True)
            if own_latest.earliest is not None and own_latest.undated == 0:
                first_day = F.date_sub(F.lit(own_latest.earliest), WINDOW_DAYS - 1)
                wanted, reached = wanted.where(F.col("load_max") >= first_day), F.col("obs_date") >= first_day
            rows = self.stored_rows("stats", wanted.select(*loads.LOAD_KEYS), upto=batch_id).where(reached)
            models = loads.run_models(rows, status, runs, dates=stored.drop("stored_in"))
            self._write_rows(models.select(*STREAM_MODEL_SCHEMA.fieldNames()), "models", batch_id)
            record = runs.select(*RUN_KEYS, F.lit(batch_id).cast("bigint").alias("stored_in"))
            self._write_batch(record, "model_runs", batch_id)
        finally:
            stored.unpersist()

    # ---- the stream -----------------------------------------------------------

    def run(self, topic_path: str, available_now: bool = True, max_files_per_trigger: int | None = FILES_PER_BATCH,
            processing_time: str | None = None):
        """Start (or resume) consuming ``topic_path``; progress lives under the store root.

        ``available_now`` drains what has landed and stops; otherwise the query
        keeps running with the given processing-time trigger.
        """
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        source = reader.parquet(stream_path(self.spark, topic_path))
        return self.run_source(source, available_now, processing_time)

    def run_source(self, source: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Consume any streaming DataFrame with the topic columns, e.g. a Kafka topic."""
        writer = source.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self._path("_progress")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query
