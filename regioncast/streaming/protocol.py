"""Tables as keyed messages, and messages back into rows.

A table travels as one *load*: an ``info`` header (column names and types), one
message per row (key = table name, value = list literal) and a ``finish``
marker carrying the row count.  A daily increment is a load of ``stats`` rows
closed by a ``compute`` marker, which asks for a model run.  All messages of a
load share a ``load_id`` so that a consumer can tell complete loads apart even
when the markers overtake their rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regioncast.functions import literals
from regioncast.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from regioncast.sources.store import default_store_root

ROW_KEYS = list(TABLE_SCHEMAS)
MARKER_KEYS = ["finish", "compute"]
CONTROL_KEYS = ["info", *MARKER_KEYS]
PUBLISHED_COLUMNS = ["table_name", "load_id", "seq", "msg_key", "msg_value", "row_count"]


# ---- consuming --------------------------------------------------------------

def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each delivered message once: redelivered copies share partition and offset."""
    return messages.dropDuplicates(["topic_partition", "log_offset"])


def _per_key(key: Column, by_table: dict[str, Column]) -> Column:
    out = None
    for table, expr in by_table.items():
        out = F.when(key == table, expr) if out is None else out.when(key == table, expr)
    return out


def row_validity(key: Column, value: Column, missing: bool = False) -> Column:
    """True when a row message's value decodes into the table its key names."""
    valid = _per_key(key, {t: literals.row_valid(value, s, missing) for t, s in TABLE_SCHEMAS.items()})
    return F.coalesce(valid, F.lit(False))


def classify(messages: DataFrame, missing: bool = False) -> DataFrame:
    """Messages with ``is_row`` (key names a table) and ``valid`` (row decodes for it).

    ``missing`` accepts rows with missing values, which other producers' messages must not have.  Messages that
    already carry ``valid`` are checked only where it is null.
    """
    key = F.col("msg_key")
    is_row = F.coalesce(key.isin(*ROW_KEYS), F.lit(False))
    valid = is_row & row_validity(key, F.col("msg_value"), missing)
    if "valid" in messages.columns:
        valid = F.coalesce("valid", valid)
    return messages.withColumn("is_row", is_row).withColumn("valid", valid)


def decode_rows(messages: DataFrame, table: str = "stats") -> DataFrame:
    """Row messages of one table decoded into typed columns, with a validity flag."""
    rows = distinct_messages(messages).where(F.col("msg_key") == table)
    return literals.decode_columns(rows, "msg_value", TABLE_SCHEMAS[table], ["topic_partition", "log_offset"])


def decoded_table_rows(
    messages: DataFrame, table: str, extra: list[str] = (), missing: bool = False, classified: bool = False
) -> DataFrame:
    """Only the valid rows of one table, typed, keeping the ``extra`` message columns."""
    rows = messages.where(F.col("msg_key") == table)
    if classified:
        return literals.typed_rows(rows.where("valid"), "msg_value", TABLE_SCHEMAS[table], list(extra), missing)
    return literals.valid_rows(rows, "msg_value", TABLE_SCHEMAS[table], list(extra), missing)


def header_schemas(messages: DataFrame) -> DataFrame:
    """One row per column announced by each ``info`` header: name, position and Spark type."""
    headers = (
        distinct_messages(messages)
        .where(F.col("msg_key") == "info")
        .select("topic_partition", "log_offset", "load_id", literals.parse_header(F.col("msg_value")).alias("h"))
        .where(F.col("h").isNotNull())
    )
    return headers.select(
        "topic_partition",
        "log_offset",
        "load_id",
        F.col("h.table").alias("table_name"),
        F.posexplode("h.cols").alias("pos", "column_name"),
        "h",
    ).select(
        "topic_partition",
        "log_offset",
        "load_id",
        "table_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        literals.header_type(F.element_at(F.col("h.dtype"), F.col("column_name"))).alias("spark_type"),
    )


def route_rows(messages: DataFrame) -> DataFrame:
    """Each valid row message sent to the table its key names, fields as text."""
    rows = classify(distinct_messages(messages)).where(F.col("valid"))
    return rows.select(
        "topic_partition",
        "log_offset",
        "load_id",
        F.col("msg_key").alias("table_name"),
        F.transform(literals.list_fields(F.col("msg_value")), literals.field_text).alias("fields"),
    )


def rejects(messages: DataFrame, classified: bool = False) -> DataFrame:
    """Messages that cannot be stored, with a reason: ``null_key`` or ``bad_row``."""
    classified = messages if classified else classify(messages)
    reason = F.when(F.col("msg_key").isNull(), F.lit("null_key")).when(
        F.col("is_row") & ~F.col("valid"), F.lit("bad_row")
    )
    return classified.select(
        "topic_partition", "log_offset", "msg_key", "msg_value", "load_id", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


# ---- publishing -------------------------------------------------------------

def with_row_index(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Add consecutive row numbers without funnelling rows through one task.

    The rows are written once, in the shared folder, with their task and their place
    in it.  A count per task (one row each, so its size is bounded by the number of
    tasks) gives each task's offset.  What was written never changes, so all readers
    and retries see the same numbers.
    """
    path = f"{default_store_root(df.sparkSession, 'numbered')}/{uuid.uuid4().hex}"
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    part = F.shiftright(F.col("_mid"), 33)
    within = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_offset"
        ),
    )
    joined = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, (F.lit(start) + F.col("_offset") + within).alias(name))


def _table_schema(df: DataFrame, table: str) -> StructType:
    schema = TABLE_SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table} rows lack columns {missing}")
    return schema


def table_load(df: DataFrame, table: str, load_id: int) -> DataFrame:
    """One header load: header (seq 0), one message per row, then the finish marker."""
    schema = _table_schema(df, table)
    rows = with_row_index(df.select(literals.encode_list(schema).alias("msg_value")), "seq", start=1)
    spark = df.sparkSession
    header = spark.createDataFrame(
        [(table, load_id, 0, "info", literals.header_literal(table, schema), None)],
        "table_name string, load_id bigint, seq bigint, msg_key string, msg_value string, row_count bigint",
    )
    body = rows.select(
        F.lit(table).alias("table_name"),
        F.lit(load_id).cast("bigint").alias("load_id"),
        "seq",
        F.lit(table).alias("msg_key"),
        "msg_value",
        F.lit(None).cast("bigint").alias("row_count"),
    )
    marker = rows.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"),
        F.lit(load_id).cast("bigint").alias("load_id"),
        (F.col("n") + 1).alias("seq"),
        F.lit("finish").alias("msg_key"),
        F.lit(table).alias("msg_value"),
        F.col("n").alias("row_count"),
    )
    return header.unionByName(body).unionByName(marker)


def bootstrap_loads(regions: DataFrame, stats: DataFrame, age: DataFrame, first_load_id: int = 1) -> DataFrame:
    """The bootstrap: regions, stats and age loads, in that order, with increasing load ids."""
    return (
        table_load(regions, "regions", first_load_id)
        .unionByName(table_load(stats, "stats", first_load_id + 1))
        .unionByName(table_load(age, "age", first_load_id + 2))
    )


def next_load_id(messages: DataFrame) -> int:
    """The first load id that no message of a topic uses yet."""
    return (messages.agg(F.max("load_id")).first()[0] or 0) + 1


def increment_load(stats_rows: DataFrame, load_id: int) -> DataFrame:
    """A daily increment: one stats message per row, then a compute marker.

    The marker repeats the last row's value and carries the row count.  No rows,
    no messages.
    """
    schema = _table_schema(stats_rows, "stats")
    rows = with_row_index(stats_rows.select(literals.encode_list(schema).alias("msg_value")), "seq", start=0)
    body = rows.select(
        F.lit(load_id).cast("bigint").alias("load_id"),
        "seq",
        F.lit("stats").alias("msg_key"),
        "msg_value",
        F.lit(None).cast("bigint").alias("row_count"),
    )
    marker = (
        rows.agg(F.count(F.lit(1)).alias("n"), F.max_by("msg_value", "seq").alias("last_value"))
        .where(F.col("n") > 0)
        .select(
            F.lit(load_id).cast("bigint").alias("load_id"),
            F.col("n").alias("seq"),
            F.lit("compute").alias("msg_key"),
            F.col("last_value").alias("msg_value"),
            F.col("n").alias("row_count"),
        )
    )
    return body.unionByName(marker)


def as_topic_messages(loads: DataFrame, topic_partition: int, first_offset: int, sent_at: str) -> DataFrame:
    """Published loads as topic messages on one partition, offsets in (load_id, seq) order.

    One producer writes one partition, which keeps header, rows and marker of a
    load in order.  Offsets continue from ``first_offset``.
    """
    sizes = loads.groupBy("load_id").agg(F.count(F.lit(1)).alias("_n"))
    # One row per load: small and bounded by the number of loads published at once.
    starts = sizes.select(
        "load_id",
        (F.sum("_n").over(Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_start"
        ),
    )
    placed = loads.join(F.broadcast(starts), "load_id")
    return placed.select(
        F.lit(topic_partition).cast("int").alias("topic_partition"),
        (F.lit(first_offset) + F.col("_start") + F.col("seq")).cast("bigint").alias("log_offset"),
        F.to_timestamp(F.lit(sent_at)).alias("sent_at"),
        "msg_key",
        "msg_value",
        F.col("load_id").cast("bigint"),
        "row_count",
    ).select(*MESSAGE_SCHEMA.fieldNames())
