"""The message topic as a DataFrame: landed Parquet folders or a Kafka topic.

Both give the same seven columns: ``topic_partition``, ``log_offset``,
``sent_at``, ``msg_key``, ``msg_value``, ``load_id`` and ``row_count``.  On
Kafka, ``load_id`` and ``row_count`` travel as record headers of the same
names (decimal text), key and value as UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.schemas import MESSAGE_SCHEMA


def landed_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic folder (or file) read in batch."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def _header(name: str):
    value = F.filter(F.col("headers"), lambda h: h["key"] == name)
    return F.try_element_at(value, F.lit(1))["value"].cast("string").try_cast("bigint")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source records mapped onto the topic columns."""
    return records.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("log_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        _header("load_id").alias("load_id"),
        _header("row_count").alias("row_count"),
    )


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic as a stream from the earliest offsets (needs the Kafka connector jar)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("includeHeaders", "true")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return from_kafka_records(reader.load())


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Topic messages as Kafka records (key, value, headers, partition) for ``format('kafka')``."""
    headers = F.array(
        F.struct(F.lit("load_id").alias("key"), F.col("load_id").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("row_count").alias("key"), F.col("row_count").cast("string").cast("binary").alias("value")),
    )
    return messages.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        headers.alias("headers"),
        F.col("topic_partition").alias("partition"),
    )
