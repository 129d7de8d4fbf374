"""The producer: publishes tables and daily increments into a topic folder.

A consumer that is started separately reads the folder as a stream.  The producer
keeps a record of what it has published under ``_published`` in the same folder,
which readers of the topic skip: an empty file for each publication, named by the
highest load id and the next free offset.  So the next publication finds its place
without reading any message.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regioncast.operators import population
from regioncast.operators.cleaning import clean_stats
from regioncast.schemas import MESSAGE_SCHEMA
from regioncast.sources.feeds import read_bulletin_feed, read_population_feed
from regioncast.streaming import protocol

RECORD = "_published"


class TopicProducer:
    """The only writer of one partition of the topic folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, topic_partition: int = 0):
        self.spark, self.path, self.topic_partition = spark, path.rstrip("/"), topic_partition
        self._jpath = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._jpath(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def messages(self) -> DataFrame:
        """Everything in the topic, of all partitions."""
        if not self._fs.exists(self._jpath(self.path)):
            return self.spark.createDataFrame([], MESSAGE_SCHEMA)
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def position(self) -> tuple[int, int]:
        """The highest load id published so far (0 if none) and the next free offset.

        Only a topic with messages but without a record, begun by another program, is read.
        """
        record = self._jpath(f"{self.path}/{RECORD}")
        if self._fs.exists(record):
            names = [status.getPath().getName().split("-") for status in self._fs.listStatus(record)]
            if own := [(int(load), int(offset)) for part, load, offset in names if int(part) == self.topic_partition]:
                return max(own)
        own = F.when(F.col("topic_partition") == self.topic_partition, F.col("log_offset"))
        last = self.messages().agg(F.max("load_id").alias("load"), F.max(own).alias("offset")).first()
        return last.load or 0, 0 if last.offset is None else last.offset + 1

    def publish(self, make_loads: Callable[[int], DataFrame]) -> DataFrame:
        """Append the loads that ``make_loads`` makes from the first free load id on; returns them.

        Their place is recorded before they are written, so a publication that fails leaves a gap and never gives
        two messages the same offset.  Without messages nothing is written.
        """
        load_id, offset = self.position()
        loads = make_loads(load_id + 1)
        size = loads.agg(F.count(F.lit(1)).alias("n"), F.max("load_id").alias("last")).first()
        if size.n:
            self._fs.create(
                self._jpath(f"{self.path}/{RECORD}/{self.topic_partition}-{size.last}-{offset + size.n}"), True
            ).close()
            now = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S+00:00")
            protocol.as_topic_messages(loads, self.topic_partition, offset, now).write.mode("append").parquet(self.path)
        return loads

    def publish_tables(self, history_path: str, population_path: str, fmt: str = "parquet") -> DataFrame:
        """The bootstrap: the regions, stats and age tables as three loads, written together."""
        stats = clean_stats(read_bulletin_feed(self.spark, history_path, fmt))
        people = read_population_feed(self.spark, population_path, fmt)
        regions, age = population.region_population(people), population.age_table(people)
        return self.publish(lambda load_id: protocol.bootstrap_loads(regions, stats, age, load_id))

    def publish_latest(self, latest_path: str, fmt: str = "parquet") -> DataFrame:
        """The daily increment: the cleaned latest-day rows, then the marker that starts a model run."""
        latest = clean_stats(read_bulletin_feed(self.spark, latest_path, fmt))
        return self.publish(lambda load_id: protocol.increment_load(latest, load_id))


def published_loads(messages: DataFrame) -> DataFrame:
    """What a topic holds, one row per load: ``load_no, table_name, closing_key, row_count``.

    ``row_count`` counts the load's row messages; loads are numbered in the order of their ids.
    """
    key = F.col("msg_key")
    marker = key.isin(*protocol.MARKER_KEYS)
    found = messages.groupBy("load_id").agg(
        F.max(F.when(key.isin(*protocol.ROW_KEYS), key)).alias("row_table"),
        F.max(F.when(key == "finish", F.col("msg_value"))).alias("finished"),
        F.max(F.when(marker, key)).alias("closing_key"),
        F.count_if(key.isin(*protocol.ROW_KEYS)).alias("row_count"),
    )
    return found.select(
        F.row_number().over(Window.orderBy("load_id")).alias("load_no"),
        F.coalesce("finished", "row_table").alias("table_name"),
        "closing_key",
        "row_count",
    )
