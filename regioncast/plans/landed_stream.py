"""Message-protocol and streaming queries over a landed folder.

The landed ``feed_messages`` dataset is the topic: one row per delivered message
with its partition and offset.  Streaming queries consume it with the ingest of
:mod:`regioncast.streaming.ingest` into a store under the shared folder, so a
rerun resumes from the saved progress and returns the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.__main__ import main
from regioncast.operators import cleaning, population
from regioncast.plans.landed import history_stats, latest_feed, population_feed, table_path
from regioncast.schemas import STATS_SCHEMA
from regioncast.sources.store import TableStore, default_store_root, stable_id
from regioncast.functions.literals import encode_list
from regioncast.streaming import loads, protocol
from regioncast.streaming.files import BulletinFileStream
from regioncast.streaming.ingest import MessageIngest
from regioncast.streaming.producer import TopicProducer, published_loads


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "feed_messages"))


def _root(spark: SparkSession, job: str, data_dir: str) -> str:
    return default_store_root(spark, f"{job}-{stable_id(data_dir):016x}")


def ingested(spark: SparkSession, data_dir: str) -> MessageIngest:
    """The topic consumed (or resumed) into this landed folder's stream store."""
    ingest = MessageIngest(spark, _root(spark, "stream", data_dir))
    ingest.run(table_path(data_dir, "feed_messages"), available_now=True)
    return ingest


# ---- message decoding (batch over the topic) ----------------------------------

def header_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and Spark types announced by every table header message."""
    return protocol.header_schemas(_messages(spark, data_dir))


def decode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stats row messages decoded into typed 22-column rows, with a validity flag."""
    return protocol.decode_rows(_messages(spark, data_dir), "stats")


def stream_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid row messages routed to the table their key names, fields as text."""
    return protocol.route_rows(_messages(spark, data_dir))


def encode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stats row as the list literal its row message carries."""
    stats = history_stats(spark, data_dir)
    return stats.select("region_id", "date", encode_list(STATS_SCHEMA).alias("msg_value"))


# ---- publishing --------------------------------------------------------------

def _published(spark: SparkSession, job: str, data_dir: str, messages: DataFrame) -> DataFrame:
    """Write published messages to a landing folder and read them back."""
    path = f"{_root(spark, job, data_dir)}/landing"
    messages.write.mode("overwrite").parquet(path)
    return spark.read.schema(messages.schema).parquet(path)


def _bootstrap_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    pop = population_feed(spark, data_dir)
    return protocol.bootstrap_loads(
        population.region_population(pop), history_stats(spark, data_dir), population.age_table(pop)
    )


def publish_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regions, stats and age loads: header, one message per row, finish marker."""
    return _published(spark, "publish_bootstrap", data_dir, _bootstrap_messages(spark, data_dir))


def publish_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned latest-day rows as stats messages, closed by a compute marker."""
    latest = cleaning.clean_stats(latest_feed(spark, data_dir))
    load_id = protocol.next_load_id(_messages(spark, data_dir))
    return _published(spark, "publish_increment", data_dir, protocol.increment_load(latest, load_id))


# ---- streaming ingest ----------------------------------------------------------

def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered message once, as the stream staged it."""
    return ingested(spark, data_dir).staged()


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).rejects()


def stream_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).load_status()


def stream_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).table("stats")


def stream_regions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).table("regions")


def stream_age_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).table("age")


def _table_counts(spark: SparkSession, ingest: MessageIngest) -> DataFrame:
    counts = [
        ingest.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in ("stats", "regions", "age")
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the three tables; rows stored per table."""
    return _table_counts(spark, ingested(spark, data_dir))


def stream_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model documents of every run triggered by a compute marker in the stream."""
    return ingested(spark, data_dir).models()


def stream_forecast_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-point curves of every stream-trained model."""
    return loads.run_curves(ingested(spark, data_dir).models())


def bootstrap_through_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bootstrap loads into a fresh topic, consume it and store the tables."""
    root = _root(spark, "bootstrap_through_topic", data_dir)
    published = _published(spark, "bootstrap_through_topic", data_dir, _bootstrap_messages(spark, data_dir))
    topic = f"{root}/topic"
    protocol.as_topic_messages(published, 0, 0, "1970-01-01 00:00:00").write.mode("overwrite").parquet(topic)
    ingest = MessageIngest(spark, f"{root}/consumer", missing=True)
    ingest.run(topic, available_now=True)
    return _table_counts(spark, ingest)


def daily_run_through_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a topic of its own, publish the latest day into it and return the model run that this starts."""
    root = _root(spark, f"daily_run_through_topic-{uuid.uuid4().hex}", data_dir)
    producer, ingest = TopicProducer(spark, f"{root}/topic"), MessageIngest(spark, f"{root}/consumer", missing=True)
    producer.publish_tables(table_path(data_dir, "bulletin_history"), table_path(data_dir, "area_population"))
    ingest.run(producer.path, available_now=True)
    producer.publish_latest(table_path(data_dir, "bulletin_latest"))
    ingest.run(producer.path, available_now=True)
    return ingest.models().where(F.col("run_id") == producer.position()[0]).drop("topic_partition")


def run_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the producer from the command line, for the tables and then for the latest day; the topic's loads."""
    topic = f"{_root(spark, f'run_producer-{uuid.uuid4().hex}', data_dir)}/topic"
    main(["publish-tables", "--topic", topic, "--history", table_path(data_dir, "bulletin_history"),
          "--population", table_path(data_dir, "area_population")])
    main(["publish-latest", "--topic", topic, "--latest", table_path(data_dir, "bulletin_latest")])
    return published_loads(TopicProducer(spark, topic).messages())


def file_stream_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed latest-day bulletin files picked up as a stream, cleaned and appended to stats."""
    store = TableStore(spark, _root(spark, "file_stream_bulletins", data_dir))
    stream = BulletinFileStream(store)
    stream.run(table_path(data_dir, "bulletin_latest"), available_now=True)
    return stream.appended()
