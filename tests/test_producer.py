"""The producer's programs: what they publish, and what a separate consumer makes of it."""

import pytest

from regioncast.__main__ import main
from regioncast.operators import population
from regioncast.plans import landed, landed_stream
from regioncast.schemas import RAW_BULLETIN_SCHEMA
from regioncast.sources.feeds import FeedSchemaError
from regioncast.streaming.ingest import MessageIngest
from regioncast.streaming.producer import TopicProducer
from tests.conftest import data_root


def _same(got, want):
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_separate_consumer_stores_the_published_tables(spark, scratch_dir, folder):
    data_dir, topic = f"{data_root()}/{folder}", f"{scratch_dir}/topic"
    main(["publish-tables", "--topic", topic, "--history", f"{data_dir}/bulletin_history.parquet",
          "--population", f"{data_dir}/area_population.parquet"])
    main(["publish-latest", "--topic", topic, "--latest", f"{data_dir}/bulletin_latest.parquet"])
    main(["ingest", "--store", f"{scratch_dir}/store", "--topic", topic, "--missing"])
    ingest = MessageIngest(spark, f"{scratch_dir}/store", missing=True)
    people = landed.population_feed(spark, data_dir)
    assert _same(ingest.table("stats"), landed.daily_increment(spark, data_dir))
    assert _same(ingest.table("regions"), population.region_population(people))
    assert _same(ingest.table("age"), population.age_table(people))


def test_loads_of_the_topic(spark):
    data_dir = f"{data_root()}/sf0.001"
    got = [tuple(row) for row in landed_stream.run_producer(spark, data_dir).orderBy("load_no").collect()]
    people = landed.population_feed(spark, data_dir)
    counts = [df.count() for df in (population.region_population(people), landed.history_stats(spark, data_dir),
                                    people, landed.latest_feed(spark, data_dir))]
    tables, keys = ["regions", "stats", "age", "stats"], ["finish"] * 3 + ["compute"]
    assert got == list(zip([1, 2, 3, 4], tables, keys, counts))


def test_the_producer_finds_its_place_without_reading_the_topic(spark, scratch_dir, monkeypatch):
    latest = f"{data_root()}/sf0.001/bulletin_latest.parquet"
    producer = TopicProducer(spark, f"{scratch_dir}/topic")
    assert producer.position() == (0, 0)
    sent = producer.publish_latest(latest).count()
    known = producer.messages()
    assert (known.count(), known.select("log_offset").distinct().count()) == (sent, sent)
    monkeypatch.setattr(TopicProducer, "messages", None)
    assert TopicProducer(spark, producer.path).position() == (1, sent)


def test_nothing_is_published_without_rows_or_with_a_column_missing(spark, scratch_dir):
    data_dir, topic = f"{data_root()}/sf0.001", f"{scratch_dir}/topic"
    spark.createDataFrame([], RAW_BULLETIN_SCHEMA).write.parquet(f"{scratch_dir}/none")
    main(["publish-latest", "--topic", topic, "--latest", f"{scratch_dir}/none"])
    history = spark.read.parquet(f"{data_dir}/bulletin_history.parquet").drop("note")
    history.write.parquet(f"{scratch_dir}/short")
    with pytest.raises(FeedSchemaError):
        main(["publish-tables", "--topic", topic, "--history", f"{scratch_dir}/short",
              "--population", f"{data_dir}/area_population.parquet"])
    assert TopicProducer(spark, topic).messages().count() == 0
