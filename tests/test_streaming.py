"""The foreachBatch ingest: batch splits, restarts and replays change nothing."""

import os

import pyarrow.parquet as pq
import pytest

from regioncast.streaming import loads, protocol
from regioncast.streaming.ingest import MessageIngest
from regioncast.streaming.files import BulletinFileStream
from regioncast.operators.cleaning import clean_stats
from regioncast.sources import feeds
from regioncast.sources.store import TableStore
from tests.compare import spark_rows
from tests.conftest import data_root


def _split_topic(folder, out_dir, pieces):
    """Land the topic as several files; later files hold earlier offsets of some loads."""
    table = pq.read_table(str(data_root() / folder / "feed_messages.parquet"))
    n = table.num_rows
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(pieces)]
    # Swap two neighbours so a marker can land before the rows it closes.
    chunks[1], chunks[2] = chunks[2], chunks[1]
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        paths.append(p)
    return chunks, paths


def _batch_truth(spark, folder):
    msgs = protocol.distinct_messages(spark.read.parquet(str(data_root() / folder / "feed_messages.parquet")))
    status = loads.load_status(loads.merge_parts(loads.load_parts(msgs)))
    tables = {}
    for t in ("stats", "regions", "age"):
        rows = protocol.decoded_table_rows(msgs, t, extra=loads.LOAD_KEYS)
        tables[t] = spark_rows(loads.table_rows(rows, status, t))[1]
    stats_rows = protocol.decoded_table_rows(msgs, "stats", extra=loads.LOAD_KEYS)
    models = spark_rows(loads.run_models(stats_rows, status), 9)[1]
    return tables, spark_rows(status.select(*loads.STATUS_COLUMNS))[1], models


def _stream_state(ingest):
    tables = {t: spark_rows(ingest.table(t))[1] for t in ("stats", "regions", "age")}
    return tables, spark_rows(ingest.load_status())[1], spark_rows(ingest.models(), 9)[1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_with_restart_equals_batch(spark, scratch_dir, folder):
    topic = os.path.join(scratch_dir, "topic")
    chunks, paths = _split_topic(folder, topic, 5)
    for c, p in list(zip(chunks, paths))[:3]:
        pq.write_table(c, p)
    ingest = MessageIngest(spark, os.path.join(scratch_dir, "store"))
    ingest.run(topic, available_now=True, max_files_per_trigger=1)
    for c, p in list(zip(chunks, paths))[3:]:
        pq.write_table(c, p)
    # A new ingest object over the same store resumes from the saved progress.
    resumed = MessageIngest(spark, os.path.join(scratch_dir, "store"))
    resumed.run(topic, available_now=True, max_files_per_trigger=2)
    tables, status, models = _batch_truth(spark, folder)
    got_tables, got_status, got_models = _stream_state(resumed)
    assert got_tables == tables
    assert got_status == status
    assert got_models == models
    staged = resumed.staged()
    assert staged.count() == staged.dropDuplicates(["topic_partition", "log_offset"]).count()
    rejects = resumed.rejects()
    assert rejects.count() == rejects.dropDuplicates(["topic_partition", "log_offset"]).count()


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    chunks, paths = _split_topic("sf0.001", topic, 3)
    for c, p in zip(chunks, paths):
        pq.write_table(c, p)
    ingest = MessageIngest(spark, os.path.join(scratch_dir, "store"))
    ingest.run(topic, available_now=True, max_files_per_trigger=1)
    before = _stream_state(ingest)
    n_rejects = ingest.rejects().count()
    last = spark.read.parquet(paths[-1])
    ingest.process_batch(last, 2)
    assert _stream_state(ingest) == before
    assert ingest.rejects().count() == n_rejects


def test_file_stream_appends_each_file_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    latest = pq.read_table(str(data_root() / "odd" / "bulletin_latest.parquet"))
    half = latest.num_rows // 2
    pq.write_table(latest.slice(0, half), os.path.join(landing, "day-1.parquet"))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    BulletinFileStream(store).run(landing)
    pq.write_table(latest.slice(half), os.path.join(landing, "day-2.parquet"))
    stream = BulletinFileStream(store)
    stream.run(landing)
    stream.run(landing)
    want = clean_stats(feeds.read_bulletin_feed(spark, str(data_root() / "odd" / "bulletin_latest.parquet")))
    got = stream.appended()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_snapshots_and_small_staging_buckets_change_nothing(spark, scratch_dir, monkeypatch):
    import regioncast.streaming.ingest as ingest_module

    monkeypatch.setattr(ingest_module, "SNAPSHOT_EVERY", 2)
    monkeypatch.setattr(MessageIngest, "OFFSET_BUCKET", 40)
    topic = os.path.join(scratch_dir, "topic")
    chunks, paths = _split_topic("sf0.001", topic, 6)
    for c, p in zip(chunks, paths):
        pq.write_table(c, p)
    ingest = MessageIngest(spark, os.path.join(scratch_dir, "store"))
    ingest.run(topic, available_now=True, max_files_per_trigger=1)
    assert os.path.isdir(os.path.join(scratch_dir, "store", "load_parts_snapshots", "batch_id=4"))
    tables, status, models = _batch_truth(spark, "sf0.001")
    assert _stream_state(ingest) == (tables, status, models)


def test_bootstrap_through_the_topic_stores_the_tables(spark, scratch_dir):
    from regioncast.operators import population
    from regioncast.plans import landed

    data_dir = str(data_root() / "sf0.01")
    pop = landed.population_feed(spark, data_dir)
    tables = {
        "regions": population.region_population(pop),
        "stats": landed.history_stats(spark, data_dir),
        "age": population.age_table(pop),
    }
    published = protocol.bootstrap_loads(tables["regions"], tables["stats"], tables["age"])
    topic = os.path.join(scratch_dir, "topic")
    protocol.as_topic_messages(published, 0, 0, "2024-01-01 00:00:00").write.parquet(topic)
    ingest = MessageIngest(spark, os.path.join(scratch_dir, "store"), missing=True)
    ingest.run(topic)
    for name, want in tables.items():
        got = ingest.table(name)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert ingest.models().count() == 0
    assert ingest.rejects().count() == 0


def test_file_stream_rejects_a_file_with_other_columns(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    latest = pq.read_table(str(data_root() / "sf0.001" / "bulletin_latest.parquet"))
    pq.write_table(latest.drop(["note"]), os.path.join(landing, "day-1.parquet"))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    with pytest.raises(Exception):
        BulletinFileStream(store).run(landing)
    assert store.current_generation() is None
