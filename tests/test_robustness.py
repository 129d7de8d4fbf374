"""Inputs that once gave wrong results: constant series, odd literals, changed files, late loads, repeated runs."""

import pytest
from pyspark.sql import functions as F

from regioncast.functions import literals
from regioncast.operators.forecast import fit_long_series
from regioncast.plans import jobs, landed, landed_jobs
from regioncast.schemas import MESSAGE_SCHEMA, RAW_BULLETIN_SCHEMA, TABLE_SCHEMAS
from regioncast.sources.feeds import CheckedFiles, FeedSchemaError, read_bulletin_feed
from regioncast.streaming import protocol
from regioncast.streaming.ingest import MessageIngest
from tests.conftest import data_root


@pytest.mark.parametrize("constant", ["x", "y"])
def test_constant_series_over_partitions_has_no_slope(spark, constant):
    values = [(1, 851.1 if constant == "x" else float(i), 7.3 if constant == "y" else i * 1.7) for i in range(52)]
    series = spark.createDataFrame(values, "region_id long, time_passed double, y double").repartition(4)
    fit = fit_long_series(series, ["region_id"]).first()
    assert fit.slope == 0.0
    assert fit.intercept == pytest.approx(sum(v[2] for v in values) / 52)


# Made-up literals with well-formed, unknown and malformed escapes.
LITERALS = [
    (r"['C:\users']", None),
    (r"['\x']", None),
    (r"['\u12']", None),
    (r"['\ud83d']", None),
    ("['a']\n", None),
    (r"['a\qb']", ["a\\qb"]),
    (r"['\\u12']", ["\\u12"]),
    (r"['\xe9\101\n', 2]", ["éA\n", "2"]),
]


def test_escapes_are_read_or_refused(spark):
    rows = spark.createDataFrame([(v,) for v, _ in LITERALS], "v string")
    fields = rows.select(F.transform(literals.list_fields(F.col("v")), literals.field_text).alias("f")).collect()
    assert [r.f for r in fields] == [want for _, want in LITERALS]


def test_malformed_headers_are_refused(spark):
    good = literals.header_literal("age", TABLE_SCHEMAS["age"])
    values = [good, good + " or f()", good + "\n", "{'table': 'a', 'cols': ['x']}", "{'table': 'a', 'cols': ['x'], 'dtype': {}}"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    parsed = rows.select(literals.parse_header(F.col("v")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in parsed] == [True, False, False, False, False]


def test_every_landed_file_needs_the_declared_columns(spark, scratch_dir):
    feed = spark.read.schema(RAW_BULLETIN_SCHEMA).parquet(f"{data_root()}/sf0.001/bulletin_latest.parquet").coalesce(1)
    feed.write.parquet(f"{scratch_dir}/feed")
    assert read_bulletin_feed(spark, f"{scratch_dir}/feed").count() == feed.count()
    feed.drop("deaths_total").write.mode("append").parquet(f"{scratch_dir}/feed")
    for _ in range(2):
        with pytest.raises(FeedSchemaError):
            read_bulletin_feed(spark, f"{scratch_dir}/feed")


def test_a_landed_file_is_checked_once(spark, scratch_dir):
    feed, folder = spark.createDataFrame([], RAW_BULLETIN_SCHEMA), f"{scratch_dir}/feed"
    new = lambda: CheckedFiles(spark, RAW_BULLETIN_SCHEMA).new_files([folder]).count()
    feed.repartition(1).write.parquet(folder)
    assert new() == 1
    read_bulletin_feed(spark, folder)
    assert new() == 0
    feed.repartition(1).write.mode("append").parquet(folder)
    assert new() == 1


def _stats(spark, days, value):
    """Made-up stats of one region: one row a day."""
    schema = TABLE_SCHEMAS["stats"]
    rows = []
    for day in days:
        row = {f.name: 0 for f in schema.fields}
        row |= {"date": f"2022-01-{day:02d}T17:00:00", "region_id": 1, "region_name": "a", "lat": 1.0, "long": 2.0}
        row |= {k: v for k, v in row.items()} | {"hospitalized": value * day, "intensive_care": value * day * day}
        rows.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(rows, schema)


def test_load_that_arrives_late_refits_later_runs(spark, scratch_dir):
    first = protocol.table_load(_stats(spark, range(1, 9), 5), "stats", 1).drop("table_name")
    late = protocol.table_load(_stats(spark, range(1, 9), 40), "stats", 2).drop("table_name")
    increment = protocol.increment_load(_stats(spark, [9], 7), 3)
    topic = protocol.as_topic_messages(first.unionByName(late).unionByName(increment), 0, 0, "2022-01-10 00:00:00")
    topic.write.parquet(f"{scratch_dir}/whole")
    topic.where("load_id <> 2").write.parquet(f"{scratch_dir}/parts")

    def models(folder):
        ingest = MessageIngest(spark, f"{scratch_dir}/store-{folder}")
        ingest.run(f"{scratch_dir}/{folder}")
        return sorted(tuple(map(str, r)) for r in ingest.models().collect())

    early = models("parts")
    topic.where("load_id = 2").write.mode("append").parquet(f"{scratch_dir}/parts")
    assert early != models("parts") == models("whole")


def test_a_late_load_can_leave_a_run_without_models(spark, scratch_dir):
    stats = _stats(spark, range(1, 9), 5)
    dated = protocol.table_load(stats, "stats", 1)
    undated = protocol.increment_load(stats.where("date < '2022-01-04'").withColumn("date", F.lit("n/d")), 3)
    empty = protocol.table_load(stats.limit(0), "stats", 2)
    topic, ingest = f"{scratch_dir}/topic", MessageIngest(spark, f"{scratch_dir}/store")
    for offset, load in [(0, dated), (1000, undated), (2000, empty)]:
        protocol.as_topic_messages(load, 0, offset, "2024-01-01 00:00:00").write.mode("append").parquet(topic)
        ingest.run(topic)
        if offset == 1000:
            assert ingest.models().count() == 5
    assert ingest.models().count() == 0
    assert ingest.table("stats").count() == 3
    assert MessageIngest(spark, f"{scratch_dir}/store").models().count() == 0


def test_a_redelivered_message_reads_its_own_bucket_only(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(MessageIngest, "OFFSET_BUCKET", 10)
    ingest = MessageIngest(spark, f"{scratch_dir}/store")
    rows = protocol.as_topic_messages(
        protocol.table_load(landed.history_stats(spark, f"{data_root()}/sf0.001").limit(500), "stats", 1), 0, 0, "2024-01-01 00:00:00"
    )
    rows.write.parquet(f"{scratch_dir}/topic")
    rows = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch_dir}/topic")
    ingest.process_batch(rows.where("log_offset < 501"), 0)
    again = rows.where("log_offset in (0, 501)")
    assert sorted(ingest._stage(again, 1)) == [(0, 0), (0, 50)]
    assert ingest.staged().count() == 502


def test_a_table_is_read_from_the_folders_of_its_own_loads(spark, scratch_dir):
    regions = landed.region_population(spark, f"{data_root()}/sf0.001")
    topic, ingest = f"{scratch_dir}/topic", MessageIngest(spark, f"{scratch_dir}/store", missing=True)
    for load_id in (1, 2):
        load = protocol.table_load(regions.where(F.col("region_id") > load_id), "regions", load_id)
        protocol.as_topic_messages(load, 0, load_id * 1000, "2024-01-01 00:00:00").write.mode("append").parquet(topic)
        ingest.run(topic)
    table = ingest.table("regions")
    assert table.count() == regions.where("region_id > 2").count()
    assert {name.split("stored_in=")[1].split("/")[0] for name in table.inputFiles() if "/tables/" in name} == {"1"}


def test_numbers_that_are_not_finite_are_published_and_stored(spark, scratch_dir):
    odd = [float("nan"), float("inf"), float("-inf"), -0.1, None]
    schema = TABLE_SCHEMAS["regions"]
    rows = spark.createDataFrame([(i, None, "it's", x, 1.0, 1, 2, 3) for i, x in enumerate(odd)], schema)
    topic = f"{scratch_dir}/topic"
    protocol.as_topic_messages(protocol.table_load(rows, "regions", 1), 0, 0, "2024-01-01 00:00:00").write.parquet(topic)
    agreed, plain = (MessageIngest(spark, f"{scratch_dir}/{m}", missing=m) for m in (True, False))
    agreed.run(topic)
    plain.run(topic)
    got = agreed.table("regions")
    assert got.exceptAll(rows).count() == 0 and got.count() == len(odd)
    assert plain.table("regions").count() == 0 and plain.rejects().count() == len(odd)


def test_runs_are_kept_apart_unless_they_are_reruns(spark):
    data_dir = f"{data_root()}/sf0.001"
    store = landed_jobs.store_for(spark, "runs-apart", data_dir)
    landed_jobs._bootstrap(spark, store, data_dir)
    before = store.read_models().select("run_id").distinct().count()
    jobs.compute_models_run(store)
    jobs.compute_models_run(store)
    assert store.read_models().select("run_id").distinct().count() == before + 2
    first = landed_jobs.daily_run(spark, data_dir).first().run_id
    assert landed_jobs.daily_run(spark, data_dir).first().run_id == first


def test_next_load_id_is_unused(spark):
    messages = spark.createDataFrame([(1,), (7,), (None,)], "load_id long")
    assert protocol.next_load_id(messages) == 8
    assert protocol.next_load_id(messages.limit(0)) == 1
