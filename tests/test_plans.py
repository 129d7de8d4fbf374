"""Plan shape: pruned scans, no Python UDFs, no joins in the forecast, pruned day folders."""

from regioncast.plans import jobs, landed
from regioncast.operators import forecast
from regioncast.sources.store import TableStore
from regioncast.sources.topic import from_kafka_records, to_kafka_records
from regioncast.schemas import MESSAGE_SCHEMA
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_plan_prunes_columns_and_stays_in_the_jvm(spark):
    df = landed.forecast_all_series(spark, str(data_root() / "sf0.001"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Join" not in plan
    assert "note" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_model_run_prunes_old_day_folders(spark, scratch_dir):
    data_dir = str(data_root() / "sf0.001")
    store = TableStore(spark, scratch_dir)
    jobs.bootstrap_load(
        spark, store, f"{data_dir}/bulletin_history.parquet", f"{data_dir}/area_population.parquet"
    )
    stats = store.read("stats", keep_partitions=True).drop("batch")
    df = forecast.model_records(stats)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(obs_date" in plan


def test_kafka_records_round_trip(spark):
    # Made-up topic messages, mapped to Kafka records and back.
    msgs = spark.createDataFrame(
        [(0, 5, None, "stats", "[1, 2]", 7, None), (3, 9, None, "finish", "age", 8, 120)], MESSAGE_SCHEMA
    )
    records = to_kafka_records(msgs).selectExpr(
        "cast(key as binary) key", "cast(value as binary) value", "partition",
        "cast(null as bigint) + 0 as offset", "cast(null as timestamp) timestamp", "headers",
    )
    records = records.drop("offset").join(msgs.selectExpr("topic_partition as partition", "log_offset as offset"), "partition")
    back = from_kafka_records(records).drop("sent_at")
    want = msgs.drop("sent_at")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
