"""The command line drives the same jobs."""

from regioncast.__main__ import main
from regioncast.sources.store import TableStore
from tests.conftest import data_root


def test_bootstrap_daily_run_and_forecast(spark, scratch_dir):
    landed = data_root() / "sf0.001"
    store = f"{scratch_dir}/store"
    main(["bootstrap", "--store", store, "--history", str(landed / "bulletin_history.parquet"),
          "--population", str(landed / "area_population.parquet")])
    main(["daily-run", "--store", store, "--latest", str(landed / "bulletin_latest.parquet")])
    main(["forecast", "--store", store, "--out", f"{scratch_dir}/forecast"])
    assert TableStore(spark, store).read_models().count() > 0
    assert spark.read.parquet(f"{scratch_dir}/forecast").count() > 0


def test_ingest_drains_the_topic(spark, scratch_dir):
    from regioncast.streaming.ingest import MessageIngest

    topic = str(data_root() / "sf0.001" / "feed_messages.parquet")
    main(["ingest", "--store", f"{scratch_dir}/stream", "--topic", topic])
    ingest = MessageIngest(spark, f"{scratch_dir}/stream")
    assert ingest.table("stats").count() > 0
    assert ingest.models().count() > 0
