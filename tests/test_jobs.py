"""Store-backed jobs: bootstrap, refresh, daily update and model runs."""

import pyarrow.parquet as pq
import pytest

from regioncast.operators import cleaning, forecast, population
from regioncast.plans import jobs
from regioncast.plans.landed import table_path
from regioncast.sources import feeds
from regioncast.sources.store import TableStore
from tests.compare import spark_rows
from tests.conftest import data_root


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def landed():
    return str(data_root() / "sf0.001")


def _boot(spark, store, landed):
    return jobs.bootstrap_load(
        spark, store, table_path(landed, "bulletin_history"), table_path(landed, "area_population")
    )


def test_bootstrap_stores_the_cleaned_tables(spark, scratch_dir, landed):
    store = TableStore(spark, scratch_dir)
    counts = {r.table_name: r.row_count for r in _boot(spark, store, landed).collect()}
    history = feeds.read_bulletin_feed(spark, table_path(landed, "bulletin_history"))
    pop = feeds.read_population_feed(spark, table_path(landed, "area_population"))
    _same_multiset(store.read("stats"), cleaning.clean_stats(history))
    _same_multiset(store.read("regions"), population.region_population(pop))
    _same_multiset(store.read("age"), population.age_table(pop))
    assert counts == {"stats": history.count(), "regions": store.read("regions").count(), "age": pop.count()}


def test_daily_update_is_idempotent_and_refresh_discards_it(spark, scratch_dir, landed):
    store = TableStore(spark, scratch_dir)
    _boot(spark, store, landed)
    before = store.read("stats").count()
    latest = table_path(landed, "bulletin_latest")
    appended = jobs.daily_update(spark, store, latest)
    n_latest = feeds.read_bulletin_feed(spark, latest).count()
    assert appended.count() == n_latest
    jobs.daily_update(spark, store, latest)
    assert store.read("stats").count() == before + n_latest
    models_before = store.read_models().count()
    assert models_before > 0
    jobs.full_refresh(spark, store, table_path(landed, "bulletin_history"), table_path(landed, "area_population"))
    assert store.read("stats").count() == before
    assert store.read_models().count() == models_before


def test_failed_refresh_keeps_old_tables(spark, scratch_dir, landed, tmp_path):
    store = TableStore(spark, scratch_dir)
    _boot(spark, store, landed)
    generation = store.current_generation()
    broken = pq.read_table(table_path(landed, "bulletin_history")).drop(["note_casi"])
    bad_path = str(tmp_path / "bad_history.parquet")
    pq.write_table(broken, bad_path)
    with pytest.raises(Exception):
        jobs.full_refresh(spark, store, bad_path, table_path(landed, "area_population"))
    assert store.current_generation() == generation
    assert store.read("stats").count() > 0


def test_model_run_rerun_replaces_and_runs_accumulate(spark, scratch_dir, landed):
    store = TableStore(spark, scratch_dir)
    _boot(spark, store, landed)
    first = jobs.compute_models_run(store, run_id=7)
    n = first.count()
    expected = forecast.model_records(store.read("stats"))
    assert spark_rows(first.drop("run_id"), 9)[1] == spark_rows(expected, 9)[1]
    jobs.compute_models_run(store, run_id=7)
    assert store.read_models().count() == n
    jobs.compute_models_run(store, run_id=8)
    assert store.read_models().count() == 2 * n


def test_daily_run_on_empty_feed_writes_nothing(spark, scratch_dir, landed, tmp_path):
    store = TableStore(spark, scratch_dir)
    _boot(spark, store, landed)
    empty = pq.read_table(table_path(landed, "bulletin_latest")).slice(0, 0)
    empty_path = str(tmp_path / "empty_latest.parquet")
    pq.write_table(empty, empty_path)
    assert jobs.daily_run(spark, store, empty_path).count() == 0
    assert store.read_models().count() == 0


def test_daily_run_rerun_is_idempotent(spark, scratch_dir, landed):
    store = TableStore(spark, scratch_dir)
    _boot(spark, store, landed)
    latest = table_path(landed, "bulletin_latest")
    run = jobs.daily_run(spark, store, latest)
    n_models = run.count()
    history = cleaning.clean_stats(feeds.read_bulletin_feed(spark, table_path(landed, "bulletin_history")))
    appended = cleaning.clean_stats(feeds.read_bulletin_feed(spark, latest))
    expected = forecast.model_records(history.unionByName(appended))
    assert spark_rows(run.drop("run_id"), 9)[1] == spark_rows(expected, 9)[1]
    n_stats = store.read("stats").count()
    jobs.daily_run(spark, store, latest)
    assert store.read_models().count() == n_models
    assert store.read("stats").count() == n_stats


def test_sql_query_binds_parameters(spark, scratch_dir, landed):
    store = TableStore(spark, scratch_dir)
    _boot(spark, store, landed)
    out = jobs.sql_query(spark, store, "SELECT count(*) AS n FROM stats WHERE region_id = :r", {"r": 3})
    assert out.first().n == store.read("stats").where("region_id = 3").count()
