"""The batch jobs run end to end over a landed folder, each on its own table store.

The store lives under the cluster's shared folder (``spark.regioncast.store.root``
or ``spark.checkpoint.dir``), one store per job and landed folder, so these
functions can be rerun: every write is keyed and rewrites its own folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from regioncast.plans import jobs
from regioncast.plans.landed import table_path
from regioncast.sources.store import TableStore, default_store_root, stable_id


def store_for(spark: SparkSession, job: str, data_dir: str) -> TableStore:
    return TableStore(spark, default_store_root(spark, f"{job}-{stable_id(data_dir):016x}"))


def _bootstrap(spark: SparkSession, store: TableStore, data_dir: str) -> DataFrame:
    return jobs.bootstrap_load(
        spark, store, table_path(data_dir, "bulletin_history"), table_path(data_dir, "area_population")
    )


def bootstrap_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stats, regions and age from the raw feeds; rows written per table."""
    return _bootstrap(spark, store_for(spark, "bootstrap_load", data_dir), data_dir)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three tables over a store that already holds a daily append."""
    store = store_for(spark, "full_refresh", data_dir)
    _bootstrap(spark, store, data_dir)
    jobs.daily_update(spark, store, table_path(data_dir, "bulletin_latest"), retrain=False)
    return jobs.full_refresh(
        spark, store, table_path(data_dir, "bulletin_history"), table_path(data_dir, "area_population")
    )


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned latest-day feed to freshly bootstrapped stats; the appended rows."""
    store = store_for(spark, "daily_update", data_dir)
    _bootstrap(spark, store, data_dir)
    return jobs.daily_update(spark, store, table_path(data_dir, "bulletin_latest"))


def compute_models_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model run over history plus the latest-day feed; the run's documents."""
    store = store_for(spark, "compute_models_run", data_dir)
    _bootstrap(spark, store, data_dir)
    jobs.daily_update(spark, store, table_path(data_dir, "bulletin_latest"), retrain=False)
    return jobs.compute_models_run(store)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run after a bootstrap: append the latest day, refit, return the run."""
    store = store_for(spark, "daily_run", data_dir)
    _bootstrap(spark, store, data_dir)
    return jobs.daily_run(spark, store, table_path(data_dir, "bulletin_latest"))


REGION_SUMMARY_SQL = """
WITH per_region AS (
  SELECT region_id, count(*) AS stats_rows, max(date) AS last_date_text, max(total_cases) AS max_total_cases
  FROM stats
  WHERE region_id >= :min_region
  GROUP BY region_id
),
population AS (
  SELECT region_id, max(population) AS population FROM regions GROUP BY region_id
)
SELECT p.region_id, p.stats_rows, p.last_date_text, p.max_total_cases, r.population
FROM per_region p LEFT JOIN population r ON p.region_id = r.region_id
"""


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A parameterised SQL report over the stored tables: rows, last date and population per region."""
    store = store_for(spark, "sql_query", data_dir)
    _bootstrap(spark, store, data_dir)
    return jobs.sql_query(spark, store, REGION_SUMMARY_SQL, {"min_region": 0})


def model_runs_with_fixed_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two refits and a repeated daily run under given ids, on a store of their own; all its documents."""
    store = store_for(spark, f"model_runs-{uuid.uuid4().hex}", data_dir)
    latest = table_path(data_dir, "bulletin_latest")
    _bootstrap(spark, store, data_dir)
    jobs.compute_models_run(store, run_id=1)
    jobs.daily_run(spark, store, latest, run_id=2)
    jobs.compute_models_run(store, run_id=3)
    jobs.daily_run(spark, store, latest, run_id=2)
    return store.read_models()
