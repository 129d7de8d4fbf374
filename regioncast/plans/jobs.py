"""Batch jobs over the table store: bootstrap, refresh, daily update and model runs.

Each job validates its raw input before writing anything, writes through the
store's overwrite-per-folder layout (so a retry rewrites instead of duplicating)
and returns a lazy DataFrame of what it stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regioncast.operators import cleaning, forecast, population
from regioncast.sources import feeds
from regioncast.sources.store import TableStore, stable_id

COUNT_SCHEMA = "table_name string, row_count bigint"


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(t, int(n)) for t, n in counts.items()], COUNT_SCHEMA)


def build_tables(history: DataFrame, population_feed: DataFrame) -> dict[str, DataFrame]:
    """The three stored tables from the raw feeds; raw layout errors raise here, before any write."""
    return {
        "regions": population.region_population(population_feed),
        "stats": cleaning.clean_stats(history),
        "age": population.age_table(population_feed),
    }


def bootstrap_load(
    spark: SparkSession, store: TableStore, history_path: str, population_path: str, fmt: str = "parquet"
) -> DataFrame:
    """Build stats, regions and age from the raw feeds, replacing earlier contents.

    Model documents are never touched.  Returns (table_name, row_count) per table.
    """
    tables = build_tables(
        feeds.read_bulletin_feed(spark, history_path, fmt),
        feeds.read_population_feed(spark, population_path, fmt),
    )
    return _counts_frame(spark, store.replace_tables(tables))


def full_refresh(
    spark: SparkSession, store: TableStore, history_path: str, population_path: str, fmt: str = "parquet"
) -> DataFrame:
    """Discard the stored stats, regions and age tables and rebuild all three together.

    Runs only when called.  The three new tables become visible at once; if the
    raw feeds are malformed nothing is written and the old tables stay current.
    """
    return bootstrap_load(spark, store, history_path, population_path, fmt)


def feed_tag(spark: SparkSession, path: str) -> str:
    """Identity of a landed feed file or folder: its files' names, sizes and times."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return f"feed-{stable_id(*sorted(parts)):016x}"


def compute_models_run(store: TableStore, run_id: int | None = None) -> DataFrame:
    """Fit every region and metric over the stored stats and store the run's documents.

    Without a ``run_id`` every call is a run of its own, also over unchanged stats.
    A given id replaces an earlier run of that id, so a retry adds nothing twice.
    """
    if run_id is None:
        run_id = stable_id(uuid.uuid4().hex)
    stats = store.read("stats", keep_partitions=True).drop("batch")
    store.write_models(forecast.model_records(stats), run_id)
    return store.read_run(run_id)


def daily_update(
    spark: SparkSession,
    store: TableStore,
    latest_path: str,
    fmt: str = "parquet",
    retrain: bool = True,
) -> DataFrame:
    """Clean the latest-day feed and append it to stats; then refit if rows were added.

    The append is tagged by the feed file's identity, so rerunning on the same
    file rewrites the same batch.  An empty feed appends nothing and starts no
    model run.  Returns the appended rows.
    """
    tag = feed_tag(spark, latest_path)
    cleaned = cleaning.clean_stats(feeds.read_bulletin_feed(spark, latest_path, fmt))
    appended = store.append("stats", cleaned, tag)
    if appended > 0 and retrain:
        compute_models_run(store, stable_id(tag))
    return store.read("stats", keep_partitions=True).where(F.col("batch") == tag).select(
        *cleaned.columns
    )


def daily_run(
    spark: SparkSession, store: TableStore, latest_path: str, fmt: str = "parquet", run_id: int | None = None
) -> DataFrame:
    """The scheduled run: append the latest-day feed, refit, store and return the run's models.

    The run id comes from the feed's identity unless it is given, so a rerun after a failure adds
    neither stats rows nor documents twice.  An empty feed returns no rows.
    """
    tag = feed_tag(spark, latest_path)
    cleaned = cleaning.clean_stats(feeds.read_bulletin_feed(spark, latest_path, fmt))
    appended = store.append("stats", cleaned, tag)
    if appended == 0:
        return store.read_models().limit(0)
    return compute_models_run(store, stable_id(tag) if run_id is None else run_id)


def sql_query(spark: SparkSession, store: TableStore, sql: str, args: dict | None = None) -> DataFrame:
    """Run caller-supplied parameterised SQL over the stored stats, regions and age.

    Parameters are bound by Spark (``:name`` markers), never pasted into the text.
    """
    for table in TableStore.TABLES:
        store.read(table).createOrReplaceTempView(table)
    return spark.sql(sql, args=args or {})
