"""Load bookkeeping: which loads are complete, which apply, and what they build.

A load is the messages sharing ``(topic_partition, load_id)``.  It is complete
once its ``finish`` or ``compute`` marker has arrived together with exactly the
announced number of row messages (valid or not, so one bad row cannot stall a
partition).  Complete loads apply in ``load_id`` order; the first incomplete
load of a partition holds back every later one.

A header load replaces its table's rows for the partition; a load closed by
``compute`` appends stats rows and triggers a model run over the partition's
stats as of that load.

Everything here is a DataFrame computation over messages or over per-load
summaries (one row per load), so it serves both a one-off batch over a topic
and each micro-batch of the streaming ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regioncast.functions import literals
from regioncast.functions.dates import parse_date
from regioncast.operators.forecast import documents_from_fits, expand_horizons, fit_long_series
from regioncast.schemas import FORECAST_METRICS, TABLE_SCHEMAS, WINDOW_DAYS
from regioncast.streaming.protocol import classify

LOAD_KEYS = ["topic_partition", "load_id"]

# Partial per-load summary of some messages; summaries of disjoint message sets merge.
PART_COLUMNS = [
    "header_table", "finish_table", "has_info", "has_compute", "has_marker", "only_stats_rows",
    "rows_received", "rows_valid", "declared_rows", "min_offset", "max_offset",
]


def load_parts(messages: DataFrame, classified: bool = False) -> DataFrame:
    """Per-load summary of a set of (distinct) messages; merge summaries with :func:`merge_parts`.

    ``classified`` says the messages already carry ``is_row`` and ``valid``.
    """
    with_load = messages.where(F.col("load_id").isNotNull())
    m = with_load if classified else classify(with_load)
    key = F.col("msg_key")
    header = literals.parse_header(F.col("msg_value"))
    return m.groupBy(*LOAD_KEYS).agg(
        F.max(F.when(key == "info", header["table"])).alias("header_table"),
        F.max(F.when(key == "finish", F.col("msg_value"))).alias("finish_table"),
        F.bool_or(F.coalesce(key == "info", F.lit(False))).alias("has_info"),
        F.bool_or(F.coalesce(key == "compute", F.lit(False))).alias("has_compute"),
        F.bool_or(F.coalesce(key.isin("finish", "compute"), F.lit(False))).alias("has_marker"),
        F.bool_and(F.when(F.col("is_row"), key == "stats")).alias("only_stats_rows"),
        F.count_if(F.col("is_row")).alias("rows_received"),
        F.count_if(F.col("valid")).alias("rows_valid"),
        F.max(F.when(key.isin("finish", "compute"), F.col("row_count"))).alias("declared_rows"),
        F.min("log_offset").alias("min_offset"),
        F.max("log_offset").alias("max_offset"),
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """Combine partial load summaries into one summary per load."""
    return parts.groupBy(*LOAD_KEYS).agg(
        F.max("header_table").alias("header_table"),
        F.max("finish_table").alias("finish_table"),
        F.bool_or("has_info").alias("has_info"),
        F.bool_or("has_compute").alias("has_compute"),
        F.bool_or("has_marker").alias("has_marker"),
        F.bool_and("only_stats_rows").alias("only_stats_rows"),
        F.sum("rows_received").cast("bigint").alias("rows_received"),
        F.sum("rows_valid").cast("bigint").alias("rows_valid"),
        F.max("declared_rows").alias("declared_rows"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
    )


def load_status(summary: DataFrame) -> DataFrame:
    """Per load: table, kind, row counts, completeness and whether it applies.

    The window runs over per-load rows of one partition, never over messages.
    """
    table_name = F.coalesce(
        F.col("header_table"),
        F.col("finish_table"),
        F.when(F.col("has_compute") | F.coalesce(F.col("only_stats_rows"), F.lit(False)), F.lit("stats")),
    )
    complete = F.coalesce(
        F.col("has_marker") & (F.col("rows_received") == F.col("declared_rows")), F.lit(False)
    )
    first_gap = F.min(F.when(~F.col("complete"), F.col("load_id"))).over(Window.partitionBy("topic_partition"))
    staged = summary.select(
        *LOAD_KEYS,
        table_name.alias("table_name"),
        F.when(F.col("has_info"), F.lit("header")).otherwise(F.lit("increment")).alias("kind"),
        F.col("rows_received").cast("bigint").alias("rows_received"),
        F.col("rows_valid").cast("bigint").alias("rows_valid"),
        F.col("declared_rows").cast("bigint").alias("declared_rows"),
        complete.alias("complete"),
        F.col("has_compute"),
        F.col("min_offset"),
        F.col("max_offset"),
    )
    return staged.withColumn(
        "applied", F.col("complete") & (first_gap.isNull() | (F.col("load_id") < first_gap))
    )


STATUS_COLUMNS = [
    "topic_partition", "load_id", "table_name", "kind", "rows_received", "rows_valid",
    "declared_rows", "complete", "applied",
]


def table_segments(status: DataFrame, table: str) -> DataFrame:
    """Per applied load contributing to ``table``: the header load its rows build on.

    ``base_load`` is the partition's latest applied header load for the table at
    or before the load (null when there is none yet); ``current_base`` is the
    partition's latest one overall.  Rows of a load are in the final table when
    the load's base is the current base.
    """
    is_header = (F.col("kind") == "header") & (F.col("table_name") == table)
    contributes = is_header
    if table == "stats":
        contributes = is_header | ((F.col("kind") == "increment") & F.col("has_compute"))
    applied = status.where(F.col("applied") & contributes)
    upto = Window.partitionBy("topic_partition").orderBy("load_id").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("topic_partition")
    header_id = F.when(is_header, F.col("load_id"))
    return applied.select(
        *LOAD_KEYS,
        "kind",
        "has_compute",
        "declared_rows",
        F.max(header_id).over(upto).alias("base_load"),
        F.max(header_id).over(whole).alias("current_base"),
    )


def current_loads(status: DataFrame, table: str) -> DataFrame:
    """(topic_partition, load_id) of the loads whose rows make up the final ``table``."""
    seg = table_segments(status, table)
    same_base = F.coalesce(F.col("base_load"), F.lit(-1)) == F.coalesce(F.col("current_base"), F.lit(-1))
    return seg.where(same_base).select(*LOAD_KEYS)


def table_rows(rows: DataFrame, status: DataFrame, table: str) -> DataFrame:
    """The final table: valid decoded rows (with load keys) of the loads that make it up."""
    keep = current_loads(status, table)
    return rows.join(keep, LOAD_KEYS, "left_semi").select(*TABLE_SCHEMAS[table].fieldNames())


# ---- retraining ---------------------------------------------------------------

def retrain_runs(status: DataFrame) -> DataFrame:
    """One run per applied compute load with rows: partition, run id and its stats segment."""
    seg = table_segments(status, "stats")
    return seg.where(
        (F.col("kind") == "increment") & F.col("has_compute") & (F.col("declared_rows") > 0)
    ).select("topic_partition", F.col("load_id").alias("run_id"), "base_load")


def stats_with_segments(stats_rows: DataFrame, status: DataFrame) -> DataFrame:
    """Valid stats rows of applied loads, tagged with their segment and parsed date.

    Segments come from the load status, one row per load, so a load that arrives
    late moves the rows after it to another segment without rewriting them.
    """
    dated = stats_rows if "obs_date" in stats_rows.columns else stats_rows.withColumn(
        "obs_date", parse_date(F.col("date"))
    )
    return dated.join(table_segments(status, "stats").select(*LOAD_KEYS, "base_load"), LOAD_KEYS)


def load_dates(stats_rows: DataFrame) -> DataFrame:
    """Earliest and latest valid day of each load's stats rows: one row per load."""
    dated = stats_rows if "obs_date" in stats_rows.columns else stats_rows.withColumn(
        "obs_date", parse_date(F.col("date"))
    )
    return dated.groupBy(*LOAD_KEYS).agg(F.min("obs_date").alias("load_min"), F.max("obs_date").alias("load_max"))


def run_models(stats_rows: DataFrame, status: DataFrame, runs: DataFrame | None = None,
               days: int = WINDOW_DAYS, metrics: list[str] = FORECAST_METRICS,
               dates: DataFrame | None = None) -> DataFrame:
    """Model documents of each run over the partition's stats as of the run's load.

    A run L sees its segment's rows from loads up to L.  Its date bounds are
    running minima/maxima over per-load bounds, and its training rows are found
    by an equi-join on (partition, segment, day) against the run's window days,
    so each row meets only the few runs whose window covers its day.

    ``dates`` gives per-load day bounds (see :func:`load_dates`) when
    ``stats_rows`` has been cut down to the runs' windows; without it the bounds
    come from ``stats_rows`` themselves.
    """
    if runs is None:
        runs = retrain_runs(status)
    rows = stats_with_segments(stats_rows, status)
    seg_key = F.coalesce(F.col("base_load"), F.lit(-1)).alias("segment")
    # Date bounds per contributing load (null when it brought no valid date), then
    # running minima/maxima inside each segment in load order: one row per load.
    per_load = dates if dates is not None else load_dates(rows)
    seg_loads = table_segments(status, "stats").select(*LOAD_KEYS, seg_key).join(per_load, LOAD_KEYS, "left")
    upto = Window.partitionBy("topic_partition", "segment").orderBy("load_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    bounds = seg_loads.select(
        "topic_partition",
        "segment",
        F.col("load_id").alias("run_id"),
        F.min("load_min").over(upto).alias("min_date"),
        F.max("load_max").over(upto).alias("max_date"),
    )
    run_bounds = runs.select("topic_partition", "run_id", seg_key).join(
        bounds, ["topic_partition", "segment", "run_id"]
    ).where(F.col("max_date").isNotNull())
    window_days = run_bounds.select(
        "topic_partition",
        "segment",
        "run_id",
        "min_date",
        "max_date",
        F.explode(F.sequence(F.date_sub("max_date", days - 1), F.col("max_date"))).alias("obs_date"),
    )
    keyed_rows = rows.select(
        "topic_partition", seg_key, "load_id", "obs_date", "region_id", *metrics
    )
    joined = keyed_rows.join(window_days, ["topic_partition", "segment", "obs_date"]).where(
        F.col("load_id") <= F.col("run_id")
    )
    window = joined.select(
        "topic_partition",
        "run_id",
        "region_id",
        F.datediff("obs_date", "min_date").alias("time_passed"),
        *metrics,
    )
    typed = window.select(
        "topic_partition", "run_id", "region_id", "time_passed",
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    long = typed.unpivot(["topic_partition", "run_id", "region_id", "time_passed"], metrics, "name", "y")
    fits = fit_long_series(long, ["topic_partition", "run_id", "region_id", "name"])
    days_per_run = run_bounds.select(
        "topic_partition", "run_id", F.datediff("max_date", "min_date").alias("last_day")
    )
    with_day = fits.join(days_per_run, ["topic_partition", "run_id"])
    return documents_from_fits(with_day, F.col("last_day"), extra=["topic_partition", "run_id"])


def run_curves(models: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast curves of stream-trained models: one row per horizon step."""
    fits = models.select(
        "topic_partition", "run_id", "region_id", "name", "day", "intercept",
        F.col("coefficients")[0].alias("slope"),
    )
    return expand_horizons(fits, F.col("day"), horizon, extra=["topic_partition", "run_id"])
