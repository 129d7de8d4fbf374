"""Shape stats rows into the training window and the per-series long form.

Window, day zero and forecast origin are global: they come from the earliest and
latest valid date of the whole table, not of each region.  Both bounds are one
aggregate over the date column, used through scalar subqueries, so the table is
scanned once for the bounds and once for the rows, with no join and no
collect to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regioncast.functions.dates import parse_date
from regioncast.schemas import FORECAST_METRICS, WINDOW_DAYS


def select_metrics(stats: DataFrame, metrics: list[str] = FORECAST_METRICS) -> DataFrame:
    """Date text, region and the forecast metrics of every stats row."""
    return stats.select("date", "region_id", *metrics)


def with_obs_date(stats: DataFrame) -> DataFrame:
    """Add ``obs_date``: the calendar date of the date text, null when not a date.

    Stats read from the table store already carry ``obs_date`` as their partition
    column (derived by the same rule); it is kept, so date filters prune folders.
    """
    if "obs_date" in stats.columns:
        return stats
    return stats.withColumn("obs_date", parse_date(F.col("date")))


def _with_dates(stats: DataFrame, *columns: str) -> DataFrame:
    keep = [*columns, "obs_date"] if "obs_date" in stats.columns else list(columns)
    return with_obs_date(stats.select(*keep))


def parse_dates(stats: DataFrame) -> DataFrame:
    """date text, region_id and its parsed obs_date, one row per stats row."""
    return _with_dates(stats, "date", "region_id").select("date", "region_id", "obs_date")


def date_bounds(stats: DataFrame) -> DataFrame:
    """One row: the earliest and latest valid date over the whole table."""
    dated = _with_dates(stats, "date")
    return dated.agg(F.min("obs_date").alias("min_date"), F.max("obs_date").alias("max_date"))


def _bound(stats: DataFrame, which: str) -> Column:
    return date_bounds(stats).select(which).scalar()


def last_day(stats: DataFrame) -> DataFrame:
    """One row: days from the earliest to the latest valid date, the shared origin."""
    return date_bounds(stats).select(
        F.datediff(F.col("max_date"), F.col("min_date")).alias("last_day")
    )


def last_day_value(stats: DataFrame) -> Column:
    """The shared forecast origin as a scalar-subquery column."""
    return last_day(stats).select("last_day").scalar()


def day_index(stats: DataFrame) -> DataFrame:
    """region_id, obs_date and time_passed: days since the table's earliest date."""
    dated = _with_dates(stats, "region_id", "date")
    return dated.select(
        "region_id",
        "obs_date",
        F.datediff(F.col("obs_date"), _bound(stats, "min_date")).alias("time_passed"),
    )


def trailing_window(
    stats: DataFrame, days: int = WINDOW_DAYS, metrics: list[str] = FORECAST_METRICS
) -> DataFrame:
    """Rows of the last ``days`` calendar days of the whole table, with day index.

    Rows with an invalid date are left out; repeats and same-day revisions stay.
    """
    dated = _with_dates(stats, "date", "region_id", *metrics)
    cutoff = F.date_sub(_bound(stats, "max_date"), days - 1)
    return dated.where(F.col("obs_date") >= cutoff).select(
        "date",
        "region_id",
        "obs_date",
        F.datediff(F.col("obs_date"), _bound(stats, "min_date")).alias("time_passed"),
        *metrics,
    )


def active_regions(stats: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Regions with at least one row in the training window: the ones that get models."""
    return trailing_window(stats, days, metrics=[]).select("region_id").distinct()


def region_series(stats: DataFrame, region_id: int = 3, days: int = WINDOW_DAYS) -> DataFrame:
    """Training rows of one region; the window bounds stay those of the whole table."""
    return trailing_window(stats, days).where(F.col("region_id") == F.lit(region_id))


def to_long(window: DataFrame, metrics: list[str] = FORECAST_METRICS) -> DataFrame:
    """One row per window row and metric: region_id, name, time_passed, y (double)."""
    typed = window.select(
        "region_id", "time_passed", *[F.col(m).cast("double").alias(m) for m in metrics]
    )
    return typed.unpivot(["region_id", "time_passed"], metrics, "name", "y").select(
        "region_id", "name", "time_passed", "y"
    )


def metric_series(stats: DataFrame, days: int = WINDOW_DAYS, metrics: list[str] = FORECAST_METRICS) -> DataFrame:
    """The training window reshaped into one long series per region and metric."""
    return to_long(trailing_window(stats, days, metrics), metrics)


def feature_vector(stats: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Each window row's day index wrapped as the one-element regression feature."""
    return trailing_window(stats, days, metrics=[]).select(
        "region_id", "time_passed", F.array(F.col("time_passed").cast("double")).alias("features")
    )
