"""Queries over a landed folder.

A landed folder holds one Parquet dataset per raw table, named
``<table>.parquet``: ``bulletin_history``, ``bulletin_latest``,
``area_population``, ``feed_messages`` and ``model_docs``.  Every function here
takes ``(spark, data_dir)`` and returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regioncast.operators import cleaning, forecast, outlook, population, series
from regioncast.sources import feeds


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def history_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_bulletin_feed(spark, table_path(data_dir, "bulletin_history"))


def latest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_bulletin_feed(spark, table_path(data_dir, "bulletin_latest"))


def population_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_population_feed(spark, table_path(data_dir, "area_population"))


def model_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "model_docs"))


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_stats(history_feed(spark, data_dir))


# ---- raw feeds and cleaning -------------------------------------------------

def read_bulletin_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history bulletin feed as landed, with its declared 30-column schema."""
    return history_feed(spark, data_dir)


def read_population_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population feed with its twelve columns named by position."""
    return population_feed(spark, data_dir)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """History feed without the eight unused columns."""
    return cleaning.drop_columns(history_feed(spark, data_dir))


def rename_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept history columns under their stats names."""
    return cleaning.rename_by_position(cleaning.drop_columns(history_feed(spark, data_dir)))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed history rows with every missing value replaced by zero."""
    return cleaning.fill_missing(rename_by_position(spark, data_dir))


def round_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed (unfilled) history rows with counts rounded half to even."""
    return cleaning.round_counts(rename_by_position(spark, data_dir))


def clean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stats fact table built from the history feed."""
    return history_stats(spark, data_dir)


def age_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population by region and age group."""
    return population.age_table(population_feed(spark, data_dir))


def region_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regions table: population summed over age groups."""
    return population.region_population(population_feed(spark, data_dir))


def daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned history plus cleaned latest-day rows, duplicates kept."""
    latest = cleaning.clean_stats(latest_feed(spark, data_dir))
    return history_stats(spark, data_dir).unionByName(latest)


# ---- training window --------------------------------------------------------

def select_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.select_metrics(history_stats(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.parse_dates(history_stats(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.date_bounds(history_stats(spark, data_dir))


def day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.day_index(history_stats(spark, data_dir))


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.trailing_window(history_stats(spark, data_dir))


def active_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.active_regions(history_stats(spark, data_dir))


def last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.last_day(history_stats(spark, data_dir))


def region_series(spark: SparkSession, data_dir: str, region_id: int = 3) -> DataFrame:
    return series.region_series(history_stats(spark, data_dir), region_id)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.metric_series(history_stats(spark, data_dir))


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.feature_vector(history_stats(spark, data_dir))


# ---- fits and forecasts -----------------------------------------------------

def fit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.fit_trend(history_stats(spark, data_dir))


def predict_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.predict_origin(history_stats(spark, data_dir))


def model_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.model_records(history_stats(spark, data_dir))


def forecast_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_all_series(history_stats(spark, data_dir))


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.latest_row(history_stats(spark, data_dir))


# ---- stored model documents -------------------------------------------------

def forecast_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_curve(model_docs(spark, data_dir))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_series(model_docs(spark, data_dir))


def serve_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.serve_forecasts(model_docs(spark, data_dir))


def models_by_metric(spark: SparkSession, data_dir: str, metric: str = "deaths") -> DataFrame:
    return forecast.models_by_metric(model_docs(spark, data_dir), metric)


def models_by_region(spark: SparkSession, data_dir: str, region_id: int = 3) -> DataFrame:
    return forecast.models_by_region(model_docs(spark, data_dir), region_id)


# ---- reports ------------------------------------------------------------------

def weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases of the past seven days per 100,000 inhabitants, by region and day."""
    return outlook.weekly_incidence(history_stats(spark, data_dir), region_population(spark, data_dir))


def zone_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-point forecasts of all regions added up by zone."""
    return outlook.zone_outlook(history_stats(spark, data_dir), region_population(spark, data_dir))


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast errors by region, metric and horizon over every day of the history."""
    return outlook.backtest_forecasts(history_stats(spark, data_dir))
