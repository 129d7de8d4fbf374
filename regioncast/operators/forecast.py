"""Trend fits, model documents and forecast curves.

All series are fitted by one grouped aggregate of mergeable moments, then
turned into slopes with the closed-form elastic-net line; curves are expanded
with ``sequence``/``transform`` or ``explode``, never on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regioncast.functions.trend import moment_aggregates, slope_intercept
from regioncast.operators.series import last_day_value, metric_series, with_obs_date
from regioncast.schemas import FORECAST_METRICS, HORIZON, REG_PARAM, ELASTIC_NET_PARAM, WINDOW_DAYS


def fit_long_series(
    series: DataFrame,
    keys: list[str],
    reg: float = REG_PARAM,
    alpha: float = ELASTIC_NET_PARAM,
) -> DataFrame:
    """Fit one line per ``keys`` group of a long (time_passed, y) frame.

    Rows with a null day or value are left out before any moment is taken.
    Output: keys, n_rows, slope, intercept.
    """
    usable = series.where(F.col("time_passed").isNotNull() & F.col("y").isNotNull())
    x = F.col("time_passed").cast("double")
    moments = usable.groupBy(*keys).agg(*moment_aggregates(x, F.col("y")))
    slope, intercept = slope_intercept(
        F.col("mean_x"), F.col("mean_y"), F.col("sd_x"), F.col("sd_y"), F.col("cov_xy"), F.col("constant"), reg, alpha
    )
    return moments.select(*keys, "n_rows", slope.alias("slope"), intercept.alias("intercept"))


def fit_trend(stats: DataFrame, days: int = WINDOW_DAYS, metrics: list[str] = FORECAST_METRICS) -> DataFrame:
    """region_id, name, n_rows, slope, intercept for every series of the window."""
    return fit_long_series(metric_series(stats, days, metrics), ["region_id", "name"])


def predict_origin(stats: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Each series scored at the shared last day: the value the model store keeps."""
    day = last_day_value(stats)
    fits = fit_trend(stats, days)
    return fits.select(
        "region_id",
        "name",
        day.alias("day"),
        (F.col("intercept") + F.col("slope") * day).alias("prediction"),
    )


def documents_from_fits(fits: DataFrame, day: Column, extra: list[str] = ()) -> DataFrame:
    """Six-field model documents from fitted lines and their origin day."""
    return fits.select(
        *extra,
        "name",
        day.cast("int").alias("day"),
        "region_id",
        "intercept",
        F.array(F.col("slope")).alias("coefficients"),
        F.array(F.col("intercept") + F.col("slope") * day).alias("predictions"),
    )


def model_records(stats: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """One document per region and metric: name, day, region_id, intercept, coefficients, predictions."""
    return documents_from_fits(fit_trend(stats, days), last_day_value(stats))


def expand_horizons(fits: DataFrame, day: Column, horizon: int = HORIZON, extra: list[str] = ()) -> DataFrame:
    """``horizon`` rows per fitted line: prediction = intercept + slope * (day + h)."""
    expanded = fits.select(
        *extra,
        "region_id",
        "name",
        day.cast("int").alias("day"),
        F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("horizon"),
        "slope",
        "intercept",
    )
    return expanded.select(
        *extra,
        "region_id",
        "name",
        "day",
        "horizon",
        (F.col("intercept") + F.col("slope") * (F.col("day") + F.col("horizon"))).alias("prediction"),
    )


def forecast_all_series(stats: DataFrame, days: int = WINDOW_DAYS, horizon: int = HORIZON) -> DataFrame:
    """14-point forecast of every region and metric series, from the shared last day on."""
    return expand_horizons(fit_trend(stats, days), last_day_value(stats), horizon)


def latest_row(stats: DataFrame) -> DataFrame:
    """One stats row of the latest valid day, greatest date text first.

    A top-1 (TakeOrderedAndProject): each partition keeps its best row, so nothing
    is sorted globally.
    """
    columns = [c for c in stats.columns if c != "obs_date"]
    dated = with_obs_date(stats).where(F.col("obs_date").isNotNull())
    # The remaining columns only break ties, so the same table always gives the same row.
    tie_break = [F.col(c).asc_nulls_first() for c in columns if c != "date"]
    return dated.orderBy(F.col("obs_date").desc(), F.col("date").desc(), *tie_break).limit(1).select(*columns)


# ---- stored model documents -------------------------------------------------

def _slope_of(docs_coefficients: Column) -> Column:
    return F.try_element_at(docs_coefficients, F.lit(1))


def curve_values(day: Column, coefficients: Column, intercept: Column, horizon: int = HORIZON) -> Column:
    """Array of the ``horizon`` curve values of a stored model, or null when unusable."""
    slope = _slope_of(coefficients)
    values = F.transform(
        F.sequence(F.lit(0), F.lit(horizon - 1)), lambda h: (day + h) * slope + intercept
    )
    return F.when(slope.isNotNull() & intercept.isNotNull(), values)


def forecast_curve(docs: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Every stored model document expanded into ``horizon`` rows of its curve."""
    slope = _slope_of(F.col("coefficients"))
    return docs.select(
        "doc_id",
        "name",
        "region_id",
        "day",
        F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("horizon"),
        slope.alias("_slope"),
        "intercept",
    ).select(
        "doc_id",
        "name",
        "region_id",
        "day",
        "horizon",
        ((F.col("day") + F.col("horizon")) * F.col("_slope") + F.col("intercept")).alias("prediction"),
    )


def forecast_series(docs: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Each stored model's curve as x/y arrays named by its region, ready to draw."""
    return docs.select(
        "doc_id",
        "name",
        F.col("region_id").cast("string").alias("series_name"),
        F.sequence(F.lit(0), F.lit(horizon - 1)).alias("x"),
        curve_values(F.col("day"), F.col("coefficients"), F.col("intercept"), horizon).alias("y"),
    )


def serve_forecasts(docs: DataFrame, metrics: list[str] = FORECAST_METRICS, horizon: int = HORIZON) -> DataFrame:
    """Dashboard data: curves of every stored document of the forecast metrics."""
    return docs.where(F.col("name").isin(*metrics)).select(
        "doc_id",
        "name",
        "region_id",
        "day",
        "saved_at",
        F.sequence(F.lit(0), F.lit(horizon - 1)).alias("x"),
        curve_values(F.col("day"), F.col("coefficients"), F.col("intercept"), horizon).alias("y"),
    )


def models_by_metric(docs: DataFrame, metric: str = "deaths") -> DataFrame:
    """Every stored document of one metric, from every run; exact name match."""
    return docs.where(F.col("name") == F.lit(metric))


def models_by_region(docs: DataFrame, region_id: int = 3) -> DataFrame:
    """Every stored document of one region, from every run and metric."""
    return docs.where(F.col("region_id") == F.lit(region_id))
