"""Reports built on the stats table and its forecasts: incidence, zones and forecast errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regioncast.operators.forecast import HORIZON, expand_horizons, fit_long_series, fit_trend
from regioncast.operators.series import date_bounds, last_day_value, with_obs_date
from regioncast.schemas import FORECAST_METRICS, WINDOW_DAYS

WEEK = 7
# Days of a region's history that one part of a backtest covers.
SPAN_DAYS = 56


def _per_100k(value: Column, population: Column) -> Column:
    return F.when(population != 0, value * 100000 / population)


def weekly_incidence(stats: DataFrame, regions: DataFrame) -> DataFrame:
    """New cases of the seven days up to each reported day, per 100,000 inhabitants of the region.

    Several rows of a region and day count with their mean.  The running sum goes
    over one row per region and day, whatever the number of revisions.
    """
    daily = (
        with_obs_date(stats)
        .where(F.col("obs_date").isNotNull())
        .groupBy("region_id", "obs_date")
        .agg(F.avg("new_positive").alias("cases"))
    )
    week = Window.partitionBy("region_id").orderBy(F.unix_date("obs_date")).rangeBetween(1 - WEEK, 0)
    people = regions.groupBy("region_id").agg(F.sum("population").alias("population"))
    summed = daily.select(
        "region_id",
        "obs_date",
        F.count("*").over(week).cast("int").alias("days_reported"),
        F.sum("cases").over(week).alias("new_cases_7d"),
    )
    return summed.join(people, "region_id", "left").select(
        "*", _per_100k(F.col("new_cases_7d"), F.col("population")).alias("per_100k")
    )


def zone_outlook(stats: DataFrame, regions: DataFrame) -> DataFrame:
    """The regional forecasts, new cases included, added up by zone.

    A region counts once in each zone that lists it; one that no zone lists is in
    the null zone without inhabitants.
    """
    metrics = [*FORECAST_METRICS, "new_positive"]
    curves = expand_horizons(fit_trend(stats, metrics=metrics), last_day_value(stats))
    members = regions.groupBy("zone", "region_id").agg(F.sum("population").alias("population"))
    by_zone = (
        curves.join(members, "region_id", "left")
        .groupBy("zone", "name", "horizon")
        .agg(
            F.count("*").alias("regions"),
            F.sum("prediction").alias("prediction"),
            F.coalesce(F.sum("population"), F.lit(0)).alias("population"),
        )
    )
    latest = date_bounds(stats).select("max_date").scalar()
    return by_zone.select(
        "zone",
        "name",
        "horizon",
        F.date_add(latest, F.col("horizon")).alias("forecast_date"),
        "regions",
        "prediction",
        "population",
        _per_100k(F.col("prediction"), F.col("population")).alias("per_100k"),
    )


def _backtest_fits(parts: DataFrame, origins: DataFrame, days: int) -> DataFrame:
    """Per region, span of days and forecast origin: each metric's slope and its line's value at the origin.

    ``parts`` is dealt by region and span.  All groups keep these keys, so the rows that
    stand for several origins and metrics never leave their task.
    """
    values = [F.struct(F.lit(m).alias("name"), F.col(m).cast("double").alias("y")) for m in FORECAST_METRICS]
    series = (
        parts.withColumn("origin", F.explode(F.sequence(F.col("day"), F.col("day") + days - 1)))
        # One row for each day of the history.
        .join(F.broadcast(origins), "origin", "left_semi")
        .select("region_id", "span", "origin", (F.col("day") - F.col("origin")).alias("time_passed"), F.inline(F.array(*values)))
    )

    def of(metric: str, column: str) -> Column:
        return F.max(F.when(F.col("name") == metric, F.col(column))).alias(f"{metric}_{column}")

    return (
        fit_long_series(series, ["region_id", "span", "origin", "name"])
        .groupBy("region_id", "span", "origin")
        .agg(*[of(m, column) for m in FORECAST_METRICS for column in ("slope", "intercept")])
    )


def backtest_forecasts(stats: DataFrame, days: int = WINDOW_DAYS, horizon: int = HORIZON) -> DataFrame:
    """How far the forecast of every past day was from the figures reported for the days it covers.

    The history of each region is cut into spans of days.  A span also gets the rows
    before it that its forecasts are fitted on, so that fits and comparisons need
    nothing from other spans and each row is sent only to its own and, at times, the next.
    """
    dated = with_obs_date(stats).where(F.col("obs_date").isNotNull())
    reported = dated.select("region_id", F.unix_date("obs_date").alias("day"), *[F.col(m).cast("long") for m in FORECAST_METRICS])
    origins = dated.select(F.unix_date("obs_date").alias("origin")).distinct()

    def span(day: Column) -> Column:
        return F.floor(day / SPAN_DAYS).cast("int")

    last_use = F.col("day") + days + horizon - 2
    parts = reported.withColumn("span", F.explode(F.sequence(span(F.col("day")), span(last_use))))
    fits = (
        _backtest_fits(parts.repartition("region_id", "span"), origins, days)
        # Earlier origins reach no day of the span and lack rows here, later ones belong to the next.
        .where(F.col("origin").between(F.col("span") * SPAN_DAYS - horizon + 1, (F.col("span") + 1) * SPAN_DAYS - 1))
        .withColumnsRenamed({"region_id": "fit_region", "span": "fit_span"})
    )
    ahead = F.col("day") - F.col("origin")
    compared = reported.withColumn("span", span(F.col("day"))).join(
        fits,
        (F.col("region_id") == F.col("fit_region")) & (F.col("span") == F.col("fit_span")) & ahead.between(0, horizon - 1),
    )
    errors = [(F.col(f"{m}_intercept") + F.col(f"{m}_slope") * ahead - F.col(m)).alias(m) for m in FORECAST_METRICS]

    def measures(metric: str) -> Column:
        error = F.col(metric)
        n, mean, mean_abs = F.count(error).alias("n"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error")
        return F.struct(n, mean, mean_abs).alias(metric)

    return (
        compared.select("region_id", ahead.alias("horizon"), *errors)
        .groupBy("region_id", "horizon")
        .agg(*[measures(m) for m in FORECAST_METRICS])
        .unpivot(["region_id", "horizon"], FORECAST_METRICS, "name", "error")
        .select("region_id", "name", "horizon", "error.*")
        .where("n > 0")
    )
