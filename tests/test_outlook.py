"""Incidence, zones and the backtest against plain versions over the smallest landed folder."""

import collections
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from regioncast.operators import outlook
from regioncast.operators.series import with_obs_date
from regioncast.plans import landed
from tests.conftest import data_root


@pytest.fixture(scope="module")
def stats(spark):
    rows = with_obs_date(landed.history_stats(spark, f"{data_root()}/sf0.001")).where("obs_date is not null")
    return rows.select("region_id", "obs_date", "new_positive", "hospitalized").toPandas()


def test_weekly_incidence(spark, stats):
    daily = stats.groupby(["region_id", "obs_date"]).new_positive.mean()
    rows = landed.weekly_incidence(spark, f"{data_root()}/sf0.001").collect()
    assert len(rows) == len(daily)
    for r in rows:
        week = [daily.get((r.region_id, r.obs_date - dt.timedelta(days=k))) for k in range(7)]
        week = [x for x in week if x is not None]
        assert r.days_reported == len(week) and r.new_cases_7d == pytest.approx(sum(week))
        assert r.per_100k == (pytest.approx(sum(week) * 1e5 / r.population) if r.population else None)


def test_zone_outlook_keeps_every_regional_forecast(spark, stats):
    data_dir = f"{data_root()}/sf0.001"
    zones = landed.zone_outlook(spark, data_dir)
    assert {r.name for r in zones.select("name").distinct().collect()} > {"deaths", "new_positive"}
    regions = landed.region_population(spark, data_dir)
    people, want = collections.defaultdict(int), {}
    for r in regions.select("zone", "region_id", "population").collect():
        people[r.zone, r.region_id] += r.population or 0
    last = max(d for d in stats.obs_date)
    for r in landed.forecast_all_series(spark, data_dir).where("name = 'deaths'").collect():
        for zone in {z for z, region in people if region == r.region_id} or {None}:
            count, total, inhabitants = want.get((zone, r.horizon), (0, 0, 0))
            want[zone, r.horizon] = count + 1, total + r.prediction, inhabitants + people.get((zone, r.region_id), 0)
    got = {(r.zone, r.horizon): r for r in zones.where("name = 'deaths'").collect()}
    assert got.keys() == want.keys()
    for (zone, horizon), (count, total, inhabitants) in want.items():
        r = got[zone, horizon]
        assert (r.regions, r.population) == (count, inhabitants)
        assert r.forecast_date == last + dt.timedelta(days=horizon)
        assert r.prediction == pytest.approx(total)
        assert r.per_100k == (pytest.approx(total * 1e5 / inhabitants) if inhabitants else None)


def test_backtest_replays_each_day(spark, stats):
    region = int(stats.region_id.min())
    stats["day"] = [d.toordinal() for d in stats.obs_date]
    own, errors = stats[stats.region_id == region], {h: [] for h in range(14)}
    for origin in stats.day.unique():
        window = own[(own.day > origin - 8) & (own.day <= origin)]
        if not len(window):
            continue
        x, y = (window.day - origin).to_numpy(float), window.hospitalized.to_numpy(float)
        slope = 0.0
        if x.min() < x.max() and y.min() < y.max():
            z = ((x - x.mean()) * (y - y.mean())).mean() / x.std()
            slope = np.sign(z) * max(abs(z) - 0.24, 0) / (x.std() * (1 + 0.06 / y.std()))
        for h in errors:
            later = own[own.day == origin + h].hospitalized
            errors[h] += [y.mean() + slope * (h - x.mean()) - v for v in later]
    rows = landed.backtest_forecasts(spark, f"{data_root()}/sf0.001")
    for r in rows.where((F.col("region_id") == region) & (F.col("name") == "hospitalized")).collect():
        assert r.n == len(errors[r.horizon])
        assert r.mean_error == pytest.approx(np.mean(errors[r.horizon]), abs=1e-6)
        assert r.mean_abs_error == pytest.approx(np.mean(np.abs(errors[r.horizon])), abs=1e-6)


def test_backtest_sends_rows_only_to_the_spans_of_days_that_use_them(spark):
    # Made-up figures that never change, from before 1970 on, over several spans.
    days, metrics = 150, ["total_cases", "intensive_care", "hospitalized", "domestic_isolation", "deaths"]
    rows = spark.range(2 * days).select(
        (F.col("id") % 2).alias("region_id"),
        F.date_add(F.lit("1969-11-01").cast("date"), F.floor(F.col("id") / 2).cast("int")).cast("string").alias("date"),
        *[F.lit(9).cast("long").alias(m) for m in metrics],
    )
    errors = outlook.backtest_forecasts(rows)
    # Rows by region and span for fits and for comparisons, origins by day, errors by region and horizon.
    assert errors._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 4
    got = {tuple(r[:3]): tuple(r[3:]) for r in errors.collect()}
    assert got == {(region, m, h): (days - h, 0, 0) for region in (0, 1) for m in metrics for h in range(14)}
