"""Edge cases of the training window, fit and forecast on small made-up stats rows."""

import pytest

from regioncast.operators import forecast, series
from regioncast.schemas import STATS_SCHEMA


def _stats(spark, rows):
    """Made-up stats rows: (date text, region, total_cases); other measures 0."""
    full = [
        (d, r, f"region {r}", 40.0, 10.0, 0, 1, 2, 3, 0, 0, 0, 0, 5, cases, 0, 0, 0, 0, 0, 0, 0)
        for d, r, cases in rows
    ]
    return spark.createDataFrame(full, STATS_SCHEMA)


def test_window_is_eight_calendar_days_of_the_whole_table(spark):
    rows = [("2022-01-10T17:00:00", 1, 10), ("2022-01-03T17:00:00", 1, 3), ("2022-01-02T17:00:00", 1, 2),
            ("2022-01-01T17:00:00", 2, 1)]
    window = series.trailing_window(_stats(spark, rows)).collect()
    assert sorted(r.date for r in window) == ["2022-01-03T17:00:00", "2022-01-10T17:00:00"]
    assert {r.time_passed for r in window} == {2, 9}


def test_silent_and_early_stopping_regions(spark):
    rows = [("2022-01-10", 1, 10), ("2022-01-09", 1, 9), ("2022-01-08", 2, 8), ("2022-01-07", 2, 6),
            ("2021-12-01", 3, 1)]
    out = forecast.forecast_all_series(_stats(spark, rows)).where("name = 'total_cases'").collect()
    assert {r.region_id for r in out} == {1, 2}
    assert {r.day for r in out} == {40}
    assert len([r for r in out if r.region_id == 2]) == 14


def test_junk_dates_are_left_out_and_duplicates_count(spark):
    # Made-up junk date texts next to valid ones.
    rows = [("2022-01-10 17:00:00", 1, 10), ("junk", 1, 999), ("", 1, 999), ("31/12/2021", 1, 999),
            ("2022-02-30T17:00:00", 1, 999), ("2022-01-09T17:00:00", 1, 9), ("2022-01-09T17:00:00", 1, 9)]
    stats = _stats(spark, rows)
    fit = forecast.fit_trend(stats).where("name = 'total_cases'").first()
    assert fit.n_rows == 3
    bounds = series.date_bounds(stats).first()
    assert str(bounds.min_date) == "2022-01-09" and str(bounds.max_date) == "2022-01-10"


def test_no_valid_date_gives_no_models(spark):
    stats = _stats(spark, [("n/d", 1, 3), ("0", 2, 4)])
    assert forecast.model_records(stats).count() == 0
    assert series.last_day(stats).first().last_day is None
    assert forecast.latest_row(stats).count() == 0


def test_latest_row_prefers_latest_day_then_greatest_text(spark):
    rows = [("2022-01-10T09:00:00", 1, 1), ("2022-01-10T17:00:00", 2, 2), ("2022-01-09T23:00:00", 3, 3),
            ("garbage", 4, 4)]
    r = forecast.latest_row(_stats(spark, rows)).first()
    assert (r.date, r.region_id) == ("2022-01-10T17:00:00", 2)


def test_curve_of_stored_documents(spark):
    # Made-up model documents, including unusable ones.
    docs = spark.createDataFrame(
        [("a", "deaths", 10, 1, 2.0, [0.5], [7.0], None), ("b", "deaths", 10, 1, None, [0.5], None, None),
         ("c", "Deaths", 10, 1, 1.0, [], None, None)],
        "doc_id string, name string, day int, region_id bigint, intercept double, "
        "coefficients array<double>, predictions array<double>, saved_at timestamp",
    )
    curves = {r.doc_id: r for r in forecast.forecast_series(docs).collect()}
    assert curves["a"].y[0] == pytest.approx(7.0) and curves["a"].y[13] == pytest.approx(13.5)
    assert curves["b"].y is None and curves["c"].y is None
    assert [r.doc_id for r in forecast.serve_forecasts(docs).collect()] == ["a", "b"]
    assert forecast.forecast_curve(docs).count() == 42
