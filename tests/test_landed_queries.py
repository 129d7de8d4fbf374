"""Each landed-folder query against its DuckDB reference, on the clean and the odd tables."""

import pytest

from regioncast.plans import landed, landed_sql
from tests.compare import assert_same
from tests.conftest import data_root

CASES = [
    ("read_bulletin_feed", landed.read_bulletin_feed, landed_sql.READ_BULLETIN_FEED),
    ("read_population_feed", landed.read_population_feed, landed_sql.READ_POPULATION_FEED),
    ("drop_columns", landed.drop_columns, landed_sql.DROP_COLUMNS),
    ("rename_by_position", landed.rename_by_position, landed_sql.RENAME_BY_POSITION),
    ("fill_missing", landed.fill_missing, landed_sql.FILL_MISSING),
    ("round_counts", landed.round_counts, landed_sql.ROUND_COUNTS),
    ("clean_stats", landed.clean_stats, landed_sql.CLEAN_STATS),
    ("age_table", landed.age_table, landed_sql.AGE_TABLE),
    ("region_population", landed.region_population, landed_sql.REGION_POPULATION),
    ("daily_increment", landed.daily_increment, landed_sql.DAILY_INCREMENT),
    ("select_metrics", landed.select_metrics, landed_sql.SELECT_METRICS),
    ("parse_date", landed.parse_date, landed_sql.PARSE_DATE),
    ("date_bounds", landed.date_bounds, landed_sql.DATE_BOUNDS),
    ("day_index", landed.day_index, landed_sql.DAY_INDEX),
    ("trailing_window", landed.trailing_window, landed_sql.TRAILING_WINDOW),
    ("active_regions", landed.active_regions, landed_sql.ACTIVE_REGIONS),
    ("last_day", landed.last_day, landed_sql.LAST_DAY),
    ("region_series", landed.region_series, landed_sql.REGION_SERIES),
    ("metric_series", landed.metric_series, landed_sql.METRIC_SERIES),
    ("feature_vector", landed.feature_vector, landed_sql.FEATURE_VECTOR),
    ("fit_trend", landed.fit_trend, landed_sql.FIT_TREND),
    ("predict_origin", landed.predict_origin, landed_sql.PREDICT_ORIGIN),
    ("model_records", landed.model_records, landed_sql.MODEL_RECORDS),
    ("forecast_all_series", landed.forecast_all_series, landed_sql.FORECAST_ALL_SERIES),
    ("forecast_curve", landed.forecast_curve, landed_sql.FORECAST_CURVE),
    ("forecast_series", landed.forecast_series, landed_sql.FORECAST_SERIES),
    ("serve_forecasts", landed.serve_forecasts, landed_sql.SERVE_FORECASTS),
    ("models_by_metric", landed.models_by_metric, landed_sql.MODELS_BY_METRIC),
    ("models_by_region", landed.models_by_region, landed_sql.MODELS_BY_REGION),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, query, sql):
    data_dir = data_root() / folder
    assert_same(query(spark, str(data_dir)), data_dir, sql, digits=8)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_row_is_one_of_the_latest(spark, folder):
    from tests.compare import duck, rows, spark_rows

    data_dir = data_root() / folder
    _, got = spark_rows(landed.latest_row(spark, str(data_dir)))
    candidates = rows(duck(data_dir, landed_sql.LATEST_ROW_CANDIDATES))
    assert len(got) == 1
    assert got[0] in candidates
