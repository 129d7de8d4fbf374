"""Reference SQL for the landed-folder queries, written for DuckDB.

Each constant states, over views named after the landed tables, what the query
of the same name in :mod:`regioncast.plans.landed` returns.  The tests run both
and compare the results; the SQL is a specification, not part of any job.
"""

# Raw-to-stats cleaning: positional rename, zero fill, half-to-even rounding.
_MEASURES = [
    ("ward_symptomatic", "recovered"),
    ("icu_current", "intensive_care"),
    ("hospital_total", "hospitalized"),
    ("home_isolation", "domestic_isolation"),
    ("positive_current", "total_positive"),
    ("positive_change", "variation_total_positive"),
    ("positive_new", "new_positive"),
    ("discharged_healed", "dimessi_guariti"),
    ("deaths_total", "deaths"),
    ("cases_total", "total_cases"),
    ("swabs_total", "test"),
    ("people_tested", "tested_cases"),
    ("icu_admissions", "new_intensive_care"),
    ("positive_pcr_total", "tot_positive_pcr"),
    ("positive_antigen_total", "tot_positive_antigenic"),
    ("swabs_pcr", "test_pcr"),
    ("swabs_antigen", "test_antigenic"),
]


def _clean_select(source: str) -> str:
    measures = ",\n       ".join(
        f"CAST(round_even(CASE WHEN {raw} IS NULL OR isnan({raw}) THEN 0 ELSE {raw} END, 0) AS BIGINT) AS {name}"
        for raw, name in _MEASURES
    )
    return f"""SELECT coalesce(report_date, '0') AS date,
       coalesce(area_code, 0) AS region_id,
       coalesce(area_name, '0') AS region_name,
       CASE WHEN lat IS NULL OR isnan(lat) THEN 0.0 ELSE lat END AS lat,
       CASE WHEN long IS NULL OR isnan(long) THEN 0.0 ELSE long END AS long,
       {measures}
FROM {source}"""


_RENAMED = ",\n       ".join(
    ["report_date AS date", "area_code AS region_id", "area_name AS region_name", "lat", "long"]
    + [f"{raw} AS {name}" for raw, name in _MEASURES]
)

_OBS_DATE = (
    "CASE WHEN left(regexp_extract(date, '^\\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[T ][\\s\\S]*)?\\s*$', 1), 4) <> '0000' "
    "THEN CAST(try_strptime(regexp_extract(date, '^\\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[T ][\\s\\S]*)?\\s*$', 1), '%Y-%m-%d') AS DATE) END"
)

STATS_CTE = f"""stats AS (
{_clean_select('bulletin_history')}
),
dated AS (SELECT *, {_OBS_DATE} AS obs_date FROM stats),
bounds AS (SELECT min(obs_date) AS min_date, max(obs_date) AS max_date FROM dated),
win AS (
  SELECT d.date, d.region_id, d.obs_date,
         CAST(date_diff('day', b.min_date, d.obs_date) AS INTEGER) AS time_passed,
         d.total_cases, d.intensive_care, d.hospitalized, d.domestic_isolation, d.deaths
  FROM dated d, bounds b
  WHERE d.obs_date >= b.max_date - INTERVAL 7 DAY
),
series AS (
  SELECT region_id, 'total_cases' AS name, time_passed, CAST(total_cases AS DOUBLE) AS y FROM win
  UNION ALL SELECT region_id, 'intensive_care', time_passed, CAST(intensive_care AS DOUBLE) FROM win
  UNION ALL SELECT region_id, 'hospitalized', time_passed, CAST(hospitalized AS DOUBLE) FROM win
  UNION ALL SELECT region_id, 'domestic_isolation', time_passed, CAST(domestic_isolation AS DOUBLE) FROM win
  UNION ALL SELECT region_id, 'deaths', time_passed, CAST(deaths AS DOUBLE) FROM win
),
moments AS (
  SELECT region_id, name, count(*) AS n_rows,
         avg(CAST(time_passed AS DOUBLE)) AS mx, avg(y) AS my,
         stddev_pop(CAST(time_passed AS DOUBLE)) AS sx, stddev_pop(y) AS sy,
         covar_pop(CAST(time_passed AS DOUBLE), y) AS c
  FROM series GROUP BY region_id, name
),
fits AS (
  SELECT region_id, name, n_rows,
         CASE WHEN sx = 0 OR sy = 0 OR abs(c / sx) <= 0.24 THEN 0.0
              ELSE sign(c / sx) * (abs(c / sx) - 0.24) / (sx * (1 + 0.06 / sy)) END AS slope,
         my, mx
  FROM moments
),
fitted AS (SELECT region_id, name, n_rows, slope, my - slope * mx AS intercept FROM fits),
origin AS (SELECT CAST(date_diff('day', min_date, max_date) AS INTEGER) AS last_day FROM bounds)"""

READ_BULLETIN_FEED = "SELECT * FROM bulletin_history"

READ_POPULATION_FEED = """SELECT area_code AS region_id, nuts1_code AS cn1, macro_area AS zone, nuts2_code AS cn2,
       area_name AS region_name, area_abbrev AS sigla, lat, long, age_band AS age_group,
       males AS population_males, females AS population_females, total AS population
FROM area_population"""

DROP_COLUMNS = """SELECT * EXCLUDE (stato, casi_da_sospetto_diagnostico, casi_da_screening, note, note_test,
                  note_casi, codice_nuts_1, codice_nuts_2)
FROM bulletin_history"""

RENAME_BY_POSITION = f"SELECT {_RENAMED}\nFROM bulletin_history"

FILL_MISSING = (
    "SELECT coalesce(report_date, '0') AS date, coalesce(area_code, 0) AS region_id, "
    "coalesce(area_name, '0') AS region_name, "
    + ", ".join(
        f"CASE WHEN {raw} IS NULL OR isnan({raw}) THEN 0.0 ELSE {raw} END AS {name}"
        for raw, name in [("lat", "lat"), ("long", "long")] + _MEASURES
    )
    + "\nFROM bulletin_history"
)

ROUND_COUNTS = (
    "SELECT report_date AS date, area_code AS region_id, area_name AS region_name, lat, long, "
    + ", ".join(
        f"CASE WHEN isnan({raw}) THEN NULL ELSE CAST(round_even({raw}, 0) AS BIGINT) END AS {name}"
        for raw, name in _MEASURES
    )
    + "\nFROM bulletin_history"
)

CLEAN_STATS = _clean_select("bulletin_history")

AGE_TABLE = """SELECT area_code AS region_id, age_band AS age_group, males AS population_males,
       females AS population_females, total AS population
FROM area_population"""

REGION_POPULATION = """SELECT area_code AS region_id, macro_area AS zone, area_name AS region_name, lat, long,
       CAST(coalesce(sum(males), 0) AS BIGINT) AS population_males,
       CAST(coalesce(sum(females), 0) AS BIGINT) AS population_females,
       CAST(coalesce(sum(total), 0) AS BIGINT) AS population
FROM area_population
WHERE area_code IS NOT NULL AND macro_area IS NOT NULL AND area_name IS NOT NULL
  AND lat IS NOT NULL AND long IS NOT NULL
GROUP BY area_code, macro_area, area_name, lat, long"""

DAILY_INCREMENT = f"""{_clean_select('bulletin_history')}
UNION ALL
{_clean_select('bulletin_latest')}"""

SELECT_METRICS = f"""WITH stats AS ({_clean_select('bulletin_history')})
SELECT date, region_id, total_cases, intensive_care, hospitalized, domestic_isolation, deaths FROM stats"""

PARSE_DATE = f"WITH {STATS_CTE}\nSELECT date, region_id, obs_date FROM dated"

DATE_BOUNDS = f"WITH {STATS_CTE}\nSELECT min_date, max_date FROM bounds"

DAY_INDEX = f"""WITH {STATS_CTE}
SELECT d.region_id, d.obs_date, CAST(date_diff('day', b.min_date, d.obs_date) AS INTEGER) AS time_passed
FROM dated d, bounds b"""

TRAILING_WINDOW = f"WITH {STATS_CTE}\nSELECT * FROM win"

ACTIVE_REGIONS = f"WITH {STATS_CTE}\nSELECT DISTINCT region_id FROM win"

LAST_DAY = f"WITH {STATS_CTE}\nSELECT last_day FROM origin"

REGION_SERIES = f"WITH {STATS_CTE}\nSELECT * FROM win WHERE region_id = 3"

METRIC_SERIES = f"WITH {STATS_CTE}\nSELECT region_id, name, time_passed, y FROM series"

FEATURE_VECTOR = f"WITH {STATS_CTE}\nSELECT region_id, time_passed, [CAST(time_passed AS DOUBLE)] AS features FROM win"

FIT_TREND = f"WITH {STATS_CTE}\nSELECT region_id, name, n_rows, slope, intercept FROM fitted"

PREDICT_ORIGIN = f"""WITH {STATS_CTE}
SELECT f.region_id, f.name, o.last_day AS day, f.intercept + f.slope * o.last_day AS prediction
FROM fitted f, origin o"""

MODEL_RECORDS = f"""WITH {STATS_CTE}
SELECT f.name, o.last_day AS day, f.region_id, f.intercept, [f.slope] AS coefficients,
       [f.intercept + f.slope * o.last_day] AS predictions
FROM fitted f, origin o"""

FORECAST_ALL_SERIES = f"""WITH {STATS_CTE}
SELECT f.region_id, f.name, o.last_day AS day, CAST(h.horizon AS INTEGER) AS horizon,
       f.intercept + f.slope * (o.last_day + h.horizon) AS prediction
FROM fitted f, origin o, range(0, 14) AS h(horizon)"""

_FORECAST_METRIC_NAMES = "('total_cases', 'intensive_care', 'hospitalized', 'domestic_isolation', 'deaths')"

_CURVE_Y = """CASE WHEN intercept IS NULL OR coefficients IS NULL OR len(coefficients) = 0 OR coefficients[1] IS NULL
            THEN NULL
            ELSE list_transform(range(0, 14), lambda h: (day + h) * coefficients[1] + intercept) END"""

FORECAST_CURVE = """SELECT doc_id, name, region_id, day, CAST(h.horizon AS INTEGER) AS horizon,
       CASE WHEN len(coefficients) = 0 THEN NULL
            ELSE (day + h.horizon) * coefficients[1] + intercept END AS prediction
FROM model_docs, range(0, 14) AS h(horizon)"""

FORECAST_SERIES = f"""SELECT doc_id, name, CAST(region_id AS VARCHAR) AS series_name,
       CAST(range(0, 14) AS INTEGER[]) AS x,
       {_CURVE_Y} AS y
FROM model_docs"""

SERVE_FORECASTS = f"""SELECT doc_id, name, region_id, day, saved_at,
       CAST(range(0, 14) AS INTEGER[]) AS x,
       {_CURVE_Y} AS y
FROM model_docs
WHERE name IN {_FORECAST_METRIC_NAMES}"""

MODELS_BY_METRIC = "SELECT * FROM model_docs WHERE name = 'deaths'"

MODELS_BY_REGION = "SELECT * FROM model_docs WHERE region_id = 3"

LATEST_ROW_CANDIDATES = f"""WITH {STATS_CTE}
SELECT * EXCLUDE (obs_date) FROM dated
WHERE obs_date = (SELECT max_date FROM bounds)
  AND date = (SELECT max(date) FROM dated WHERE obs_date = (SELECT max_date FROM bounds))"""

BOOTSTRAP_COUNTS = f"""SELECT 'regions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({REGION_POPULATION})
UNION ALL SELECT 'stats', CAST(count(*) AS BIGINT) FROM bulletin_history
UNION ALL SELECT 'age', CAST(count(*) AS BIGINT) FROM area_population"""

DAILY_UPDATE = _clean_select("bulletin_latest")

LATEST_ROW = f"""WITH {STATS_CTE}
SELECT * EXCLUDE (obs_date) FROM dated
WHERE obs_date IS NOT NULL
ORDER BY obs_date DESC, date DESC, region_id, region_name, lat, long,
         {", ".join(name for _, name in _MEASURES)}
LIMIT 1"""
