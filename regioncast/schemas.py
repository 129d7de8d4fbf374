"""Column lists and schemas shared by every stage.

The raw feeds are positional: their kept columns are renamed by position onto
the stats, regions and age names below, so these lists are the single place
that fixes names, order and types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw bulletin feed, 30 columns in landed order: (name, type).
RAW_BULLETIN_COLUMNS: list[tuple[str, str]] = [
    ("report_date", "string"),
    ("stato", "string"),
    ("area_code", "bigint"),
    ("area_name", "string"),
    ("lat", "double"),
    ("long", "double"),
    ("ward_symptomatic", "double"),
    ("icu_current", "double"),
    ("hospital_total", "double"),
    ("home_isolation", "double"),
    ("positive_current", "double"),
    ("positive_change", "double"),
    ("positive_new", "double"),
    ("discharged_healed", "double"),
    ("deaths_total", "double"),
    ("casi_da_sospetto_diagnostico", "double"),
    ("casi_da_screening", "double"),
    ("cases_total", "double"),
    ("swabs_total", "double"),
    ("people_tested", "double"),
    ("note", "string"),
    ("icu_admissions", "double"),
    ("note_test", "string"),
    ("note_casi", "string"),
    ("positive_pcr_total", "double"),
    ("positive_antigen_total", "double"),
    ("swabs_pcr", "double"),
    ("swabs_antigen", "double"),
    ("codice_nuts_1", "string"),
    ("codice_nuts_2", "string"),
]

# Raw bulletin columns that carry nothing the stats table keeps; dropped by name.
DROPPED_BULLETIN_COLUMNS: list[str] = [
    "stato",
    "casi_da_sospetto_diagnostico",
    "casi_da_screening",
    "note",
    "note_test",
    "note_casi",
    "codice_nuts_1",
    "codice_nuts_2",
]

# The 22 stats columns, assigned by position to the kept bulletin columns.
STATS_COLUMNS: list[str] = [
    "date", "region_id", "region_name", "lat", "long", "recovered", "intensive_care",
    "hospitalized", "domestic_isolation", "total_positive", "variation_total_positive",
    "new_positive", "dimessi_guariti", "deaths", "total_cases", "test", "tested_cases",
    "new_intensive_care", "tot_positive_pcr", "tot_positive_antigenic", "test_pcr", "test_antigenic",
]

STATS_TEXT_COLUMNS = ["date", "region_name"]
COORDINATE_COLUMNS = ["lat", "long"]
# Numeric stats columns that are counts: rounded half to even and stored as bigint.
STATS_COUNT_COLUMNS = [c for c in STATS_COLUMNS if c not in STATS_TEXT_COLUMNS + COORDINATE_COLUMNS]

# Raw population feed, 12 columns named by position.
POPULATION_COLUMNS: list[tuple[str, str]] = [
    ("region_id", "bigint"),
    ("cn1", "string"),
    ("zone", "string"),
    ("cn2", "string"),
    ("region_name", "string"),
    ("sigla", "string"),
    ("lat", "double"),
    ("long", "double"),
    ("age_group", "string"),
    ("population_males", "bigint"),
    ("population_females", "bigint"),
    ("population", "bigint"),
]

# Grouping keys of the regions table and the population sums it carries.
REGION_KEYS = ["region_id", "zone", "region_name", "lat", "long"]
POPULATION_SUMS = ["population_males", "population_females", "population"]
AGE_COLUMNS = ["region_id", "age_group", "population_males", "population_females", "population"]

# Metrics that get a trend model per region, in the order models are produced.
FORECAST_METRICS = ["total_cases", "intensive_care", "hospitalized", "domestic_isolation", "deaths"]

# Forecast defaults: training window in calendar days, horizon in points,
# elastic-net penalty and mixing.
WINDOW_DAYS = 8
HORIZON = 14
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in columns)


_SPARK_TYPES = {"string": StringType(), "bigint": LongType(), "double": DoubleType(), "int": IntegerType()}


def struct(columns: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(n, _SPARK_TYPES[t]) for n, t in columns])


RAW_BULLETIN_SCHEMA = struct(RAW_BULLETIN_COLUMNS)
POPULATION_SCHEMA = struct(POPULATION_COLUMNS)

STATS_TYPES: dict[str, str] = {
    **{c: "string" for c in STATS_TEXT_COLUMNS},
    **{c: "double" for c in COORDINATE_COLUMNS},
    **{c: "bigint" for c in STATS_COUNT_COLUMNS},
}
STATS_SCHEMA = struct([(c, STATS_TYPES[c]) for c in STATS_COLUMNS])
REGIONS_SCHEMA = struct(
    [("region_id", "bigint"), ("zone", "string"), ("region_name", "string"), ("lat", "double"),
     ("long", "double"), ("population_males", "bigint"), ("population_females", "bigint"),
     ("population", "bigint")]
)
AGE_SCHEMA = struct(
    [("region_id", "bigint"), ("age_group", "string"), ("population_males", "bigint"),
     ("population_females", "bigint"), ("population", "bigint")]
)
TABLE_SCHEMAS: dict[str, StructType] = {"stats": STATS_SCHEMA, "regions": REGIONS_SCHEMA, "age": AGE_SCHEMA}

MODEL_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("name", StringType()),
        StructField("day", IntegerType()),
        StructField("region_id", LongType()),
        StructField("intercept", DoubleType()),
        StructField("coefficients", ArrayType(DoubleType())),
        StructField("predictions", ArrayType(DoubleType())),
    ]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("topic_partition", IntegerType()),
        StructField("log_offset", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("msg_value", StringType()),
        StructField("load_id", LongType()),
        StructField("row_count", LongType()),
    ]
)
