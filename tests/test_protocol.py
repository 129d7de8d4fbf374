"""Message protocol: list literal codec, publishing, decoding and load rules."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from regioncast.functions import literals
from regioncast.operators import cleaning, population
from regioncast.plans import landed
from regioncast.schemas import AGE_SCHEMA, STATS_SCHEMA, TABLE_SCHEMAS
from regioncast.streaming import loads, protocol
from tests import brute
from tests.conftest import data_root


def _decode_all(df, schema):
    return literals.decode_columns(df, "msg_value", schema, [])


def test_encode_decode_round_trip_on_odd_text(spark):
    # Made-up rows with awkward text and doubles, built for this test.
    texts = ["Val d'Aosta", 'say "hi"', "back\\slash", "line\nbreak\ttab\rcr", "àèìòù ß 漢字 🙂", "", "0",
             "comma, and ]bracket[", "\\x41 not an escape"]
    rows = [
        (t, i, t[::-1], 45.123456789012345 * (i + 1), -7.0e-12 * i) + tuple(range(i, i + 17))
        for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, STATS_SCHEMA)
    encoded = df.select(literals.encode_list(STATS_SCHEMA).alias("msg_value"))
    decoded = _decode_all(encoded, STATS_SCHEMA)
    assert decoded.where(~F.col("valid")).count() == 0
    back = decoded.drop("valid")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_whole_stats_table_round_trips_bit_for_bit(spark):
    stats = landed.clean_stats(spark, str(data_root() / "odd"))
    decoded = _decode_all(stats.select(literals.encode_list(STATS_SCHEMA).alias("msg_value")), STATS_SCHEMA)
    assert decoded.where(~F.col("valid")).count() == 0
    back = decoded.drop("valid")
    assert back.exceptAll(stats).count() == 0 and stats.exceptAll(back).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_plain_python_rules(spark, folder):
    msgs = spark.read.parquet(str(data_root() / folder / "feed_messages.parquet"))
    for table in TABLE_SCHEMAS:
        got = {
            (r.topic_partition, r.log_offset): (r.valid, tuple(r)[3:] if r.valid else None)
            for r in protocol.decode_rows(msgs, table).collect()
        }
        rows = msgs.where(F.col("msg_key") == table).collect()
        for r in rows:
            want = brute.decode(r.msg_value, table)
            valid, values = got[(r.topic_partition, r.log_offset)]
            assert valid == (want is not None), r.msg_value
            if want is not None:
                for a, b in zip(values, want):
                    if isinstance(b, float):
                        assert a == b or (math.isnan(a) and math.isnan(b))
                    elif b is not None:
                        assert a == b, (r.msg_value, a, b)


def test_decode_rejects_code_and_bare_words(spark):
    # Made-up message values, including payloads that look like code.
    values = [
        "[104, '0-9', 1, 2, 3]",
        "[104, nan, 1, 2, 3]",
        "[104, '0-9', None, 2, 3]",
        "__import__('os').system('true')",
        "[104, '0-9', 1, 2, 3] + [1]",
        "[104, '0-9', 1, 2, 3",
        "[104, '0-9', 1.5, 2, 3]",
        "[104, '0-9', 1, 2]",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "msg_value string")
    flags = [r.valid for r in _decode_all(df, AGE_SCHEMA).collect()]
    assert flags == [True] + [False] * 8


def test_headers_parse_as_data(spark):
    msgs = spark.read.parquet(str(data_root() / "sf0.01" / "feed_messages.parquet"))
    cols = protocol.header_schemas(msgs)
    stats_cols = cols.where("table_name = 'stats'").orderBy("log_offset", "position").collect()
    assert [c.column_name for c in stats_cols[:22]] == STATS_SCHEMA.fieldNames()
    assert {c.spark_type for c in stats_cols} <= {"bigint", "double", "string"}


def test_published_bootstrap_decodes_to_the_tables(spark):
    data_dir = str(data_root() / "odd")
    pop = landed.population_feed(spark, data_dir)
    tables = {
        "regions": population.region_population(pop),
        "stats": landed.history_stats(spark, data_dir),
        "age": population.age_table(pop).dropna(),
    }
    published = protocol.bootstrap_loads(tables["regions"], tables["stats"], tables["age"], first_load_id=5)
    rows = published.collect()
    for load_id, table in [(5, "regions"), (6, "stats"), (7, "age")]:
        load = sorted((r for r in rows if r.load_id == load_id), key=lambda r: r.seq)
        assert load[0].msg_key == "info" and load[-1].msg_key == "finish"
        assert load[-1].row_count == len(load) - 2 == tables[table].count()
        assert [r.seq for r in load] == list(range(len(load)))
        body = spark.createDataFrame([(r.msg_value,) for r in load[1:-1]], "msg_value string")
        back = _decode_all(body, TABLE_SCHEMAS[table]).drop("valid")
        assert back.exceptAll(tables[table]).count() == 0 and tables[table].exceptAll(back).count() == 0


def test_increment_marker_follows_rows(spark):
    latest = cleaning.clean_stats(landed.latest_feed(spark, str(data_root() / "sf0.01")))
    msgs = sorted(protocol.increment_load(latest, 9).collect(), key=lambda r: r.seq)
    assert msgs[-1].msg_key == "compute" and msgs[-1].row_count == latest.count() == len(msgs) - 1
    assert msgs[-1].msg_value == msgs[-2].msg_value
    assert protocol.increment_load(latest.limit(0), 9).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_load_rules_match_plain_python(spark, folder):
    msgs = spark.read.parquet(str(data_root() / folder / "feed_messages.parquet"))
    want, applied = brute.final_tables([r.asDict() for r in msgs.collect()])
    distinct = protocol.distinct_messages(msgs)
    status = loads.load_status(loads.merge_parts(loads.load_parts(distinct)))
    got_applied = {(r.topic_partition, r.load_id): r.applied for r in status.collect()}
    assert got_applied == applied
    for table in TABLE_SCHEMAS:
        rows = protocol.decoded_table_rows(distinct, table, extra=loads.LOAD_KEYS)
        got = sorted(map(tuple, loads.table_rows(rows, status, table).collect()), key=repr)
        assert got == sorted(want[table], key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_protocol_queries_match_reference_sql(spark, folder):
    from regioncast.plans import landed_stream
    from regioncast.streaming import protocol_sql
    from tests.compare import assert_same

    data_dir = data_root() / folder
    for query, sql in [
        (landed_stream.decode_rows, protocol_sql.DECODE_ROWS),
        (landed_stream.stream_route, protocol_sql.STREAM_ROUTE),
        (landed_stream.header_schemas, protocol_sql.HEADER_SCHEMAS),
    ]:
        assert_same(query(spark, str(data_dir)), data_dir, sql)
    rejects = protocol.rejects(protocol.distinct_messages(spark.read.parquet(str(data_dir / "feed_messages.parquet"))))
    assert_same(rejects, data_dir, protocol_sql.STREAM_REJECTS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_rules_match_reference_sql(spark, folder):
    from regioncast.streaming import protocol_sql
    from tests.compare import assert_same

    data_dir = data_root() / folder
    msgs = protocol.distinct_messages(spark.read.parquet(str(data_dir / "feed_messages.parquet")))
    status = loads.load_status(loads.merge_parts(loads.load_parts(msgs)))
    assert_same(status.select(*loads.STATUS_COLUMNS), data_dir, protocol_sql.STREAM_LOAD_STATUS)
    for table, sql in [("stats", protocol_sql.STREAM_STATS_TABLE), ("regions", protocol_sql.STREAM_REGIONS_TABLE),
                       ("age", protocol_sql.STREAM_AGE_TABLE)]:
        rows = protocol.decoded_table_rows(msgs, table, extra=loads.LOAD_KEYS)
        assert_same(loads.table_rows(rows, status, table), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_each_run_equals_a_fit_over_its_own_snapshot(spark, folder):
    from regioncast.operators.forecast import model_records

    msgs = protocol.distinct_messages(spark.read.parquet(str(data_root() / folder / "feed_messages.parquet")))
    status = loads.load_status(loads.merge_parts(loads.load_parts(msgs)))
    stats_rows = protocol.decoded_table_rows(msgs, "stats", extra=loads.LOAD_KEYS)
    models = loads.run_models(stats_rows, status).collect()
    segments = loads.table_segments(status, "stats").collect()
    runs = loads.retrain_runs(status).collect()
    assert runs
    # Brute force: for every run, fit the snapshot rows (its segment up to the run) directly.
    for run in runs:
        base = -1 if run.base_load is None else run.base_load
        members = [
            (s.topic_partition, s.load_id) for s in segments
            if s.topic_partition == run.topic_partition
            and (-1 if s.base_load is None else s.base_load) == base and s.load_id <= run.run_id
        ]
        keys = spark.createDataFrame(members, "topic_partition int, load_id bigint")
        snapshot = stats_rows.join(keys, loads.LOAD_KEYS, "left_semi").drop(*loads.LOAD_KEYS)
        want = sorted((m.region_id, m.name, m.day, round(m.intercept, 6), round(m.coefficients[0], 9))
                      for m in model_records(snapshot).collect())
        got = sorted((m.region_id, m.name, m.day, round(m.intercept, 6), round(m.coefficients[0], 9))
                     for m in models if m.topic_partition == run.topic_partition and m.run_id == run.run_id)
        assert got == want, run


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_retrain_matches_reference_sql(spark, folder):
    from regioncast.streaming import protocol_sql
    from tests.compare import assert_same

    data_dir = data_root() / folder
    msgs = protocol.distinct_messages(spark.read.parquet(str(data_dir / "feed_messages.parquet")))
    status = loads.load_status(loads.merge_parts(loads.load_parts(msgs)))
    stats_rows = protocol.decoded_table_rows(msgs, "stats", extra=loads.LOAD_KEYS)
    models = loads.run_models(stats_rows, status)
    assert_same(models, data_dir, protocol_sql.STREAM_RETRAIN, digits=7)
    assert_same(loads.run_curves(models), data_dir, protocol_sql.STREAM_FORECAST_CURVES, digits=7)


def test_stored_rows_are_checked_once_and_typed_like_decoded_ones(spark):
    # Made-up row values: sound ones, missing and infinite numbers, one beyond bigint and damaged ones.
    fields = ["[1, 'a\\'b', 2, 3, 4]", "[+7, \"None\", None, 3, -0]", "[None, None, 1, 2, 3]", "[99999999999999999999, 'x', 1, 2, 3]",
              "[1, 'x', 1, 2]", "[1, x, 1, 2, 3]", "[1.5, 'x', 1, 2, 3]", None]
    messages = spark.createDataFrame([(i, "age", value) for i, value in enumerate(fields)], "load_id int, msg_key string, msg_value string")
    for missing in (False, True):
        rows = protocol.decoded_table_rows(messages, "age", ["load_id"], missing)
        assert rows._jdf.queryExecution().optimizedPlan().toString().count(literals.row_pattern(AGE_SCHEMA, missing)) == 1
        decoded = literals.decode_columns(messages, "msg_value", AGE_SCHEMA, ["load_id"], missing).where("valid").drop("valid")
        assert sorted(rows.collect(), key=str) == sorted(decoded.collect(), key=str)


# Made-up fields: texts with the marks of lists, of comma-separated values and of missing values, and numbers of every form.
ODD_TEXTS = ["''", "' a , b '", '"it\'s"', '\'say "no"\'', "'it\\'s'", "'a\\nb'", "'a\nb'", "'a\r\nb'", "'None'", "'NaN'", "'#1'", "'\t'",
             "'\\\\'", "'[1, 2]'", "'\\x41\\u00e9'", '""', "'null'", "' é '", "None", "'\u0000b'", "'-'"]
ODD_NUMBERS = ["+5", "-0", "007", "None", "9223372036854775807", "-9223372036854775808", "9223372036854775808", "1.5"]
ODD_DOUBLES = ["1.", ".5", "-1e-3", "1E400", "NaN", "-Infinity", "Infinity", "None", "12", "+0.1", "-0.0"]


@pytest.mark.parametrize("missing", [False, True])
def test_plain_rows_decode_like_all_others(spark, missing):
    schema = StructType([StructField("t", StringType()), StructField("n", LongType()), StructField("long", DoubleType())])
    rows = [(t, "1", "1") for t in ODD_TEXTS] + [("'a'", n, "1") for n in ODD_NUMBERS] + [("'a'", "1", d) for d in ODD_DOUBLES]
    values = [(form.format(*row),) for row in rows for form in ("[{}, {}, {}]", "[ {} ,{}\t,  {} ]", "[{},\n{},{}]")]
    messages = spark.createDataFrame(values, "v string")
    want = literals.decode_columns(messages, "v", schema, ["v"], missing).where("valid").drop("valid")
    got = literals.valid_rows(messages, "v", schema, ["v"], missing)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert got.count() > 90


def test_checked_messages_are_not_checked_again(spark):
    messages = spark.createDataFrame(
        [("age", "['a', 1, 2]", True), ("age", "[]", False)], "msg_key string, msg_value string, valid boolean"
    )
    rows = protocol.decoded_table_rows(messages, "age", classified=True)
    assert literals.row_pattern(AGE_SCHEMA) not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert rows.count() == 1
