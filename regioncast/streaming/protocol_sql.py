"""Reference SQL for the message-decoding queries, written for DuckDB.

Over a view ``feed_messages`` these state what :mod:`regioncast.streaming.protocol`
returns for decoding, header schemas, routing and rejects.  The regular
expressions are the list-literal grammar of :mod:`regioncast.functions.literals`
without possessive quantifiers, which DuckDB's engine does not need.
"""

from regioncast.schemas import TABLE_SCHEMAS

# One list field: quoted string with backslash escapes, or a number.
_FIELD = (
    r"'(?:[^'\\]|\\[\s\S])*'"
    r'|"(?:[^"\\]|\\[\s\S])*"'
    r"|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
)
_TOKEN = {
    "string": f"(?:{_FIELD})",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
}


def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _types(table: str) -> list[tuple[str, str]]:
    names = {"StringType()": "string", "LongType()": "bigint", "DoubleType()": "double"}
    return [(f.name, names[repr(f.dataType)]) for f in TABLE_SCHEMAS[table].fields]


def _row_pattern(table: str) -> str:
    body = r"\s*,\s*".join(_TOKEN[t] for _, t in _types(table))
    return rf"^\[\s*{body}\s*\]$"


_UNQUOTE = (
    "CASE WHEN left({t}, 1) IN ('''', '\"') THEN "
    "replace(replace(replace(replace(replace(replace(replace("
    "substr({t}, 2, length({t}) - 2), '\\\\', chr(1)), '\\''', ''''), '\\\"', '\"'), "
    "'\\n', chr(10)), '\\t', chr(9)), '\\r', chr(13)), chr(1), '\\') ELSE {t} END"
)


def _typed(token: str, kind: str) -> str:
    if kind == "string":
        return _UNQUOTE.format(t=token)
    return f"TRY_CAST({token} AS {'BIGINT' if kind == 'bigint' else 'DOUBLE'})"


def _valid(table: str, value: str = "msg_value", tokens: str = "tok") -> str:
    checks = [f"coalesce(regexp_full_match({value}, {_sql_text(_row_pattern(table))}), false)"]
    checks += [
        f"{_typed(f'{tokens}[{i + 1}]', kind)} IS NOT NULL"
        for i, (_, kind) in enumerate(_types(table)) if kind == "bigint"
    ]
    return "(" + " AND ".join(checks) + ")"


_DISTINCT = "SELECT DISTINCT ON (topic_partition, log_offset) * FROM feed_messages"
_TOKENS = f"regexp_extract_all(msg_value, {_sql_text(_FIELD)}, 0)"


def _decode(table: str) -> str:
    cols = ",\n       ".join(
        f"CASE WHEN valid THEN {_typed(f'tok[{i + 1}]', kind)} END AS {name}"
        for i, (name, kind) in enumerate(_types(table))
    )
    return f"""WITH m AS ({_DISTINCT}),
t AS (SELECT topic_partition, log_offset, msg_value, {_TOKENS} AS tok FROM m WHERE msg_key = '{table}'),
v AS (SELECT *, coalesce({_valid(table)}, false) AS valid FROM t)
SELECT topic_partition, log_offset, valid,
       {cols}
FROM v"""


DECODE_ROWS = _decode("stats")

_ROW_VALID = "CASE " + " ".join(
    f"WHEN msg_key = '{t}' THEN {_valid(t)}" for t in TABLE_SCHEMAS
) + " ELSE false END"

STREAM_ROUTE = f"""WITH m AS ({_DISTINCT}),
t AS (SELECT *, {_TOKENS} AS tok FROM m WHERE msg_key IN ('stats', 'regions', 'age'))
SELECT topic_partition, log_offset, load_id, msg_key AS table_name,
       list_transform(tok, lambda x: {_UNQUOTE.format(t='x')}) AS fields
FROM t
WHERE coalesce({_ROW_VALID}, false)"""

STREAM_REJECTS = f"""WITH m AS ({_DISTINCT}),
t AS (SELECT *, {_TOKENS} AS tok FROM m)
SELECT topic_partition, log_offset, msg_key, msg_value, load_id,
       CASE WHEN msg_key IS NULL THEN 'null_key' ELSE 'bad_row' END AS reason
FROM t
WHERE msg_key IS NULL
   OR (msg_key IN ('stats', 'regions', 'age') AND NOT coalesce({_ROW_VALID}, false))"""

HEADER_SCHEMAS = """WITH m AS (SELECT DISTINCT ON (topic_partition, log_offset) * FROM feed_messages WHERE msg_key = 'info'),
j AS (SELECT topic_partition, log_offset, load_id, replace(msg_value, '''', '"') AS doc FROM m
      WHERE json_valid(replace(msg_value, '''', '"'))),
h AS (SELECT topic_partition, log_offset, load_id, json_extract_string(doc, '$.table') AS table_name,
             CAST(json_extract(doc, '$.cols') AS VARCHAR[]) AS cols, doc
      FROM j WHERE json_extract_string(doc, '$.table') IS NOT NULL AND json_extract(doc, '$.cols') IS NOT NULL)
SELECT topic_partition, log_offset, load_id, table_name, CAST(i AS INTEGER) AS position, cols[i] AS column_name,
       CASE json_extract_string(doc, '$.dtype."' || cols[i] || '"')
            WHEN 'int64' THEN 'bigint' WHEN 'Int64' THEN 'bigint'
            WHEN 'float64' THEN 'double' WHEN 'object' THEN 'string' END AS spark_type
FROM h, range(1, len(cols) + 1) AS r(i)"""

STREAM_SOURCE = "SELECT DISTINCT ON (topic_partition, log_offset) * FROM feed_messages"

_LOAD_STATUS = f"""m AS ({_DISTINCT}),
c AS (
  SELECT *, coalesce(msg_key IN ('stats', 'regions', 'age'), false) AS is_row,
         coalesce({_ROW_VALID}, false) AS valid
  FROM (SELECT *, {_TOKENS} AS tok FROM m) WHERE load_id IS NOT NULL
),
g AS (
  SELECT topic_partition, load_id,
         max(CASE WHEN msg_key = 'info' AND json_valid(replace(msg_value, '''', '"'))
                  THEN json_extract_string(replace(msg_value, '''', '"'), '$.table') END) AS header_table,
         max(CASE WHEN msg_key = 'finish' THEN msg_value END) AS finish_table,
         bool_or(coalesce(msg_key = 'info', false)) AS has_info,
         bool_or(coalesce(msg_key = 'compute', false)) AS has_compute,
         bool_or(coalesce(msg_key IN ('finish', 'compute'), false)) AS has_marker,
         bool_and(CASE WHEN is_row THEN msg_key = 'stats' END) AS only_stats_rows,
         count(*) FILTER (WHERE is_row) AS rows_received,
         count(*) FILTER (WHERE is_row AND valid) AS rows_valid,
         max(CASE WHEN msg_key IN ('finish', 'compute') THEN row_count END) AS declared_rows
  FROM c GROUP BY topic_partition, load_id
),
s AS (SELECT *, coalesce(has_marker AND rows_received = declared_rows, false) AS complete FROM g),
st AS (
  SELECT topic_partition, load_id,
         coalesce(header_table, finish_table,
                  CASE WHEN has_compute OR coalesce(only_stats_rows, false) THEN 'stats' END) AS table_name,
         CASE WHEN has_info THEN 'header' ELSE 'increment' END AS kind,
         CAST(rows_received AS BIGINT) AS rows_received, CAST(rows_valid AS BIGINT) AS rows_valid,
         declared_rows, complete, has_compute,
         complete AND (first_gap IS NULL OR load_id < first_gap) AS applied
  FROM (SELECT *, min(CASE WHEN NOT complete THEN load_id END) OVER (PARTITION BY topic_partition) AS first_gap FROM s)
)"""

STREAM_LOAD_STATUS = f"""WITH {_LOAD_STATUS}
SELECT topic_partition, load_id, table_name, kind, rows_received, rows_valid, declared_rows, complete, applied
FROM st"""


def _stream_table(table: str) -> str:
    contributes = f"(kind = 'header' AND table_name = '{table}')"
    if table == "stats":
        contributes = f"({contributes} OR (kind = 'increment' AND has_compute))"
    header_id = f"CASE WHEN kind = 'header' AND table_name = '{table}' THEN load_id END"
    cols = ",\n       ".join(
        f"{_typed(f'tok[{i + 1}]', kind)} AS {name}" for i, (name, kind) in enumerate(_types(table))
    )
    return f"""WITH {_LOAD_STATUS},
seg AS (
  SELECT topic_partition, load_id,
         max({header_id}) OVER (PARTITION BY topic_partition ORDER BY load_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS base_load,
         max({header_id}) OVER (PARTITION BY topic_partition) AS current_base
  FROM st WHERE applied AND {contributes}
),
keep AS (SELECT topic_partition, load_id FROM seg WHERE coalesce(base_load, -1) = coalesce(current_base, -1)),
r AS (SELECT c.* FROM c JOIN keep USING (topic_partition, load_id) WHERE c.msg_key = '{table}' AND c.valid)
SELECT {cols}
FROM r"""


STREAM_STATS_TABLE = _stream_table("stats")
STREAM_REGIONS_TABLE = _stream_table("regions")
STREAM_AGE_TABLE = _stream_table("age")

STREAM_INGEST = f"""SELECT 'stats' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({STREAM_STATS_TABLE})
UNION ALL SELECT 'regions', CAST(count(*) AS BIGINT) FROM ({STREAM_REGIONS_TABLE})
UNION ALL SELECT 'age', CAST(count(*) AS BIGINT) FROM ({STREAM_AGE_TABLE})"""


def _stream_retrain() -> str:
    from regioncast.plans.landed_sql import _OBS_DATE
    from regioncast.schemas import FORECAST_METRICS

    names = [n for n, _ in _types("stats")]
    typed = ", ".join(
        f"{_typed(f'c.tok[{names.index(n) + 1}]', kind)} AS {n}"
        for n, kind in _types("stats") if n in ["date", "region_id", *FORECAST_METRICS]
    )
    series = "\n  UNION ALL ".join(
        f"SELECT topic_partition, run_id, region_id, '{m}' AS name, time_passed, CAST({m} AS DOUBLE) AS y FROM win"
        for m in FORECAST_METRICS
    )
    header_id = "CASE WHEN kind = 'header' AND table_name = 'stats' THEN load_id END"
    return f"""WITH {_LOAD_STATUS},
seg AS (
  SELECT topic_partition, load_id, kind, has_compute, declared_rows,
         coalesce(max({header_id}) OVER (PARTITION BY topic_partition ORDER BY load_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1) AS segment
  FROM st
  WHERE applied AND ((kind = 'header' AND table_name = 'stats') OR (kind = 'increment' AND has_compute))
),
runs AS (
  SELECT topic_partition, load_id AS run_id, segment FROM seg
  WHERE kind = 'increment' AND has_compute AND declared_rows > 0
),
typed AS (
  SELECT c.topic_partition, c.load_id, s.segment, {typed}
  FROM c JOIN seg s USING (topic_partition, load_id)
  WHERE c.msg_key = 'stats' AND c.valid
),
dated AS (SELECT *, {_OBS_DATE} AS obs_date FROM typed),
snap AS (
  SELECT r.run_id, d.* FROM runs r
  JOIN dated d ON d.topic_partition = r.topic_partition AND d.segment = r.segment AND d.load_id <= r.run_id
),
bounds AS (
  SELECT topic_partition, run_id, min(obs_date) AS min_date, max(obs_date) AS max_date
  FROM snap GROUP BY topic_partition, run_id HAVING max(obs_date) IS NOT NULL
),
win AS (
  SELECT s.topic_partition, s.run_id, s.region_id,
         CAST(date_diff('day', b.min_date, s.obs_date) AS INTEGER) AS time_passed,
         {", ".join(f"s.{m}" for m in FORECAST_METRICS)}
  FROM snap s JOIN bounds b USING (topic_partition, run_id)
  WHERE s.obs_date >= b.max_date - INTERVAL 7 DAY
),
series AS (
  {series}
),
moments AS (
  SELECT topic_partition, run_id, region_id, name,
         avg(CAST(time_passed AS DOUBLE)) AS mx, avg(y) AS my,
         stddev_pop(CAST(time_passed AS DOUBLE)) AS sx, stddev_pop(y) AS sy,
         covar_pop(CAST(time_passed AS DOUBLE), y) AS cv
  FROM series GROUP BY topic_partition, run_id, region_id, name
),
fits AS (
  SELECT topic_partition, run_id, region_id, name, mx, my,
         CASE WHEN sx = 0 OR sy = 0 OR abs(cv / sx) <= 0.24 THEN 0.0
              ELSE sign(cv / sx) * (abs(cv / sx) - 0.24) / (sx * (1 + 0.06 / sy)) END AS slope
  FROM moments
)
SELECT f.topic_partition, f.run_id, f.name,
       CAST(date_diff('day', b.min_date, b.max_date) AS INTEGER) AS day, f.region_id,
       f.my - f.slope * f.mx AS intercept, [f.slope] AS coefficients,
       [(f.my - f.slope * f.mx) + f.slope * date_diff('day', b.min_date, b.max_date)] AS predictions
FROM fits f JOIN bounds b USING (topic_partition, run_id)"""


STREAM_RETRAIN = _stream_retrain()

STREAM_FORECAST_CURVES = f"""WITH runs AS ({STREAM_RETRAIN})
SELECT topic_partition, run_id, region_id, name, day, CAST(h.horizon AS INTEGER) AS horizon,
       intercept + coefficients[1] * (day + h.horizon) AS prediction
FROM runs, range(0, 14) AS h(horizon)"""
