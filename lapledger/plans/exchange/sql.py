"""DuckDB SQL for the CSV ingestion, upsert, preview and export jobs."""

from lapledger.plans.sql import TYPED_RESULTS

_ID = "[0-9]{1,18}"
_WHOLE = "[0-9]{1,9}"
_DECIMAL = r"[0-9]{1,9}(\.[0-9]+)?"

# Column name, SQL type, validation regex, and whether the field is nullable.
_RESULT_FIELDS = (
    ("result_id", "BIGINT", _ID, False),
    ("race_id", "BIGINT", _ID, False),
    ("driver_id", "BIGINT", _ID, False),
    ("constructor_id", "BIGINT", _ID, False),
    ("grid", "INT", _WHOLE, False),
    ("finish_position", "INT", _WHOLE, True),
    ("position_order", "INT", _WHOLE, False),
    ("points", "DOUBLE", _DECIMAL, False),
    ("laps", "INT", _WHOLE, False),
    ("millis", "BIGINT", _WHOLE, True),
    ("fastest_lap", "INT", _WHOLE, True),
    ("fastest_lap_rank", "INT", _WHOLE, True),
    ("fastest_lap_speed", "DOUBLE", _DECIMAL, True),
    ("status_id", "BIGINT", _ID, False),
)
_RESULT_COLUMNS = ", ".join(name for name, *_ in _RESULT_FIELDS)
_ALL_FIELDS_VALID = " AND ".join(
    rf"(regexp_full_match(f[{i}], '{pattern}') OR ({nullable} AND (f[{i}] = '' OR contains(f[{i}], '\N'))))"
    for i, (_, _, pattern, nullable) in enumerate(_RESULT_FIELDS, start=1)
)
_TYPED_FIELDS = ", ".join(
    f"if(verdict = 'ok', TRY_CAST(f[{i}] AS {data_type}), NULL) AS {name}"
    for i, (name, data_type, _, _) in enumerate(_RESULT_FIELDS, start=1)
)

RESULTS_CSV_INGEST = f"""
SELECT line_id, file_name,
       CASE WHEN len(f) <> 14 THEN 'field_count' WHEN {_ALL_FIELDS_VALID} THEN 'ok' ELSE 'bad_value' END AS verdict,
       {_TYPED_FIELDS}
FROM (SELECT *, string_split(line_text, ',') AS f FROM result_lines WHERE line_no <> 1 AND line_text <> '')
"""

RACES_CSV_INGEST = rf"""
WITH lines AS (SELECT * FROM race_lines WHERE line_no <> 1 AND line_text <> ''),
fields AS (
    SELECT line_id, unnest(regexp_extract(
        line_text, '^({_ID}),({_ID}),({_WHOLE}),({_WHOLE}),({_ID}),(?:([^",]*)|"((?:[^"]|"")*)"),([^,]*)$',
        ['race', 'series', 'season', 'round_no', 'circuit', 'plain', 'quoted', 'date_text']))
    FROM lines),
good AS (
    SELECT line_id, race::BIGINT AS race_id, series::BIGINT AS series_id, season::INT AS race_year,
           round_no::INT AS race_round, circuit::BIGINT AS circuit_id,
           nullif(concat(plain, replace(quoted, '""', '"')), '') AS race_name, TRY_CAST(date_text AS DATE) AS race_date
    FROM fields
    WHERE date_text = '\N' OR (regexp_full_match(date_text, '\d\d\d\d-\d\d-\d\d') AND race_date >= DATE '1900-01-01'))
SELECT line_id, file_name, if(race_id IS NULL, 'rejected', 'ok') AS verdict, good.* EXCLUDE (line_id)
FROM lines LEFT JOIN good USING (line_id)
"""


def _infer_type_sql(column: str) -> str:
    is_integer = f"regexp_full_match({column}, '-?[0-9]+')"
    return rf"""
    CASE WHEN bool_and({is_integer}) AND count(TRY_CAST({column} AS INT)) = count({column}) THEN 'int'
         WHEN bool_and({is_integer}) AND count(TRY_CAST({column} AS BIGINT)) = count({column}) THEN 'bigint'
         WHEN bool_and(regexp_full_match({column}, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
         ELSE 'string' END"""


CSV_TYPE_INFERENCE = rf"""
WITH fields AS (
    SELECT file_name, unnest(range(1, 15))::INT AS field_no, nullif(unnest(string_split(line_text, ',')), '') AS raw
    FROM result_lines WHERE line_no <> 1 AND len(string_split(line_text, ',')) = 14)
SELECT file_name, field_no, {_infer_type_sql("raw")} AS raw_type, {_infer_type_sql("scrubbed")} AS scrubbed_type,
       count(*) - count(scrubbed) AS missing_count
FROM (SELECT *, if(contains(raw, '\N'), NULL, raw) AS scrubbed FROM fields) GROUP BY file_name, field_no
"""

RESULTS_UPSERT = f"""
WITH winners AS (
    SELECT * FROM ({RESULTS_CSV_INGEST}) WHERE verdict = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY result_id))
SELECT {_RESULT_COLUMNS},
       if(result_id IN (SELECT result_id FROM results), 'updated', 'inserted') AS change_kind, line_id
FROM winners
UNION ALL SELECT {_RESULT_COLUMNS}, 'kept', NULL FROM ({TYPED_RESULTS}) ANTI JOIN winners USING (result_id)
"""

_NAMED_RESULTS = """
SELECT row_number() OVER (ORDER BY race_id DESC, position_order, result_id) AS row_no, result_id, race_id, race_name,
       race_date, forename || surname AS driver_name, constructor_name, position_order, points
FROM results
LEFT JOIN races USING (race_id) LEFT JOIN drivers USING (driver_id) LEFT JOIN constructors USING (constructor_id)
"""

LATEST_RESULTS_PREVIEW = f"""
SELECT * EXCLUDE (constructor_name) REPLACE (row_no::INT AS row_no) FROM ({_NAMED_RESULTS}) WHERE row_no <= 1000
"""

RESULTS_CSV_EXPORT = f"""
SELECT row_no - 1 AS row_index, result_id, race_id, nullif(race_name, '') AS race_name, race_date,
       nullif(driver_name, '') AS driver_name, nullif(constructor_name, '') AS constructor_name, position_order, points
FROM ({_NAMED_RESULTS})
"""
