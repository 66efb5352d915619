"""DuckDB SQL for the raw record counts and data quality audits."""

from lapledger.sources.schemas import RAW_COLUMNS

RACES_PER_NAME = "SELECT race_name, count(*) AS race_count FROM races GROUP BY ALL"

RETIREMENT_REASONS = """
SELECT status_text, count(*) AS result_count FROM results JOIN statuses USING (status_id)
WHERE status_text NOT LIKE '%Lap%' AND status_text <> 'Finished' GROUP BY ALL
"""

_PARTICIPATION_COUNTS = """count(*) AS result_count, count(DISTINCT driver_id) AS driver_count,
       count(DISTINCT constructor_id) AS constructor_count, count(DISTINCT race_id) AS race_count"""

ERA_PARTICIPATION_COUNTS = f"""
SELECT '1958_2010' AS era, {_PARTICIPATION_COUNTS}
FROM results JOIN races USING (race_id) WHERE race_year BETWEEN 1958 AND 2010
UNION ALL SELECT 'all', {_PARTICIPATION_COUNTS} FROM results
"""

_COLUMN_COUNTS = " UNION ALL ".join(
    rf"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count,
           count(*) FILTER (contains({column}::VARCHAR, '\N')) AS marker_count,
           count(*) FILTER ({column}::VARCHAR = '') AS empty_count
    FROM {table}
    """
    for table, columns in RAW_COLUMNS.items()
    if not table.endswith("_lines")
    for column in columns
)

MISSING_VALUE_PROFILE = f"""
SELECT *, (null_count + marker_count + empty_count) / nullif(row_count, 0) AS missing_share FROM ({_COLUMN_COUNTS})
"""

JOIN_LOSS_AUDIT = """
SELECT race_year, count(*) AS result_count,
       count(*) FILTER (NOT driver_ranked) AS no_driver_standing,
       count(*) FILTER (NOT constructor_ranked) AS no_constructor_standing,
       count(*) FILTER (driver_id NOT IN (SELECT driver_id FROM drivers)) AS no_driver,
       count(*) FILTER (constructor_id NOT IN (SELECT constructor_id FROM constructors)) AS no_constructor,
       count(*) FILTER (status_id NOT IN (SELECT status_id FROM statuses)) AS no_status,
       count(race_year) FILTER (driver_ranked AND constructor_ranked) AS kept_count
FROM (SELECT *,
             EXISTS (FROM driver_standings s WHERE s.race_id = r.race_id AND s.driver_id = r.driver_id)
                 AS driver_ranked,
             EXISTS (FROM constructor_standings s WHERE s.race_id = r.race_id AND s.constructor_id = r.constructor_id)
                 AS constructor_ranked
      FROM results r LEFT JOIN races USING (race_id))
GROUP BY race_year
"""

REPEATED_KEY_AUDIT = """
SELECT *, count(*) AS row_count
FROM (SELECT 'results' AS table_name, race_id, driver_id AS entrant_id, 0 AS stop_no FROM results
      UNION ALL SELECT 'driver_standings', race_id, driver_id, 0 FROM driver_standings
      UNION ALL SELECT 'constructor_standings', race_id, constructor_id, 0 FROM constructor_standings
      UNION ALL SELECT 'pit_stops', race_id, driver_id, stop_no FROM pit_stops)
GROUP BY ALL HAVING count(*) > 1
"""
