"""DuckDB reference queries for the expected contents of the streaming tables once all rows have arrived."""

from lapledger.plans.drivers.sql import PIT_STOP_SUMMARY
from lapledger.plans.sql import TYPED_RESULTS

STREAM_PIT_STOP_SUMMARY = PIT_STOP_SUMMARY

STREAM_RESULT_ENRICHMENT = f"""
SELECT result_id, race_id, driver_id, constructor_id, points, finish_position, millis, fastest_lap_speed,
       series_id, race_year, race_round, circuit_id, constructor_ref, status_text
FROM ({TYPED_RESULTS})
LEFT JOIN races USING (race_id) LEFT JOIN constructors USING (constructor_id) LEFT JOIN statuses USING (status_id)
"""

STREAM_CONSTRUCTOR_SEASON_TOTALS = f"""
SELECT series_id, race_year, constructor_id, count(*) AS result_count, count(finish_position) AS race_count,
       avg(points) AS avgpoints_c, avg(fastest_lap) AS avg_fastestlap, avg(fastest_lap_speed) AS avg_fastestspeed,
       avg((status_id = 5)::INT) AS engineproblem, count(DISTINCT driver_id) AS unique_drivers
FROM ({TYPED_RESULTS}) JOIN races USING (race_id) GROUP BY ALL
"""

STREAM_DRIVER_RECENT_FORM = f"""
SELECT driver_id, len(finishes) AS result_count, last_race_date, coalesce(finishes[1], 999) AS finish_rm1,
       coalesce(finishes[2], 999) AS finish_rm2, coalesce(finishes[3], 999) AS finish_rm3,
       (finish_rm1 = 2)::INT AS second_rm1, (finish_rm2 = 2)::INT AS second_rm2, (finish_rm3 = 2)::INT AS second_rm3
FROM (SELECT driver_id, max(race_date) AS last_race_date,
             list(finish_position ORDER BY race_date DESC, result_id DESC) AS finishes
      FROM ({TYPED_RESULTS}) JOIN races USING (race_id) GROUP BY ALL)
"""

STREAM_LATEST_STANDINGS = """
SELECT series_id, race_year, constructor_id, race_id, race_round, points, standing_position, wins
FROM constructor_standings JOIN races USING (race_id)
QUALIFY row_number() OVER (
    PARTITION BY series_id, race_year, constructor_id ORDER BY race_round DESC, race_id DESC) = 1
"""
