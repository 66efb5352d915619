"""DuckDB SQL queries for the driver tables and their statistics."""

from lapledger.plans.sql import TYPED_RESULTS, histograms_sql

PIT_STOP_SUMMARY = """
SELECT race_id, driver_id, sum(millis)::BIGINT AS tot_pit_ms, round(avg(millis))::BIGINT AS avg_pit_ms,
       count(DISTINCT stop_no) AS pit_count, min(lap) AS first_pit_lap
FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY ALL
"""

DRIVER_RESULTS_JOINED = f"""
SELECT result_id, race_id, driver_id, constructor_id, grid, finish_position, position_order, r.points, laps,
       millis AS race_duration, fastest_lap, fastest_lap_rank, fastest_lap_speed,
       d.standing_position AS driver_st_position, d.points AS driver_season_points, d.wins AS driver_season_wins,
       race_year, race_date,
       c.standing_position AS const_st_position, c.points AS const_season_points, c.wins AS const_season_wins,
       tot_pit_ms, avg_pit_ms, pit_count, first_pit_lap
FROM ({TYPED_RESULTS}) r
JOIN races USING (race_id)
JOIN (SELECT DISTINCT * FROM driver_standings) d USING (race_id, driver_id)
JOIN (SELECT DISTINCT * FROM constructor_standings) c USING (race_id, constructor_id)
LEFT JOIN ({PIT_STOP_SUMMARY}) USING (race_id, driver_id)
"""


def _imputation_sql(joined: str) -> str:
    return f"""
    SELECT * REPLACE (
        coalesce(finish_position, 999) AS finish_position, coalesce(fastest_lap_rank, 999) AS fastest_lap_rank,
        coalesce(fastest_lap, 0) AS fastest_lap, coalesce(fastest_lap_speed, 0) AS fastest_lap_speed,
        coalesce(tot_pit_ms, 0) AS tot_pit_ms, coalesce(avg_pit_ms, 0) AS avg_pit_ms,
        coalesce(pit_count, 0) AS pit_count, coalesce(first_pit_lap, 0) AS first_pit_lap,
        coalesce(race_duration, avg(race_duration) OVER (PARTITION BY race_id)) AS race_duration)
    FROM ({joined})
    """


def _form_features_sql(imputed: str) -> str:
    return f"""
    SELECT *, (finish_rm1 = 2)::INT AS second_rm1, (finish_rm2 = 2)::INT AS second_rm2,
           (finish_rm3 = 2)::INT AS second_rm3
    FROM (
        SELECT *, (finish_position = 2)::INT AS second_place, if(finish_position = 2, 'yes', 'No') AS second_place_cat,
               lag(finish_position, 1, 999) OVER career AS finish_rm1,
               lag(finish_position, 2, 999) OVER career AS finish_rm2,
               lag(finish_position, 3, 999) OVER career AS finish_rm3
        FROM ({imputed})
        WINDOW career AS (PARTITION BY driver_id ORDER BY race_date, result_id))
    """


DRIVER_RESULTS_IMPUTED = _imputation_sql(DRIVER_RESULTS_JOINED)

DRIVER_FORM_FEATURES = _form_features_sql(DRIVER_RESULTS_IMPUTED)

DRIVER_RESULTS_READABLE = f"""
SELECT result_id, race_id, race_name, r.race_year, r.race_date, race_round, forename || surname AS driver_name,
       drivers.nationality AS driver_nat, constructor_name, grid, finish_position, position_order, points, laps,
       race_duration, fastest_lap, fastest_lap_rank, fastest_lap_speed, driver_st_position, driver_season_points,
       driver_season_wins, const_st_position, const_season_points, const_season_wins
FROM ({DRIVER_RESULTS_IMPUTED}) r
LEFT JOIN races USING (race_id) LEFT JOIN drivers USING (driver_id) LEFT JOIN constructors USING (constructor_id)
"""

DRIVER_SQL_VIEWS = f"""
SELECT result_id, race_id, race_name, f.race_year, race_round, forename || surname AS driver_name, constructor_name,
       position_order, driver_id, finish_position, points, second_place,
       finish_rm1, finish_rm2, finish_rm3, second_rm1, second_rm2, second_rm3
FROM ({DRIVER_FORM_FEATURES}) f
JOIN races USING (race_id) LEFT JOIN drivers USING (driver_id) LEFT JOIN constructors USING (constructor_id)
"""

DRIVER_TABLES_RUN = f"""
SELECT stage, race_year, count(*) AS row_count, sum(points) AS points_total,
       count(*) - count(finish_position) AS null_positions, count(*) - count(race_duration) AS null_durations
FROM (SELECT 'joined' AS stage, * FROM ({DRIVER_RESULTS_JOINED})
      UNION ALL BY NAME SELECT 'imputed' AS stage, * FROM ({DRIVER_RESULTS_IMPUTED})
      UNION ALL BY NAME SELECT 'readable' AS stage, * FROM ({DRIVER_RESULTS_READABLE})
      UNION ALL BY NAME SELECT 'features' AS stage, * FROM ({DRIVER_FORM_FEATURES}))
GROUP BY ALL
"""

_FIRST_LOAD = f"{DRIVER_RESULTS_JOINED} WHERE recorded_at < TIMESTAMP '2011-10-01'"

DRIVER_FEATURES_LATE_MERGE = f"""
SELECT result_id, n.driver_id, n.race_date, n.finish_position, n.race_duration,
       n.finish_rm1, n.finish_rm2, n.finish_rm3,
       CASE WHEN o.driver_id IS NULL THEN 'inserted'
            WHEN n.race_duration IS DISTINCT FROM o.race_duration OR n.finish_rm1 <> o.finish_rm1
                 OR n.finish_rm2 <> o.finish_rm2 OR n.finish_rm3 <> o.finish_rm3 THEN 'updated'
            ELSE 'kept' END AS change_kind
FROM ({DRIVER_FORM_FEATURES}) n LEFT JOIN ({_form_features_sql(_imputation_sql(_FIRST_LOAD))}) o USING (result_id)
"""

ZERO_POINT_RESULTS = f"""
SELECT result_id, race_id, driver_id, constructor_id, race_year, grid,
       coalesce(finish_position, 999) AS finish_position, position_order, laps,
       coalesce(race_duration, avg_race_duration) AS race_duration, max_race_laps, avg_race_duration
FROM (SELECT *, max(laps) OVER race AS max_race_laps, avg(race_duration) OVER race AS avg_race_duration
      FROM ({DRIVER_RESULTS_JOINED}) WINDOW race AS (PARTITION BY race_id))
WHERE points = 0
ORDER BY race_id DESC, position_order
"""

# The placeholder row of nulls does not affect the aggregates, but keeps every measure listed when there are no results.
_MEASURES = f"""
SELECT result_id, column_name, x::DOUBLE AS x
FROM ({DRIVER_RESULTS_READABLE} UNION ALL BY NAME SELECT 0 AS result_id) UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    race_year, race_round, grid, finish_position, position_order, points, laps, race_duration, fastest_lap,
    fastest_lap_rank, fastest_lap_speed, driver_st_position, driver_season_points, driver_season_wins,
    const_st_position, const_season_points, const_season_wins))
"""

RESULT_SUMMARY_STATISTICS = f"""
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
       min(x) AS min_value, max(x) AS max_value
FROM ({_MEASURES}) GROUP BY ALL
"""

RESULT_HISTOGRAMS = histograms_sql(
    f"SELECT * FROM ({_MEASURES}) WHERE x IS NOT NULL", "column_name"
)

RESULT_CORRELATION_MATRIX = f"""
WITH measures AS ({_MEASURES})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pair_count,
       nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM measures a JOIN measures b USING (result_id) GROUP BY ALL
"""
