"""DuckDB reference queries for the constructor tables and reports."""

from lapledger.plans.sql import TYPED_RESULTS, histograms_sql, scale_by_season_sql

CONSTRUCTOR_RESULT_INFO = rf"""
SELECT result_id, race_id, driver_id, constructor_id,
       if(contains(car_number, '\N'), NULL, car_number) AS car_number, grid, finish_position,
       if(contains(position_text, '\N'), NULL, position_text) AS position_text, position_order, points, laps,
       if(contains(time_text, '\N'), NULL, time_text) AS time_text, millis, fastest_lap, fastest_lap_rank,
       if(contains(fastest_lap_time, '\N'), NULL, fastest_lap_time) AS fastest_lap_time, fastest_lap_speed,
       status_id, series_id, race_year, race_round, circuit_id,
       if(contains(constructor_ref, '\N'), NULL, constructor_ref) AS constructor_ref
FROM ({TYPED_RESULTS}) LEFT JOIN races USING (race_id) LEFT JOIN constructors USING (constructor_id)
"""

CONSTRUCTOR_CHAMPIONSHIPS = """
SELECT DISTINCT race_id, constructor_id, points, standing_position, position_text, wins,
       series_id, race_year, race_round, constructor_ref
FROM constructor_standings LEFT JOIN races USING (race_id) LEFT JOIN constructors USING (constructor_id)
"""

_FINAL_STANDINGS = """
SELECT * FROM constructor_standings JOIN races USING (race_id)
QUALIFY race_round = max(race_round) OVER (PARTITION BY series_id, race_year)
"""

_CIRCUIT_WINS = ", ".join(
    f"avg(wins) FILTER (circuit_id = {circuit}) AS gp_{circuit}"
    for circuit in (*range(1, 65), 68, 69, 70, 71, 73)
)


def _season_features_sql(results_sql: str) -> str:
    return f"""
    WITH entries AS (
        SELECT series_id, race_year, constructor_id, avg(fastest_lap_speed) AS avg_fastestspeed,
               avg(fastest_lap) AS avg_fastestlap, count(finish_position) AS race_count,
               avg((status_id = 5)::INT) AS engineproblem, avg(points) AS avgpoints_c,
               count(DISTINCT driver_id) AS unique_drivers
        FROM ({results_sql}) JOIN races USING (race_id) WHERE race_year BETWEEN 1950 AND 2017 GROUP BY ALL),
    outcomes AS (
        SELECT series_id, race_year, constructor_id, min(standing_position) AS season_position,
               bool_or(standing_position = 1) AS won
        FROM ({_FINAL_STANDINGS}) GROUP BY ALL),
    circuits AS (
        SELECT series_id, race_year, constructor_id, {_CIRCUIT_WINS}
        FROM (SELECT DISTINCT * FROM constructor_standings) JOIN races USING (race_id) GROUP BY ALL)
    SELECT series_id, race_year, constructor_id, avg_fastestspeed, avg_fastestlap, race_count, engineproblem,
           constructor_ref, avgpoints_c, 1 AS participation, COLUMNS('^gp_'), unique_drivers, season_position,
           lag(avgpoints_c) OVER history AS lag1_avg, lag(avgpoints_c, 2) OVER history AS lag2_avg,
           lag(1) OVER history AS lag1_ptc, lag(1, 2) OVER history AS lag2_ptc,
           lag(season_position) OVER history AS lag1_pst, lag(season_position, 2) OVER history AS lag2_pst,
           coalesce(won, false)::INT AS champion
    FROM entries
    LEFT JOIN outcomes USING (series_id, race_year, constructor_id)
    LEFT JOIN circuits USING (series_id, race_year, constructor_id)
    LEFT JOIN constructors USING (constructor_id)
    WINDOW history AS (PARTITION BY series_id, constructor_id ORDER BY race_year)
    """


CONSTRUCTOR_SEASON_FEATURES = _season_features_sql(TYPED_RESULTS)

_HISTOGRAM_FEATURES = "avg_fastestspeed, avg_fastestlap, race_count, engineproblem, avgpoints_c, unique_drivers, season_position"
_SCALED_FEATURES = (
    f"{_HISTOGRAM_FEATURES}, lag1_avg, lag2_avg, lag1_pst, lag2_pst".split(", ")
)

CONSTRUCTOR_FEATURES_SCALED = f"""
SELECT series_id, race_year, constructor_id,
       {", ".join(f"{scale_by_season_sql(name)} AS {name}" for name in _SCALED_FEATURES)}, champion
FROM ({CONSTRUCTOR_SEASON_FEATURES}) WINDOW season AS (PARTITION BY series_id, race_year)
"""

CONSTRUCTOR_FEATURE_HISTOGRAMS = histograms_sql(
    f"""
    SELECT scaling, feature, x
    FROM (SELECT 'raw' AS scaling, {_HISTOGRAM_FEATURES} FROM ({CONSTRUCTOR_SEASON_FEATURES})
          UNION ALL SELECT 'scaled', {_HISTOGRAM_FEATURES} FROM ({CONSTRUCTOR_FEATURES_SCALED}))
    UNPIVOT (x FOR feature IN ({_HISTOGRAM_FEATURES}))
    """,
    "scaling, feature",
)

CONSTRUCTOR_TABLES_RUN = f"""
SELECT stage, race_year, count(*) AS row_count, count(DISTINCT constructor_id) AS constructor_count,
       count(*) - count(constructor_ref) AS unnamed_rows
FROM (SELECT 'result_info' AS stage, * FROM ({CONSTRUCTOR_RESULT_INFO})
      UNION ALL BY NAME SELECT 'championships' AS stage, * FROM ({CONSTRUCTOR_CHAMPIONSHIPS})
      UNION ALL BY NAME SELECT 'features' AS stage, * FROM ({CONSTRUCTOR_SEASON_FEATURES}))
GROUP BY ALL
"""

_FIRST_LOAD = _season_features_sql(
    f"{TYPED_RESULTS} WHERE recorded_at < TIMESTAMP '2011-10-01'"
)
_CHANGED_CONDITION = " OR ".join(
    f"abs(n.{name} - o.{name}) > 1e-9 OR (n.{name} IS NULL) <> (o.{name} IS NULL)"
    for name in ("race_count", "unique_drivers", "avgpoints_c", "lag1_avg", "lag2_avg")
)

CONSTRUCTOR_FEATURES_REFRESH = f"""
SELECT series_id, race_year, constructor_id, n.race_count, n.unique_drivers, n.avgpoints_c, n.lag1_avg, n.lag2_avg,
       CASE WHEN o.race_count IS NULL THEN 'inserted' WHEN {_CHANGED_CONDITION} THEN 'updated' ELSE 'kept' END AS change_kind
FROM ({CONSTRUCTOR_SEASON_FEATURES}) n LEFT JOIN ({_FIRST_LOAD}) o USING (series_id, race_year, constructor_id)
"""

SEASON_CHAMPIONS = f"""
SELECT series_id, race_year, constructor_id, constructor_ref, race_round AS last_round,
       max(points) AS points, max(wins) AS wins
FROM ({_FINAL_STANDINGS}) LEFT JOIN constructors USING (constructor_id)
WHERE standing_position = 1 GROUP BY ALL
"""

LATEST_CHAMPIONS = f"""
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY race_year DESC, constructor_id)::INT AS recency,
       race_year, constructor_id, constructor_ref
FROM ({SEASON_CHAMPIONS}) QUALIFY recency <= 5
"""

CONSTRUCTOR_TITLE_COUNTS = f"""
SELECT constructor_ref, count(*) AS title_count
FROM ({SEASON_CHAMPIONS}) WHERE constructor_ref IS NOT NULL GROUP BY ALL
"""

CONSTRUCTOR_SINGLE_WIN_COUNTS = """
SELECT constructor_ref, count(*) AS standing_count
FROM (SELECT DISTINCT * FROM constructor_standings WHERE wins = 1) JOIN constructors USING (constructor_id)
GROUP BY ALL
"""
