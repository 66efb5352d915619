"""DuckDB SQL for the data splits and baseline forecasts."""

from lapledger.plans.sql import SPLIT_NAME, TYPED_RESULTS, weighted_metrics_sql

POSITION_LABEL_INDEX = """
SELECT *, (dense_rank() OVER (ORDER BY label_count DESC, position_text) - 1)::INT AS label_index
FROM (SELECT result_id, position_text, count(*) OVER (PARTITION BY position_text) AS label_count FROM results)
"""

TIME_SPLIT_FOLDS = f"""
SELECT result_id, race_year, {SPLIT_NAME} AS split_name,
       if(race_year <= 2010, ntile(5) OVER (PARTITION BY split_name ORDER BY race_date, result_id) - 1, NULL)::INT
           AS fold_no
FROM results JOIN races USING (race_id) WHERE race_year <= 2017
"""

_GRID_FORECAST = f"""
SELECT {SPLIT_NAME} AS split_name, coalesce(nullif(finish_position, 999), 20) AS actual_position,
       if(grid < 1, 20, grid) AS predicted_position
FROM ({TYPED_RESULTS}) JOIN races USING (race_id) WHERE race_year <= 2017
"""

POSITION_CONFUSION_MATRIX = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY split_name, actual_position) AS actual_share
FROM (SELECT *, count(*) AS row_count FROM ({_GRID_FORECAST}) GROUP BY ALL)
"""

POSITION_WEIGHTED_METRICS = weighted_metrics_sql(
    _GRID_FORECAST, "actual_position", "predicted_position"
)

_POINTS_FORECAST = """
SELECT result_id, race_year, results.points, standings.points / race_round AS prediction
FROM results JOIN races USING (race_id)
JOIN (SELECT DISTINCT * FROM driver_standings) standings USING (race_id, driver_id)
WHERE race_year BETWEEN 2011 AND 2017 AND race_round > 0
"""

POINTS_REGRESSION_METRICS = f"""
SELECT coalesce(race_year::VARCHAR, 'all') AS period_name, count(*) AS row_count,
       avg((points - prediction) ^ 2) AS mse, avg(abs(points - prediction)) AS mae,
       1 - mse / nullif(var_pop(points), 0) AS r2
FROM ({_POINTS_FORECAST}) GROUP BY ROLLUP (race_year)
"""

POINTS_RESIDUALS = f"""
SELECT result_id, points, prediction, mean_y + slope * (prediction - mean_x) AS line_value,
       points - line_value AS residual
FROM (SELECT *, avg(points) OVER () AS mean_y, avg(prediction) OVER () AS mean_x,
             if(min(prediction) OVER () = max(prediction) OVER (), 0, regr_slope(points, prediction) OVER ()) AS slope
      FROM ({_POINTS_FORECAST}))
"""

SECOND_PLACE_HIT_RATE_BY_YEAR = f"""
SELECT race_year, count(*) AS row_count, count(*) FILTER (was_second) AS true_seconds,
       count(*) FILTER (was_called) AS called_seconds, count(*) FILTER (was_second AND was_called) AS hits,
       avg((was_second = was_called)::INT) AS accuracy, hits / nullif(true_seconds, 0) AS hit_rate
FROM (SELECT race_year, points = 18 AS was_second, prediction > 14.5 AND prediction < 19.5 AS was_called
      FROM ({_POINTS_FORECAST}))
GROUP BY race_year
"""
