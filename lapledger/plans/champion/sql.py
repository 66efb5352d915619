"""DuckDB reference queries for the champion model inputs and the reports on the published model."""

from lapledger.plans.constructors.sql import (
    CONSTRUCTOR_FEATURES_SCALED,
    CONSTRUCTOR_SEASON_FEATURES,
)
from lapledger.plans.sql import SPLIT_NAME, roc_auc_sql, weighted_metrics_sql

CHAMPION_FIXED_SCORES = f"""
SELECT *, 1 / (1 + exp(7.9137 - 5.93 * race_count - 2.75 * lag1_avg)) AS prob_1, (prob_1 > 0.5)::INT AS prediction
FROM (SELECT series_id, race_year, constructor_id, constructor_ref,
             race_count, coalesce(lag1_avg, 0) AS lag1_avg, champion
      FROM ({CONSTRUCTOR_FEATURES_SCALED}) LEFT JOIN constructors USING (constructor_id))
"""

_SPLIT_SCORES = f"""
SELECT *, {SPLIT_NAME} AS split_name, round(5.93 * race_count + 2.75 * lag1_avg, 6) AS score
FROM ({CHAMPION_FIXED_SCORES})
"""

CHAMPION_FIXED_METRICS = f"""
SELECT * EXCLUDE (positives, negatives)
FROM ({weighted_metrics_sql(_SPLIT_SCORES, "champion", "prediction")})
JOIN ({roc_auc_sql(_SPLIT_SCORES, "champion")}) USING (split_name)
"""

CHAMPION_PROBABILITY_SURFACE = f"""
SELECT least(floor(10 * race_count + 1e-9), 9)::INT AS race_count_cell,
       least(floor(10 * lag1_avg + 1e-9), 9)::INT AS lag1_avg_cell,
       count(*) AS row_count, sum(champion)::BIGINT AS champion_count, avg(prob_1) AS mean_probability
FROM ({CHAMPION_FIXED_SCORES}) GROUP BY ALL
"""

CHAMPION_FIT_REPORT = f"""
SELECT *, missed / nullif(titles, 0) AS missed_share, false_fit / nullif(fitted, 0) AS false_fit_share
FROM (SELECT constructor_id, constructor_ref, sum(champion)::BIGINT AS titles, sum(prediction)::BIGINT AS fitted,
             count(*) FILTER (champion > prediction) AS missed, count(*) FILTER (champion < prediction) AS false_fit
      FROM ({CHAMPION_FIXED_SCORES}) GROUP BY ALL)
WHERE titles + fitted > 0
"""

CHAMPION_ERRORS_BY_DECADE = f"""
WITH errors AS (
    SELECT if(champion = 1, 'missed', 'false fit') AS error_kind, least(race_year // 10 * 10, 2000) AS decade_start,
           count(*) AS n
    FROM ({CHAMPION_FIXED_SCORES}) WHERE champion <> prediction AND race_year <= 2010 GROUP BY ALL),
cells AS (
    SELECT error_kind, unnest(range(1950, 2010, 10))::INT AS decade_start
    FROM (VALUES ('missed'), ('false fit')) kinds(error_kind))
SELECT error_kind, decade_start, coalesce(n, 0) AS error_count
FROM cells LEFT JOIN errors USING (error_kind, decade_start)
"""

CHAMPION_BOX_STATISTICS = f"""
WITH observed AS (
    SELECT feature, champion, x FROM ({CHAMPION_FIXED_SCORES}) UNPIVOT (x FOR feature IN (race_count, lag1_avg))),
boxes AS (
    SELECT feature, champion, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM observed GROUP BY ALL),
fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM observed JOIN boxes USING (feature, champion))
SELECT feature, champion, count(*) AS value_count, q1, q2, q3, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY ALL
"""


def _standardise_sql(name: str) -> str:
    value = f"coalesce({name}, 0)"
    train_window = "FILTER (race_year <= 2010) OVER ()"
    stddev = f"if(min({value}) {train_window} = max({value}) {train_window}, 1, stddev_pop({value}) {train_window})"
    return f"({value} - avg({value}) {train_window}) / {stddev} AS {name}"


_STANDARDISED_COLUMNS = (
    "race_count",
    "lag1_avg",
    "lag1_ptc",
    "lag1_pst",
    "lag2_pst",
    "avg_fastestspeed",
    "avg_fastestlap",
)

FEATURES_STANDARDISED = f"""
SELECT series_id, race_year, constructor_id, {SPLIT_NAME} AS split_name,
       {", ".join(map(_standardise_sql, _STANDARDISED_COLUMNS))}, champion
FROM ({CONSTRUCTOR_SEASON_FEATURES})
"""
