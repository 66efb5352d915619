"""DuckDB SQL for the published second-place model's features, scores and curves."""

from lapledger.plans.drivers.sql import DRIVER_FORM_FEATURES
from lapledger.plans.sql import SPLIT_NAME, roc_auc_sql

SECOND_PLACE_FIXED_SCORES = f"""
SELECT result_id, driver_id, race_year, second_place,
       round(0.3764 * points - 0.0902 * grid - 0.0103 * driver_season_points
             + 0.2461 * second_rm1 + 0.2545 * second_rm2 + 0.7038 * second_rm3, 6) AS score,
       1 / (1 + exp(4 - score)) AS prob_1, (score > 4)::INT AS prediction
FROM ({DRIVER_FORM_FEATURES})
"""

_THRESHOLDS = f"""
SELECT row_number() OVER falling AS point_no, score AS threshold,
       sum(rest) OVER falling / nullif(sum(rest) OVER (), 0) AS fpr,
       sum(seconds) OVER falling / nullif(sum(seconds) OVER (), 0) AS tpr,
       sum(seconds) OVER falling / sum(seconds + rest) OVER falling AS precision_value
FROM (SELECT score, sum(second_place) AS seconds, sum(1 - second_place) AS rest
      FROM ({SECOND_PLACE_FIXED_SCORES}) GROUP BY ALL)
WINDOW falling AS (ORDER BY score DESC)
"""

SECOND_PLACE_ROC_CURVE = f"SELECT point_no, threshold, fpr, tpr FROM ({_THRESHOLDS}) UNION ALL SELECT 0, NULL, 0, 0"

SECOND_PLACE_PR_CURVE = f"""
WITH curve AS ({_THRESHOLDS})
SELECT point_no, threshold, tpr AS recall_value, precision_value FROM curve
UNION ALL SELECT 0, NULL, 0, (SELECT precision_value FROM curve WHERE point_no = 1)
"""

_SPLIT_SCORES = f"SELECT *, {SPLIT_NAME} AS split_name FROM ({SECOND_PLACE_FIXED_SCORES}) WHERE race_year <= 2017"

SECOND_PLACE_AUC = roc_auc_sql(_SPLIT_SCORES, "second_place")

SECOND_PLACE_BINARY_METRICS = f"""
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS precision_value,
       if(tp = 0, 0, tp / (tp + fn)) AS recall_value,
       if(tp = 0, 0, 2 * precision_value * recall_value / (precision_value + recall_value)) AS f1,
       list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy
FROM (SELECT split_name,
             count(*) FILTER (second_place = 1 AND prediction = 1) AS tp,
             count(*) FILTER (second_place = 0 AND prediction = 1) AS fp,
             count(*) FILTER (second_place = 1 AND prediction = 0) AS fn,
             count(*) FILTER (second_place = 0 AND prediction = 0) AS tn
      FROM ({_SPLIT_SCORES}) GROUP BY ALL)
"""

_FEATURES = (
    "points",
    "grid",
    "driver_season_points",
    "second_rm1",
    "second_rm2",
    "second_rm3",
)

FEATURE_VECTORS_SCALED = f"""
SELECT result_id, second_place, [{", ".join(_FEATURES)}]::DOUBLE[] AS raw_vector,
       [{", ".join(f"coalesce({name} / nullif(stddev_samp({name}) OVER (), 0), 0)" for name in _FEATURES)}]
           AS scaled_vector
FROM ({DRIVER_FORM_FEATURES})
"""

SECOND_PLACE_MARGINAL_EFFECTS = f"""
WITH weights(feature, weight) AS (
    VALUES ('points', 0.3764), ('grid', -0.0902), ('driver_season_points', -0.0103),
           ('second_rm1', 0.2461), ('second_rm2', 0.2545), ('second_rm3', 0.7038)),
terms AS (
    SELECT feature, x, sum(weight::DOUBLE * x) OVER (PARTITION BY result_id) - 4 AS z
    FROM ({DRIVER_FORM_FEATURES}) UNPIVOT (x FOR feature IN ({", ".join(_FEATURES)})) JOIN weights USING (feature)
    WHERE race_year <= 2010)
SELECT feature, weight::DOUBLE AS coefficient,
       avg(if(feature LIKE 'second%', 1 / (1 + exp(-z - weight * (1 - x))) - 1 / (1 + exp(-z + weight * x)),
              weight / (2 + exp(z) + exp(-z)))) AS mean_effect
FROM weights LEFT JOIN terms USING (feature) GROUP BY feature, weight
"""
