"""DuckDB SQL fragments shared by the job packages' ``sql`` modules.

The queries read the raw tables from views with the same names. They are single-node reference
implementations written for clarity, and intentionally share no logic with the jobs they validate.
"""

TYPED_RESULTS = r"""
SELECT * REPLACE (
    if(regexp_full_match(finish_position, '[0-9]{1,9}'), TRY_CAST(finish_position AS INT), NULL) AS finish_position,
    if(regexp_full_match(millis, '[0-9]{1,9}'), TRY_CAST(millis AS BIGINT), NULL) AS millis,
    if(regexp_full_match(fastest_lap, '[0-9]{1,9}'), TRY_CAST(fastest_lap AS INT), NULL) AS fastest_lap,
    if(regexp_full_match(fastest_lap_rank, '[0-9]{1,9}'), TRY_CAST(fastest_lap_rank AS INT), NULL) AS fastest_lap_rank,
    if(regexp_full_match(fastest_lap_speed, '[0-9]{1,9}(\.[0-9]+)?'), TRY_CAST(fastest_lap_speed AS DOUBLE), NULL)
        AS fastest_lap_speed)
FROM results
"""

SPLIT_NAME = "CASE WHEN race_year <= 2010 THEN 'train' ELSE 'test' END"


def histograms_sql(query: str, keys: str) -> str:
    """Build SQL for a 10-bin histogram per ``keys`` group. ``query`` must return non-null values in column ``x``."""
    return f"""
    WITH observed AS ({query}),
    ranges AS (
        SELECT {keys}, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM observed GROUP BY ALL),
    counts AS (
        SELECT {keys}, least(floor(10 * (x - lo) / (hi - lo) + 1e-9), 9)::INT AS bin_no, count(*) AS n
        FROM observed JOIN ranges USING ({keys}) GROUP BY ALL),
    bins AS (SELECT *, unnest(range(10))::INT AS bin_no FROM ranges)
    SELECT {keys}, bin_no, lo + bin_no * (hi - lo) / 10 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 10 AS bin_high,
           coalesce(n, 0) AS value_count
    FROM bins LEFT JOIN counts USING ({keys}, bin_no)
    """


def weighted_metrics_sql(query: str, label_col: str, prediction_col: str) -> str:
    """Build SQL for accuracy and class-weighted metrics per ``split_name`` in ``query``."""
    return f"""
    WITH forecast AS ({query}),
    truths AS (
        SELECT split_name, {label_col} AS class, count(*) AS n, count(*) FILTER ({label_col} = {prediction_col}) AS tp
        FROM forecast GROUP BY ALL),
    wrong_calls AS (
        SELECT split_name, {prediction_col} AS class, count(*) AS fp
        FROM forecast WHERE {label_col} <> {prediction_col} GROUP BY ALL),
    classes AS (
        SELECT *, if(tp = 0, 0, tp / (tp + coalesce(fp, 0))) AS p, tp / n AS r,
               if(tp = 0, 0, 2 * p * r / (p + r)) AS f1,
               coalesce(fp / (sum(n) OVER (PARTITION BY split_name) - n), 0) AS fpr
        FROM truths LEFT JOIN wrong_calls USING (split_name, class))
    SELECT split_name, sum(n)::BIGINT AS row_count, sum(tp) / sum(n) AS accuracy, avg(r) AS balanced_accuracy,
           sum(n * p) / sum(n) AS weighted_precision, sum(n * r) / sum(n) AS weighted_recall,
           sum(n * f1) / sum(n) AS weighted_f1, sum(n * fpr) / sum(n) AS weighted_fpr
    FROM classes GROUP BY ALL
    """


def roc_auc_sql(query: str, label_col: str) -> str:
    """Build SQL for the ROC AUC of ``score`` per ``split_name`` in ``query``, using the rank sum of the positives."""
    return f"""
    SELECT split_name, sum({label_col})::BIGINT AS positives, sum(1 - {label_col})::BIGINT AS negatives,
           (sum({label_col} * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY split_name ORDER BY score)
                    + (count(*) OVER (PARTITION BY split_name, score) - 1) / 2 AS mid_rank
          FROM ({query}))
    GROUP BY split_name
    """


def scale_by_season_sql(column: str) -> str:
    """Build a SQL expression that min-max scales ``column``. The enclosing query must define a ``season`` window."""
    min_expr = f"min({column}) OVER season"
    max_expr = f"max({column}) OVER season"
    return f"CASE WHEN {min_expr} = {max_expr} THEN 0 ELSE ({column} - {min_expr}) / ({max_expr} - {min_expr}) END"
