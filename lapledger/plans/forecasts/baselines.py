"""Evaluate two naive baselines that a trained model must outperform.

Grid position predicts finishing position, and the driver's season average predicts race points.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.numbers import recode
from lapledger.learning.metrics import (
    class_weighted_metrics,
    confusion_matrix,
    regression_metrics,
)
from lapledger.learning.residuals import smooth_residuals, with_line_residuals
from lapledger.plans.common import (
    BACK_OF_FIELD_POSITION,
    RACE_DRIVER_KEY,
    UNCLASSIFIED_POSITION,
    in_test_years,
    cast_result_columns,
    with_time_split,
)
from lapledger.plans.forecasts.calls import hit_rates, with_second_place_calls
from lapledger.plans.lookups import (
    lookup_by_id,
    lookup_by_race_keys,
    join_race_standings,
    with_race,
)
from lapledger.sources.folders import checkpoint_dataframe
from lapledger.sources.raw import RawTables
from lapledger.sources.tables import create_small_dataframe


def position_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of grid versus finishing position for the train and test splits."""
    return confusion_matrix(
        _grid_forecast(spark, data_dir),
        "actual_position",
        "predicted_position",
        ["split_name"],
    )


def position_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and class-weighted metrics for the grid position baseline."""
    predictions = _grid_forecast(spark, data_dir)
    return class_weighted_metrics(
        predictions, "actual_position", "predicted_position", ["split_name"]
    )


def residual_smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the residuals of a linear fit of finishing order on grid position to show where it is biased."""
    return smooth_residuals(
        RawTables(spark, data_dir).results.filter("grid > 0"), "grid", "position_order"
    )


def points_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the season-average points baseline, per test year and overall."""
    periods = F.explode(F.array(F.col("race_year").cast("string"), F.lit("all")))
    predictions = _points_forecast(spark, data_dir).withColumn("period_name", periods)
    # A null placeholder row keeps the overall period when the input is empty, without affecting the metrics.
    placeholder = create_small_dataframe(spark, [("all",)], "period_name string")
    padded = predictions.unionByName(placeholder, allowMissingColumns=True)
    return regression_metrics(padded, "points", "prediction", ["period_name"])


def points_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test result's residual from a linear fit of actual on predicted points."""
    predictions = checkpoint_dataframe(
        _points_forecast(spark, data_dir).drop("race_year")
    )
    return with_line_residuals(predictions, "prediction", "points")


def second_place_hit_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive second-place predictions from predicted points and report the hit rate per test year."""
    return hit_rates(
        with_second_place_calls(_points_forecast(spark, data_dir)), ["race_year"]
    )


def _grid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    results = with_race(cast_result_columns(raw.results), raw, "race_year").fillna(
        {"finish_position": UNCLASSIFIED_POSITION}
    )
    return with_time_split(results).select(
        "split_name",
        recode(
            F.col("finish_position"), UNCLASSIFIED_POSITION, BACK_OF_FIELD_POSITION
        ).alias("actual_position"),
        F.when(F.col("grid") >= 1, F.col("grid"))
        .otherwise(BACK_OF_FIELD_POSITION)
        .alias("predicted_position"),
    )


def _points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict points from the season average, filtering both large tables to the test years before joining."""
    raw = RawTables(spark, data_dir)
    races = raw.races.filter(in_test_years() & (F.col("race_round") > 0)).select(
        "race_id", "race_year", "race_round"
    )
    season_points = raw.driver_standings.select(
        *RACE_DRIVER_KEY, F.col("points").alias("driver_season_points")
    )
    results = lookup_by_id(raw.results, raw, races, "inner")
    standings = join_race_standings(races.select("race_id"), season_points)
    season_average = F.try_divide("driver_season_points", "race_round").alias(
        "prediction"
    )
    joined = lookup_by_race_keys(results, raw, standings, RACE_DRIVER_KEY, "inner")
    return joined.select("result_id", "race_year", "points", season_average)
