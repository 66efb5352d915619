"""Scores, curves and metrics for the published second-place model. No training is required."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.numbers import to_indicator, sigmoid
from lapledger.learning.curves import (
    precision_recall_curve,
    rank_scores,
    roc_area,
    roc_curve,
    thinned_roc_curve,
)
from lapledger.learning.explanation import marginal_effects
from lapledger.learning.linear import LinearModel
from lapledger.learning.metrics import binary_metrics
from lapledger.plans.common import with_time_split
from lapledger.plans.drivers.steps import SECOND_PLACE_LAG_COLUMNS
from lapledger.plans.second_place.inputs import (
    LABEL,
    labelled_results,
    training_results,
)
from lapledger.sources.raw import RawTables

# Published coefficients: the change in second-place log-odds per unit of each unscaled feature.
PUBLISHED_MODEL = LinearModel(
    {
        "points": 0.3764,
        "grid": -0.0902,
        "driver_season_points": -0.0103,
        "second_rm1": 0.2461,
        "second_rm2": 0.2545,
        "second_rm3": 0.7038,
    },
    intercept=-4.0,
)


def second_place_fixed_scores(
    spark: SparkSession, data_dir: str, model: LinearModel = PUBLISHED_MODEL
) -> DataFrame:
    """Score every result with standings. ``score`` excludes the intercept, which only sets the decision threshold."""
    results = labelled_results(RawTables(spark, data_dir))
    scored = results.withColumn("score", model.rounded_sum())
    log_odds = F.col("score") + model.intercept
    return scored.select(
        "result_id",
        "driver_id",
        "race_year",
        LABEL,
        "score",
        sigmoid(log_odds).alias("prob_1"),
        to_indicator(log_odds > 0).alias("prediction"),
    )


def second_place_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve, with one point per distinct score."""
    return roc_curve(_ranked_scores(spark, data_dir))


def second_place_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve, with one point per distinct score."""
    return precision_recall_curve(_ranked_scores(spark, data_dir))


def approx_roc_curve(
    spark: SparkSession, data_dir: str, max_points: int = 2000
) -> DataFrame:
    """Downsample the ROC curve for plotting while preserving its AUC."""
    return thinned_roc_curve(_ranked_scores(spark, data_dir), max_points)


def second_place_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for the train and test splits."""
    scores = with_time_split(second_place_fixed_scores(spark, data_dir))
    return roc_area(rank_scores(scores, LABEL, "score", ["split_name"]), ["split_name"])


def second_place_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary classification metrics for the train and test splits."""
    scores = with_time_split(second_place_fixed_scores(spark, data_dir))
    return binary_metrics(scores, LABEL, "prediction", ["split_name"])


def second_place_marginal_effects(
    spark: SparkSession, data_dir: str, model: LinearModel = PUBLISHED_MODEL
) -> DataFrame:
    """Compute average marginal effects on the second-place probability over the training years (through 2010)."""
    return marginal_effects(
        training_results(RawTables(spark, data_dir)),
        model,
        flags=SECOND_PLACE_LAG_COLUMNS,
    )


def _ranked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_scores(second_place_fixed_scores(spark, data_dir), LABEL, "score")
