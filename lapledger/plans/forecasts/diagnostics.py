"""Random forest diagnostics: residual trends and a feature comparison with the second-place model."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.learning.explanation import feature_ranking
from lapledger.learning.forest import ForestSettings
from lapledger.learning.residuals import residual_trend
from lapledger.plans.forecasts.forests import FORESTS, POINTS_FOREST, ForestData
from lapledger.plans.second_place.inputs import FEATURES
from lapledger.plans.second_place.models import likeliest_model
from lapledger.session import run_concurrently
from lapledger.sources.raw import RawTables
from lapledger.sources.tables import replace_table, create_small_dataframe

TREND_TABLE = "forest_residual_trend"

# Map the logistic model's lagged second-place indicators to the forest's lagged finishing positions.
_COUNTERPARTS = {"second_rm1": "finish_rm1", "second_rm3": "finish_rm3"}


def forest_residual_trend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = ForestSettings.trees,
) -> DataFrame:
    """Write each forest's mean and robustly smoothed test residuals across 20 prediction bins."""
    data = ForestData(RawTables(spark, data_dir), out_dir)

    def compute_trend(name: str, settings: ForestSettings) -> DataFrame:
        predictions = data.forecast(data.grow(replace(settings, trees=trees)))
        return residual_trend(predictions, "prediction", settings.label).select(
            F.lit(name).alias("model_name"), "*"
        )

    trends = run_concurrently(
        spark, *(partial(compute_trend, *forest) for forest in FORESTS.items())
    )
    return replace_table(
        reduce(DataFrame.union, trends).coalesce(1), out_dir, TREND_TABLE
    )


def driver_model_feature_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = POINTS_FOREST,
) -> DataFrame:
    """Compare each feature's coefficient in the second-place model with its importance in the points forest."""
    data = ForestData(
        RawTables(spark, data_dir), out_dir, forecasts=False, extra=FEATURES
    )
    training = data.training_years(POINTS_FOREST)
    coefficients, importances = run_concurrently(
        spark,
        lambda: likeliest_model(training).coefficients,
        lambda: data.grow(settings).importances(),
    )
    name_map = {
        src: dst for src, dst in _COUNTERPARTS.items() if dst in importances
    } | {c: c for c in importances}
    pairs = {name: name_map.get(name) for name in coefficients}
    pairs |= {name: name for name in importances if name not in pairs.values()}
    logistic = feature_ranking(spark, coefficients, "coefficient").toDF(
        "feature", "coefficient", "coefficient_rank"
    )
    forest = feature_ranking(spark, importances, "importance").withColumnRenamed(
        "feature", "forest_feature"
    )
    feature_names = create_small_dataframe(
        spark, pairs.items(), "feature string, forest_feature string"
    )
    comparison = feature_names.join(logistic, "feature", "left").join(
        forest, "forest_feature", "left"
    )
    return comparison.select(
        *feature_names.columns, *logistic.columns[1:], *forest.columns[1:]
    )
