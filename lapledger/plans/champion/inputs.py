"""Input datasets and features for the champion models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.scaling import Scaler
from lapledger.plans.common import ENTRY_KEY, in_training_years, with_time_split
from lapledger.plans.constructors.steps import (
    repartition_by_series,
    get_season_champions,
    build_entry_results,
    in_study_years,
    aggregate_result_features,
    scale_by_season,
    build_season_panel,
    join_on_entry_keys,
    with_lag_features,
)
from lapledger.sources.folders import checkpoint_dataframe
from lapledger.sources.raw import RawTables

LABEL = "champion"

EXPLANATORY_FEATURES = ("race_count", "lag1_avg")
PREDICTIVE_FEATURES = (
    "avg_fastestspeed",
    "avg_fastestlap",
    "race_count",
    "engineproblem",
    "lag1_ptc",
    "lag1_avg",
    "lag1_pst",
    "lag2_pst",
)
# Features used for model selection and regularisation tuning.
SELECTION_FEATURES = (
    *EXPLANATORY_FEATURES,
    "lag1_ptc",
    "lag1_pst",
    "lag2_pst",
    "avg_fastestspeed",
    "avg_fastestlap",
)


def prepare_model_features(
    panel_df: DataFrame, raw: RawTables, features: Sequence[str]
) -> DataFrame:
    """Scale ``features`` within each season and fill their nulls with 0."""
    return scale_by_season(panel_df, raw, features).fillna(0, subset=list(features))


def build_explanatory_entries(raw: RawTables) -> DataFrame:
    """Return each entry with its label and the explanatory model's two scaled features.

    Unlike the full panel, this needs no season positions, so only the leaders' standings are shuffled.
    """
    entries_df = aggregate_result_features(
        build_entry_results(raw).filter(in_study_years())
    )
    labelled_df = join_on_entry_keys(
        entries_df, get_season_champions(raw).select(*ENTRY_KEY, F.lit(1).alias(LABEL))
    ).fillna({LABEL: 0})
    panel_df = with_lag_features(
        repartition_by_series(labelled_df, raw), ["lag1_avg"]
    ).select(*ENTRY_KEY, *EXPLANATORY_FEATURES, LABEL)
    return prepare_model_features(panel_df, raw, EXPLANATORY_FEATURES)


def build_selection_entries(raw: RawTables) -> DataFrame:
    """Return each entry with its label and unscaled model selection features, filling nulls with 0."""
    return (
        build_season_panel(raw).select(*ENTRY_KEY, *SELECTION_FEATURES, LABEL).fillna(0)
    )


def features_standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the constructor features, fitting on the training years only to avoid data leakage."""
    entries_df = checkpoint_dataframe(
        build_selection_entries(RawTables(spark, data_dir))
    )
    scaler = Scaler.standardising(
        entries_df.filter(in_training_years()), SELECTION_FEATURES
    )
    return with_time_split(scaler.apply(entries_df)).select(
        *ENTRY_KEY, "split_name", *SELECTION_FEATURES, LABEL
    )
