"""Hyperparameter tuning, model selection and interpretation for the champion classifiers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapledger.learning.explanation import dependence_grid, partial_dependence
from lapledger.learning.joint_fit import HINGE, LOGISTIC, Candidate, TrainingSet
from lapledger.learning.kernel import (
    DEFAULT_NUM_LANDMARKS,
    default_gamma,
    build_rbf_feature_map,
)
from lapledger.learning.linear import LinearModel
from lapledger.learning.validation import (
    Assessment,
    assess,
    cross_validate,
    search_report,
)
from lapledger.operators.scaling import Scaler
from lapledger.operators.splits import with_contiguous_folds
from lapledger.plans.champion.inputs import (
    EXPLANATORY_FEATURES,
    LABEL,
    SELECTION_FEATURES,
    build_selection_entries,
)
from lapledger.plans.common import in_test_years, in_training_years
from lapledger.session import run_concurrently
from lapledger.sources.folders import checkpoint_dataframe
from lapledger.sources.raw import RawTables
from lapledger.sources.tables import create_small_dataframe

# Search grid for C (inverse regularisation strength) and the value selected for each model.
C_VALUES = (0.1, 1.0, 10.0, 100.0, 1000.0)
LOGISTIC_C = 0.1
SVM_C = 10.0


def champion_logit_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune C for logistic regression on standardised features, by accuracy over five chronological folds."""
    train_df = _build_chronological_folds(
        build_selection_entries(RawTables(spark, data_dir))
    )
    standardised_df = Scaler.standardising(train_df, SELECTION_FEATURES).apply(train_df)
    return search_report(
        spark, cross_validate(_build_training_set(standardised_df), LOGISTIC, C_VALUES)
    )


def champion_svm_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune C for a linear SVM by accuracy over five chronological folds."""
    train_df = _build_chronological_folds(
        build_selection_entries(RawTables(spark, data_dir))
    )
    return search_report(
        spark, cross_validate(_build_training_set(train_df), HINGE, C_VALUES)
    )


def champion_kernel_svm_search(
    spark: SparkSession, data_dir: str, landmarks: int = DEFAULT_NUM_LANDMARKS
) -> DataFrame:
    """Tune C for an RBF-kernel SVM by accuracy over five chronological folds.

    The kernel's gamma and landmarks are computed once from the training data, without using labels.
    """
    train_df = _build_chronological_folds(
        build_selection_entries(RawTables(spark, data_dir))
    )
    gamma = default_gamma(train_df, SELECTION_FEATURES)
    feature_map = build_rbf_feature_map(train_df, SELECTION_FEATURES, gamma, landmarks)
    return search_report(
        spark,
        cross_validate(
            _build_training_set(train_df, feature_map=feature_map), HINGE, C_VALUES
        ),
    )


def champion_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the linear SVM or logistic regression by test accuracy, preferring logistic regression on a tie."""
    entries_df = checkpoint_dataframe(
        build_selection_entries(RawTables(spark, data_dir))
    )
    train_df = _build_chronological_folds(entries_df)
    test_df = entries_df.filter(in_test_years())
    scaler = Scaler.standardising(train_df, SELECTION_FEATURES)
    svm_metrics, logistic_metrics = run_concurrently(
        spark,
        lambda: _evaluate_model(train_df, test_df, HINGE, SVM_C),
        lambda: _evaluate_model(
            scaler.apply(train_df), scaler.apply(test_df), LOGISTIC, LOGISTIC_C
        ),
    )

    is_svm_better = (svm_metrics.test_accuracy or 0.0) > (
        logistic_metrics.test_accuracy or 0.0
    )
    schema = (
        "model_name string, c_value double, train_rows bigint, test_rows bigint, "
        "train_accuracy double, cv_accuracy double, test_accuracy double, chosen boolean"
    )
    return create_small_dataframe(
        spark,
        [
            ("linear_svm", *svm_metrics, is_svm_better),
            ("logistic", *logistic_metrics, not is_svm_better),
        ],
        schema,
    )


def champion_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the selected model's title probability on finishes and prior-season points."""
    train_df = checkpoint_dataframe(
        build_selection_entries(RawTables(spark, data_dir)).filter(in_training_years())
    )
    scaler = Scaler.standardising(train_df, SELECTION_FEATURES)
    training_set = TrainingSet(
        scaler.apply(train_df), SELECTION_FEATURES, LABEL, stored=True
    )
    (weights,) = training_set.fit([Candidate(LOGISTIC, LOGISTIC_C)])
    model = LinearModel.from_weights(SELECTION_FEATURES, weights).on_unscaled(scaler)
    grids = run_concurrently(
        spark,
        *(partial(dependence_grid, train_df, name) for name in EXPLANATORY_FEATURES)
    )
    return partial_dependence(
        train_df, model, dict(zip(EXPLANATORY_FEATURES, grids, strict=True))
    )


def _build_chronological_folds(entries_df: DataFrame) -> DataFrame:
    """Materialise the training entries and split them into five chronological folds."""
    return with_contiguous_folds(
        entries_df.filter(in_training_years()),
        ["race_year", "series_id", "constructor_id"],
    )


def _evaluate_model(
    train_df: DataFrame, test_df: DataFrame, loss: str, c_value: float
) -> Assessment:
    return assess(
        _build_training_set(train_df),
        TrainingSet(test_df, SELECTION_FEATURES, LABEL),
        loss,
        c_value,
    )


def _build_training_set(df: DataFrame, **options) -> TrainingSet:
    return TrainingSet(
        df, SELECTION_FEATURES, LABEL, fold="fold_no", stored=True, **options
    )
