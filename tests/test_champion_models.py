"""Tests comparing the trained champion models with reference fits on features computed by DuckDB."""

import numpy as np
import pandas as pd
import pytest

from lapledger.learning.kernel import DEFAULT_NUM_LANDMARKS
from lapledger.plans.champion import selection
from lapledger.plans.constructors.sql import (
    CONSTRUCTOR_FEATURES_SCALED,
    CONSTRUCTOR_SEASON_FEATURES,
)
from tests import brute_force
from tests.comparing import query_to_pandas

KEY = ["race_year", "series_id", "constructor_id"]
EXPLANATORY_FEATURES = ["race_count", "lag1_avg"]
SELECTION_FEATURES = [
    *EXPLANATORY_FEATURES,
    "lag1_ptc",
    "lag1_pst",
    "lag2_pst",
    "avg_fastestspeed",
    "avg_fastestlap",
]
PREDICTIVE_FEATURES = [*SELECTION_FEATURES, "engineproblem"]


def sort_by_key(pdf):
    return pdf.sort_values(KEY, ignore_index=True)


def load_entries(data_dir, query):
    return sort_by_key(query_to_pandas(data_dir, query)).fillna(0)


def to_features_and_labels(pdf, features):
    return pdf[features].to_numpy(float), pdf.champion.to_numpy(int)


@pytest.fixture(scope="module")
def unscaled(medium_dir):
    return load_entries(medium_dir, CONSTRUCTOR_SEASON_FEATURES)


@pytest.fixture(scope="module")
def scaled(medium_dir):
    return load_entries(medium_dir, CONSTRUCTOR_FEATURES_SCALED).assign(lag1_ptc=0.0)


def assert_search(report, x, y, fit, rows_off):
    report = report.toPandas().sort_values(["c_value", "fold_no"])
    assert report.c_value.unique().tolist() == [0.1, 1, 10, 100, 1000]
    for c_value, scores in report.groupby("c_value"):
        expected = brute_force.cross_validation_accuracies(x, y, fit, c_value)
        assert scores.fold_rows.tolist() == [len(fold) for fold in np.array_split(x, 5)]
        assert (
            (scores.accuracy - expected).abs() * scores.fold_rows
        ).round().max() <= rows_off
        assert scores.mean_accuracy.tolist() == pytest.approx(
            [scores.accuracy.mean()] * 5
        )
    best_c = report[report.mean_accuracy == report.mean_accuracy.max()].c_value.min()
    assert report.is_best.tolist() == (report.c_value == best_c).tolist()


def test_logistic_grid_search_matches_exact_fits(spark, medium_dir, unscaled):
    x, y = to_features_and_labels(
        unscaled[unscaled.race_year <= 2010], SELECTION_FEATURES
    )
    report = selection.champion_logit_grid_search(spark, medium_dir)
    assert_search(
        report,
        brute_force.standardise(x, x),
        y,
        brute_force.logistic_weights,
        rows_off=0,
    )


def test_svm_grid_search_matches_exact_fits(spark, medium_dir, unscaled):
    x, y = to_features_and_labels(
        unscaled[unscaled.race_year <= 2010], SELECTION_FEATURES
    )
    report = selection.champion_svm_grid_search(spark, medium_dir)
    assert_search(report, x, y, brute_force.support_vector_weights, rows_off=1)


@pytest.mark.parametrize(
    "folder, needs_landmarks", [("odd_dir", False), ("medium_dir", True)]
)
def test_kernel_svm_search_matches_full_kernel_fits(
    spark, request, folder, needs_landmarks
):
    data_dir = request.getfixturevalue(folder)
    pdf = load_entries(data_dir, CONSTRUCTOR_SEASON_FEATURES)
    x, y = to_features_and_labels(pdf[pdf.race_year <= 2010], SELECTION_FEATURES)
    eigenvalues, eigenvectors = np.linalg.eigh(
        brute_force.rbf_kernel(x, 1 / (len(SELECTION_FEATURES) * x.var()))
    )
    assert (len(np.unique(x, axis=0)) > DEFAULT_NUM_LANDMARKS) == needs_landmarks
    report = selection.champion_kernel_svm_search(spark, data_dir)
    is_positive = eigenvalues > 1e-12
    full_kernel_features = eigenvectors[:, is_positive] * np.sqrt(
        eigenvalues[is_positive]
    )
    assert_search(
        report, full_kernel_features, y, brute_force.support_vector_weights, rows_off=1
    )


def test_comparison_selects_model_with_higher_test_accuracy(
    spark, medium_dir, unscaled
):
    report = {
        row.model_name: row
        for row in selection.champion_model_comparison(spark, medium_dir).collect()
    }
    x, y = to_features_and_labels(unscaled, SELECTION_FEATURES)
    is_train = (unscaled.race_year <= 2010).to_numpy()
    for name, fit, c_value, inputs in (
        ("linear_svm", brute_force.support_vector_weights, 10, x),
        (
            "logistic",
            brute_force.logistic_weights,
            0.1,
            brute_force.standardise(x, x[is_train]),
        ),
    ):
        metrics = report[name]
        train = (inputs[is_train], y[is_train])
        test = (inputs[~is_train], y[~is_train])
        weights = fit(*train, c_value)
        one_row_tolerance = 1.01 / is_train.sum()
        assert (metrics.c_value, metrics.train_rows, metrics.test_rows) == (
            c_value,
            is_train.sum(),
            (~is_train).sum(),
        )
        assert metrics.train_accuracy == pytest.approx(
            brute_force.accuracy(*train, weights), abs=one_row_tolerance
        )
        assert metrics.test_accuracy == pytest.approx(
            brute_force.accuracy(*test, weights)
        )
        cv_accuracies = brute_force.cross_validation_accuracies(*train, fit, c_value)
        assert metrics.cv_accuracy == pytest.approx(
            np.mean(cv_accuracies), abs=one_row_tolerance
        )
    svm = report["linear_svm"]
    logistic = report["logistic"]
    assert svm.chosen == (svm.test_accuracy > logistic.test_accuracy) != logistic.chosen


def test_partial_dependence_matches_brute_force(spark, medium_dir, unscaled):
    curves = (
        selection.champion_partial_dependence(spark, medium_dir)
        .toPandas()
        .sort_values("point_no")
    )
    x, y = to_features_and_labels(
        unscaled[unscaled.race_year <= 2010], SELECTION_FEATURES
    )
    weights = brute_force.logistic_weights(
        brute_force.standardise(x, x), y, c_value=0.1
    )
    grids = [np.unique(x[:, 0]), np.linspace(*np.quantile(x[:, 1], [0.05, 0.95]), 100)]
    for i, (feature, grid) in enumerate(zip(EXPLANATORY_FEATURES, grids)):
        grid_inputs = (np.where(np.arange(x.shape[1]) == i, value, x) for value in grid)
        expected = [
            brute_force.probability(brute_force.standardise(rows, x), weights).mean()
            for rows in grid_inputs
        ]
        curve = curves[curves.feature == feature]
        assert curve.grid_value.tolist() == pytest.approx(grid)
        assert curve.mean_probability.tolist() == pytest.approx(expected)
