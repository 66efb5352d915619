"""Tests comparing model fitting, curves, metrics and smoothing with reference implementations on synthetic data."""

import numpy as np
import pytest
from lapledger.learning.kernel import default_gamma, build_rbf_feature_map
from lapledger.learning.linear import LinearModel
from lapledger.sources.tables import create_small_dataframe
from tests import brute_force

FEATURES = ["a", "b", "c"]


def create_labelled_df(spark, x, y):
    rows = [
        (i, *map(float, values), int(label), i % 3)
        for i, (values, label) in enumerate(zip(x, y))
    ]
    return create_small_dataframe(
        spark, rows, "id int, a double, b double, c double, label int, fold int"
    ).coalesce(2)


@pytest.fixture(scope="module")
def sample():
    """Generate features on very different scales with noisy, imbalanced labels."""
    rng = np.random.default_rng(11)
    x = rng.normal(size=(300, 3)) * [1, 50, 0.05] + [0, 200, 0]
    return x, (x @ [1.5, 0.02, -10] - 6 + rng.logistic(size=300) > 0).astype(int)


def test_model_save_load_round_trip_is_exact(spark, tmp_path):
    model = LinearModel({"b": 0.1 + 0.2, "a": -1e-300}, intercept=1 / 3)
    model.save(spark, str(tmp_path / "model"))
    assert list(
        LinearModel.load(spark, str(tmp_path / "model")).terms().items()
    ) == list(model.terms().items())


def test_rbf_features_reproduce_kernel_when_every_row_is_a_landmark(spark, sample):
    x, y = (array[:60] for array in sample)
    df = create_labelled_df(spark, x, y)
    gamma = default_gamma(df, FEATURES)
    rbf_features = build_rbf_feature_map(df, FEATURES, gamma)(x)
    assert gamma == pytest.approx(1 / (3 * x.var()))
    assert rbf_features @ rbf_features.T == pytest.approx(
        brute_force.rbf_kernel(x, gamma), abs=1e-7
    )
