"""RBF kernel features that let a linear classifier approximate a kernel machine.

An exact kernel machine compares all pairs of rows. The Nystroem method (Williams and Seeger, 2001)
compares each row with a fixed number of landmark rows instead; every row is still used for
training. The kernel is exact when there are no more distinct rows than landmarks.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_LANDMARKS = 128

# Landmark kernel eigenvalues below this fraction of the largest are treated as numerical noise.
_EIGENVALUE_TOLERANCE = 1e-11


def default_gamma(df: DataFrame, features: Sequence[str]) -> float:
    """Return ``1 / (n_features * variance)`` over all feature values, or 1 if the variance is zero or null."""
    values_df = df.select(
        F.explode(F.array(*(F.col(name).cast("double") for name in features))).alias(
            "value"
        )
    )
    variance = values_df.agg(F.var_pop("value")).first()[0]
    return 1.0 / (len(features) * variance) if variance else 1.0


def build_rbf_feature_map(
    df: DataFrame,
    features: Sequence[str],
    gamma: float,
    num_landmarks: int = DEFAULT_NUM_LANDMARKS,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a feature map whose dot products approximate ``exp(-gamma * squared distance)``."""
    # Hash single-precision values so landmark selection is stable when a mean differs in its last bit.
    row_hash = F.xxhash64(*(F.col(name).cast("float") for name in features))
    sampled_rows = (
        df.select(*features)
        .distinct()
        .orderBy(row_hash, *features)
        .limit(num_landmarks)
        .collect()
    )
    landmarks = np.array(sampled_rows or [[0.0] * len(features)], dtype=float)
    centroid = landmarks.mean(axis=0)

    def rbf_kernel(matrix: np.ndarray) -> np.ndarray:
        left = matrix - centroid
        right = landmarks - centroid
        squared_distances = (
            (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
        )
        return np.exp(-gamma * np.maximum(squared_distances, 0.0))

    eigenvalues, eigenvectors = np.linalg.eigh(rbf_kernel(landmarks))
    above_tolerance = eigenvalues > _EIGENVALUE_TOLERANCE * eigenvalues.max()
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    return lambda matrix: rbf_kernel(matrix) @ whitening
