"""Single-process NumPy reference implementations of the models and metrics. They share no code with the library."""

import numpy as np


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.c_[x, np.ones(len(x))]


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -add_intercept(x) @ weights))


def log_loss(y: np.ndarray, p: np.ndarray) -> float:
    return -np.log(np.where(y == 1, p, 1 - p)).mean()


def standardise(x: np.ndarray, x_train: np.ndarray) -> np.ndarray:
    return (x - x_train.mean(axis=0)) / np.where(
        np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), 1.0
    )


def logistic_weights(
    x: np.ndarray, y: np.ndarray, c_value: float = np.inf, intercept: bool = True
) -> np.ndarray:
    """Fit logistic regression with damped Newton steps, iterating well past convergence. The intercept comes last."""
    design_matrix = np.c_[x, np.full(len(x), float(intercept))]
    penalty = np.diag([1 / c_value] * x.shape[1] + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(120):
        p = probability(x, weights)
        hessian = design_matrix.T @ (design_matrix * (p * (1 - p))[:, None]) + penalty
        weights += (
            0.5
            * np.linalg.pinv(hessian)
            @ (design_matrix.T @ (y - p) - penalty @ weights)
        )
    return weights


def fitted_probability(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return probability(x, logistic_weights(x, y))


def support_vector_weights(x: np.ndarray, y: np.ndarray, c_value: float) -> np.ndarray:
    """Solve the hinge-loss linear SVM exactly with a primal-dual interior point method. The intercept comes last."""
    signed_x = add_intercept(x) * (2 * y - 1)[:, None]
    penalty = np.diag([1 / c_value] * x.shape[1] + [0.0])
    weights = np.zeros(signed_x.shape[1])
    slack, surplus, alpha, mu = (
        np.full(len(x), initial) for initial in (2.0, 1.0, 0.5, 0.5)
    )
    for _ in range(500):
        gap = (alpha @ surplus + mu @ slack) / (2 * len(x))
        if gap < 1e-11:
            break
        scaling = slack / mu + surplus / alpha
        residual = 1 - signed_x @ weights + 0.3 * gap * (1 / alpha - 1 / mu)
        normal_matrix = penalty + signed_x.T @ (signed_x / scaling[:, None])
        d_weights = np.linalg.solve(
            normal_matrix, signed_x.T @ (alpha + residual / scaling) - penalty @ weights
        )
        d_alpha = (residual - signed_x @ d_weights) / scaling
        d_slack = (0.3 * gap + slack * d_alpha) / mu - slack
        d_surplus = (0.3 * gap - surplus * d_alpha) / alpha - surplus
        positive_vars = np.array([slack, surplus, alpha, mu])
        deltas = np.array([d_slack, d_surplus, d_alpha, -d_alpha])
        step_size = 1 / max(1.0, (-deltas / positive_vars).max() / 0.95)
        weights = weights + step_size * d_weights
        slack, surplus, alpha, mu = positive_vars + step_size * deltas
    return weights


def hinge_objective(
    x: np.ndarray, y: np.ndarray, c_value: float, weights: np.ndarray
) -> float:
    losses = np.maximum(1 - (2 * y - 1) * (add_intercept(x) @ weights), 0)
    return weights[:-1] @ weights[:-1] / 2 + c_value * losses.sum()


def lasso_objective(
    x: np.ndarray, y: np.ndarray, penalty: float, weights: np.ndarray
) -> float:
    return log_loss(y, probability(x, weights)) + penalty * np.abs(
        weights[:-1]
    ) @ x.std(axis=0, ddof=1)


def lasso_weights(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L1-regularised logistic regression by accelerated proximal gradient descent on standardised features."""
    std = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), np.inf)
    z = (x - x.mean(axis=0)) / std
    step_size = 4 * len(x) / np.linalg.norm(add_intercept(z), 2) ** 2
    prev_weights = weights = np.zeros(x.shape[1] + 1)
    for step in range(1500):
        prev_weights, weights = weights, weights + step / (step + 3) * (
            weights - prev_weights
        )
        weights -= (
            step_size * add_intercept(z).T @ (probability(z, weights) - y) / len(x)
        )
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(
            np.abs(weights[:-1]) - step_size * penalty, 0
        )
    coefficients = weights[:-1] / std
    return np.append(coefficients, weights[-1] - coefficients @ x.mean(axis=0))


def accuracy(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    return ((add_intercept(x) @ weights > 0) == y).mean()


def cross_validation_accuracies(
    x: np.ndarray, y: np.ndarray, fit, c_value: float
) -> list[float]:
    """Return the held-out accuracy for each of five contiguous folds."""
    folds = np.array_split(np.arange(len(x)), 5)
    return [
        accuracy(
            x[fold], y[fold], fit(np.delete(x, fold, 0), np.delete(y, fold), c_value)
        )
        for fold in folds
    ]


def roc_auc(y, scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    y, scores = np.asarray(y), np.asarray(scores)
    return (np.sign(scores[y == 1][:, None] - scores[y == 0]).mean() + 1) / 2


def rbf_kernel(x: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(-gamma * ((x[:, None] - x[None]) ** 2).sum(axis=2))


def smoothed_residuals(x: np.ndarray, observed: np.ndarray) -> dict[float, float]:
    """Smooth the residuals of a linear fit with robust LOWESS, using per-row weights."""
    y = observed - np.polyval(np.polyfit(x, observed, 1), x)
    robust_weights = np.ones(len(x))
    for _ in range(4):
        fitted = {}
        for point in np.unique(x):
            distance = np.abs(x - point)
            radius = np.sort(distance)[2 * len(x) // 3 - 1]
            weight = robust_weights * np.where(
                distance < radius, (1 - (distance / (radius or 1)) ** 3) ** 3, 0
            )
            can_fit = len(np.unique(x[weight > 0])) > 1
            fitted[point] = (
                np.polyval(np.polyfit(x, y, 1, w=weight**0.5), point)
                if can_fit
                else y[x == point].mean()
            )
        abs_residuals = np.abs(y - [fitted[point] for point in x])
        if np.median(abs_residuals) < 1e-9:
            break
        robust_weights = (
            1 - np.minimum(abs_residuals / (6 * np.median(abs_residuals)), 1) ** 2
        ) ** 2
    return fitted
