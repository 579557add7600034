"""Single-node reference implementations used to validate the distributed algorithms."""

import numpy as np


def logistic_regression(
    design: np.ndarray, labels: np.ndarray, ridge=0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients minimising total logistic loss plus sum(ridge * b^2) / 2, and the inverse Hessian."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ coefficients))
        inverse_hessian = np.linalg.inv(
            design.T * (p * (1 - p)) @ design + ridge * np.eye(len(coefficients))
        )
        coefficients += inverse_hessian @ (
            design.T @ (labels - p) - ridge * coefficients
        )
    return coefficients, inverse_hessian


def pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def support_vector_solution(
    kernel, lower, upper, costs, fit_intercept=True
) -> tuple[np.ndarray, float]:
    """Solve the SVM dual with an interior-point method and return the decision values and optimal objective.

    The loss for row i is costs[i] times the distance from its decision value to the interval [lower[i], upper[i]].
    """
    rows = np.concatenate(
        [np.flatnonzero(np.isfinite(lower)), np.flatnonzero(np.isfinite(upper))]
    )
    signs = np.where(np.arange(len(rows)) < np.isfinite(lower).sum(), 1.0, -1.0)
    linear_term = signs * np.where(signs > 0, lower[rows], upper[rows])
    alpha_max = costs[rows]
    hessian = kernel[np.ix_(rows, rows)] * np.outer(signs, signs)
    a_eq = signs * fit_intercept
    alpha = alpha_max / 2
    slack = alpha_max / 2
    z_lo = np.ones(len(rows))
    z_hi = np.ones(len(rows))
    intercept = 0.0
    for _ in range(200):
        duality_gap = alpha @ z_lo + slack @ z_hi
        if duality_gap < 1e-9 * alpha_max.sum():
            break
        barrier = 0.1 * duality_gap / len(rows)
        residual = (
            linear_term
            - hessian @ alpha
            - intercept * a_eq
            + barrier / alpha
            - barrier / slack
        )
        kkt_matrix = np.block(
            [
                [hessian + np.diag(z_lo / alpha + z_hi / slack), a_eq[:, None]],
                [a_eq, 1.0 - fit_intercept],
            ]
        )
        *step, intercept_step = np.linalg.solve(
            kkt_matrix, np.append(residual, -a_eq @ alpha)
        )
        step = np.array(step)
        deltas = (
            step,
            -step,
            (barrier - z_lo * step) / alpha - z_lo,
            (barrier + z_hi * step) / slack - z_hi,
        )
        values = alpha, slack, z_lo, z_hi
        step_size = 1 / max(
            1.0,
            *(1.05 * (-delta / value).max() for delta, value in zip(deltas, values))
        )
        alpha, slack, z_lo, z_hi = (
            value + step_size * delta for delta, value in zip(deltas, values)
        )
        intercept += step_size * intercept_step
    return (
        kernel[:, rows] @ (alpha * signs) + intercept,
        linear_term @ alpha - alpha @ hessian @ alpha / 2,
    )


def class_intervals(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper bounds of the decision values that give zero hinge loss for each label."""
    return np.where(labels == 1, 1.0, -np.inf), np.where(labels == 1, np.inf, -1.0)


def interval_losses(
    values: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    return np.abs(values - np.clip(values, lower, upper))
