"""Support vector classification and regression, with any kernel that has a feature map.

Both minimise |w|^2 / 2 + cost * (the summed distances of the decision values from their target intervals):
beyond 1 or -1 for classification, within epsilon of the target for regression. The loss is smoothed, and Newton
steps track the optimum as the smoothing decreases (Chapelle 2007). Each step is one distributed pass, and
the solver stops when the estimated suboptimality is below `tolerance` times the objective. On large
tables this takes around ten passes.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pandas_udf, struct, when

from tallyframe.models.blocks import MatrixBlocks, numeric_blocks
from tallyframe.models.kernels import FeatureMap

MAX_PASSES = 1_000
# Divisor for the smoothing width, and for the step size when backtracking.
SHRINK_FACTOR = 4
# At convergence, each gradient component must be within this fraction of its summed absolute row contributions.
MAX_RELATIVE_GRADIENT = 0.01
NEGLIGIBLE_OBJECTIVE = 1e-12


@dataclass(frozen=True)
class SupportVectorModel:
    """A fitted model: weights in the kernel's feature space, and an intercept."""

    features: tuple[str, ...]
    kernel: FeatureMap
    weights: np.ndarray
    intercept: float

    def decision_value(self) -> Column:
        """Return the margin for classification, or the prediction for regression."""

        @pandas_udf("double")
        def decision_function(inputs: pd.DataFrame) -> pd.Series:
            return pd.Series(
                self.kernel.weighted_sum(inputs.to_numpy(np.float64), self.weights)
                + self.intercept
            )

        return decision_function(struct(*self.features))


def fit_support_vector_classifier(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    kernel: FeatureMap,
    *,
    cost: float,
    fit_intercept: bool = True,
    tolerance: float = 2e-3,
) -> SupportVectorModel:
    """Fit a soft-margin classifier on a 0/1 label. If the input is empty, every margin is 0."""
    is_positive = col(label) == 1
    low = when(is_positive, 1.0).otherwise(-math.inf)
    high = when(is_positive, math.inf).otherwise(-1.0)
    with numeric_blocks(df.select(*features, low, high, lit(float(cost)))) as blocks:
        return _fit(blocks, features, kernel, fit_intercept, tolerance)


def fit_support_vector_regression(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    kernel: FeatureMap,
    *,
    cost: float,
    epsilon: float,
    frequency: str | None = None,
    n_rows: int | None = None,
    tolerance: float = 1e-4,
) -> SupportVectorModel:
    """Fit an epsilon-insensitive regression with an intercept.

    For pre-aggregated input, pass the count column as `frequency` and the number of rows as `n_rows`.
    """
    row_cost = float(cost) * (col(frequency) if frequency else lit(1))
    intervals = df.select(
        *features, col(target) - epsilon, col(target) + epsilon, row_cost
    )
    with numeric_blocks(intervals, n_rows) as blocks:
        return _fit(blocks, features, kernel, True, tolerance)


class _SolverState(NamedTuple):
    """The coefficients (intercept last, if any) and the smoothing width of the loss (`rounding`)."""

    coefficients: np.ndarray
    rounding: float


def _loss_sums(
    block: np.ndarray, design_of: Callable, at: _SolverState, before: _SolverState
) -> np.ndarray:
    """Compute the `_Sums` fields as one flat vector, for rows of (inputs, low, high, cost).

    The curvature uses each row's slope at the previous iterate, as in a primal-dual method (Chan, Golub and
    Mulet 1999). Rows that have just crossed a hinge point then damp the step, which avoids most line searches.
    """
    design = design_of(block[:, :-3])
    low, high, costs = block[:, -3:].T
    values = design @ at.coefficients
    previous_values = design @ before.coefficients
    totals = np.zeros(3)
    slopes = np.zeros(len(block))
    curvatures = np.zeros(len(block))
    for direction, bound in ((-1.0, low), (1.0, high)):
        is_bounded = np.isfinite(bound)
        cost = costs[is_bounded]
        excess, previous_excess = (
            direction * (v[is_bounded] - bound[is_bounded])
            for v in (values, previous_values)
        )
        radius = np.hypot(excess, at.rounding)
        loss = np.maximum(excess, 0)
        smoothing_error = at.rounding**2 / (2 * (radius + np.abs(excess)))
        totals += [
            cost @ loss,
            cost @ (loss + smoothing_error),
            cost @ (smoothing_error * np.abs(excess) / radius),
        ]
        slopes[is_bounded] += direction * cost * (loss + smoothing_error) / radius
        agreement = (
            excess
            / radius
            * previous_excess
            / np.hypot(previous_excess, before.rounding)
        )
        curvatures[is_bounded] += cost * np.maximum(1 - agreement, 0) / (2 * radius)
    gradient = slopes @ design
    gradient_scale = np.abs(slopes) @ np.abs(design)
    scaled = design * np.sqrt(curvatures)[:, None]
    return np.concatenate(
        [totals, gradient, gradient_scale, (scaled.T @ scaled).ravel()]
    )


class _Sums(NamedTuple):
    """Aggregates from one pass. `gap` is the duality gap due to smoothing; `pull` sums the absolute row gradients."""

    loss: float
    rounded_loss: float
    gap: float
    gradient: np.ndarray
    pull: np.ndarray
    curvature: np.ndarray

    @classmethod
    def from_vector(cls, sums: np.ndarray, size: int) -> "_Sums":
        if not np.isfinite(sums).all():
            raise ArithmeticError(
                "The inputs are too large for a support vector fit; scale them first."
            )
        rows = sums[3:].reshape(-1, size)
        return cls(*sums[:3], rows[0], rows[1], rows[2:])


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    scale = np.maximum(np.diag(hessian), 1e-12) ** -0.5
    scaled_hessian = hessian * np.outer(scale, scale) + 1e-14 * np.eye(len(scale))
    return -scale * np.linalg.solve(scaled_hessian, gradient * scale)


def _minimize(
    blocks: MatrixBlocks,
    design_of: Callable,
    is_penalized: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return the design matrix coefficients that minimise the objective, or all zeros for empty input."""
    size = len(is_penalized)
    state = _SolverState(np.zeros(size), 1.0)
    accepted = _SolverState(np.zeros(size), math.inf)
    max_objective = math.inf
    for _ in range(MAX_PASSES):
        vector = blocks.reduce(
            partial(_loss_sums, design_of=design_of, at=state, before=accepted)
        )
        if vector is None:
            return state.coefficients
        sums = _Sums.from_vector(vector, size)
        weights = state.coefficients * is_penalized
        penalty = weights @ weights / 2
        if penalty + sums.rounded_loss > max_objective:
            shorter_step = (state.coefficients - accepted.coefficients) / SHRINK_FACTOR
            state = state._replace(coefficients=accepted.coefficients + shorter_step)
            continue

        objective = penalty + sums.loss
        gradient = weights + sums.gradient
        step = _newton_step(gradient, np.diag(is_penalized) + sums.curvature)
        expected_gain = -gradient @ step
        abs_tolerance = tolerance * objective
        # A single outlier can make the expected gain look small, so also check that the gradient is near zero.
        is_stationary = (
            np.abs(gradient)
            <= MAX_RELATIVE_GRADIENT * sums.pull + math.sqrt(abs_tolerance / size)
        ).all()
        if objective < NEGLIGIBLE_OBJECTIVE or (
            is_stationary and sums.gap + expected_gain <= abs_tolerance
        ):
            return state.coefficients
        reduce_smoothing = sums.gap > max(expected_gain, abs_tolerance / 2)
        accepted = state
        max_objective = penalty + sums.rounded_loss
        state = _SolverState(
            state.coefficients + step,
            state.rounding / SHRINK_FACTOR if reduce_smoothing else state.rounding,
        )
    raise ArithmeticError(
        f"The support vector fit did not converge in {MAX_PASSES} passes."
    )


def _fit(
    blocks: MatrixBlocks,
    features: Sequence[str],
    kernel: FeatureMap,
    fit_intercept: bool,
    tolerance: float,
) -> SupportVectorModel:
    def map_with_intercept(inputs: np.ndarray) -> np.ndarray:
        return np.column_stack([kernel(inputs), np.ones(len(inputs))])

    n_weights = kernel(np.zeros((1, len(features)))).shape[1]
    is_penalized = np.arange(n_weights + fit_intercept) < n_weights
    coefficients = _minimize(
        blocks, map_with_intercept if fit_intercept else kernel, is_penalized, tolerance
    )
    intercept = float(coefficients[-1]) if fit_intercept else 0.0
    return SupportVectorModel(
        tuple(features), kernel, coefficients[:n_weights], intercept
    )
