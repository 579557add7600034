"""Kernels as explicit feature maps: the dot product of two mapped rows equals their kernel value.

This reduces a kernel model to a linear one without ever materialising the full Gram matrix.
"""

import math
from collections import Counter
from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np

from tallyframe.models.blocks import rowwise_product


class FeatureMap:
    """Maps an input matrix to `basis(inputs) @ mixing`, or to `basis(inputs)` if `mixing` is None."""

    def __init__(
        self,
        basis: Callable[[np.ndarray], np.ndarray],
        mixing: np.ndarray | None = None,
    ):
        self._basis = basis
        self._mixing = mixing

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        basis = self._basis(inputs)
        return basis if self._mixing is None else basis @ self._mixing

    def weighted_sum(self, inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Multiply the mapped rows by `weights`. Equal rows produce exactly equal results."""
        return rowwise_product(
            self._basis(inputs),
            weights if self._mixing is None else self._mixing @ weights,
        )


def linear_kernel() -> FeatureMap:
    """Return the identity feature map, whose kernel is the dot product."""
    return FeatureMap(np.asarray)


def polynomial_kernel(
    n_inputs: int, degree: int, gamma: float, offset: float
) -> FeatureMap:
    """Return the exact feature map for (gamma x.y + offset)^degree.

    Each monomial is scaled by the square root of its multinomial coefficient.
    """
    monomials = list(
        combinations_with_replacement(range(n_inputs + bool(offset)), degree)
    )
    coefficients = [
        math.factorial(degree) / math.prod(map(math.factorial, Counter(m).values()))
        for m in monomials
    ]

    def compute_basis(inputs: np.ndarray) -> np.ndarray:
        factors = [
            *(column * math.sqrt(gamma) for column in inputs.T),
            math.sqrt(offset),
        ]
        columns = np.empty((len(monomials), len(inputs)))
        for column, monomial, coefficient in zip(columns, monomials, coefficients):
            column[:] = math.prod(
                (factors[i] for i in monomial), start=math.sqrt(coefficient)
            )
        return columns.T

    return FeatureMap(compute_basis)


def gaussian_kernel(landmarks: np.ndarray, gamma: float) -> FeatureMap:
    """Return a Nystroem approximation of the RBF kernel exp(-gamma |x - y|^2) (Williams and Seeger 2001).

    It is exact if the landmarks include every training input, and accurate where they cover the inputs densely.
    """

    def compute_basis(inputs: np.ndarray) -> np.ndarray:
        return np.exp(
            -gamma
            * sum(np.subtract.outer(a, b) ** 2 for a, b in zip(inputs.T, landmarks.T))
        )

    eigenvalues, eigenvectors = np.linalg.eigh(compute_basis(landmarks))
    above_tolerance = eigenvalues > 1e-13 * eigenvalues[-1]
    return FeatureMap(
        compute_basis,
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance]),
    )
