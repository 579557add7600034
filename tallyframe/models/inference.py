"""Wald inference from maximum-likelihood estimates and their covariance."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from tallyframe.functions.columns import weighted_sum
from tallyframe.functions.numbers import sigmoid

INTERCEPT = "intercept"
COEFFICIENT_SCHEMA = (
    "term string, estimate double, std_error double, z double, p_value double, "
    "odds_ratio double, or_low double, or_high double, n bigint"
)


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability, using the finite series for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (k / 2 for k in range(dof % 2, dof, 2))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0))


class WaldTest(NamedTuple):
    """The result of a joint Wald test that several coefficients are all zero."""

    df: int
    chi2: float
    p_value: float


@dataclass(frozen=True)
class LogitFit:
    """A fitted logistic regression. `estimates` and `covariance` list the intercept first, then the terms."""

    terms: tuple[str, ...]
    n: int
    estimates: np.ndarray
    covariance: np.ndarray

    def probability(self) -> Column:
        """Return the predicted probability of label 1, for any DataFrame that has the terms as columns."""
        return sigmoid(
            weighted_sum(self.terms, self.estimates[1:]) + float(self.estimates[0])
        )

    def coefficient_rows(self, confidence: float = 0.95) -> list[tuple]:
        """Return a `COEFFICIENT_SCHEMA` row per term, with its two-sided z-test, odds ratio and Wald confidence interval."""
        z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
        rows = []
        for i, term in enumerate(self.terms, 1):
            estimate = float(self.estimates[i])
            std_error = math.sqrt(self.covariance[i, i])
            z = estimate / std_error
            with np.errstate(over="ignore"):
                odds_ratio_with_ci = np.exp(
                    [
                        estimate,
                        estimate - z_critical * std_error,
                        estimate + z_critical * std_error,
                    ]
                ).tolist()
            rows.append(
                (
                    term,
                    estimate,
                    std_error,
                    z,
                    chi_square_tail(z * z, 1),
                    *odds_ratio_with_ci,
                    self.n,
                )
            )
        return rows

    def covariance_rows(self) -> list[tuple[str, str, float]]:
        """Return the covariance of every ordered pair of coefficients."""
        names = list(enumerate((INTERCEPT, *self.terms)))
        return [
            (a, b, float(self.covariance[i, j])) for i, a in names for j, b in names
        ]

    def wald_test(self, terms: Sequence[str]) -> WaldTest:
        """Test that the coefficients of the given terms are all zero."""
        indices = [1 + self.terms.index(term) for term in terms]
        estimates = self.estimates[indices]
        statistic = float(
            estimates
            @ np.linalg.solve(self.covariance[np.ix_(indices, indices)], estimates)
        )
        return WaldTest(
            len(indices), statistic, chi_square_tail(statistic, len(indices))
        )
