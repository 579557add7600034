"""Linear classifiers without an intercept, for a 0/1 label and finite, unscaled features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tallyframe.functions.columns import weighted_sum
from tallyframe.functions.metrics import predicted_class
from tallyframe.models.kernels import linear_kernel
from tallyframe.models.support_vectors import fit_support_vector_classifier
from tallyframe.models.vectors import to_labelled_vectors
from tallyframe.session import run_concurrently

MAX_LOGISTIC_ITERATIONS = 10_000
MAX_ROW_MAGNITUDE = 1e15


@dataclass(frozen=True)
class LinearClassifier:
    """Predicts 1 where the weighted sum of the features, optionally rounded to `decimals`, exceeds 0."""

    features: Sequence[str]
    weights: Sequence[float]
    decimals: int | None = None

    def margin(self) -> Column:
        margin = weighted_sum(self.features, self.weights)
        return margin if self.decimals is None else F.round(margin, self.decimals)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `margin` and `predicted` columns."""
        return df.withColumn("margin", self.margin()).withColumn(
            "predicted", predicted_class("margin", 0.0)
        )


class PenalizedFit(NamedTuple):
    """A fitted classifier and its final training objective, which is None if there were no training rows."""

    classifier: LinearClassifier
    objective: float | None


def fit_logistic_classifiers(
    df: DataFrame, features: Sequence[str], label: str, penalties: Sequence[float]
) -> dict[float, PenalizedFit]:
    """Fit one logistic regression per penalty, minimising mean log loss + penalty / 2 * sum((weight * feature stddev)^2).

    A constant feature gets weight 0. The fits run concurrently, so cache `df` if it is expensive to compute.
    """
    training_df = to_labelled_vectors(df, features, label)

    def fit(penalty: float) -> PenalizedFit:
        model = LogisticRegression(
            regParam=penalty, fitIntercept=False, maxIter=MAX_LOGISTIC_ITERATIONS
        ).fit(training_df)
        classifier = LinearClassifier(features, model.coefficients.toArray().tolist())
        return PenalizedFit(classifier, model.summary.objectiveHistory[-1])

    if df.isEmpty():
        return dict.fromkeys(
            penalties,
            PenalizedFit(LinearClassifier(features, [0.0] * len(features)), None),
        )
    return run_concurrently(
        df.sparkSession, {penalty: partial(fit, penalty) for penalty in penalties}
    )


def fit_hinge_classifier(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float,
    n_rows: int | None = None,
) -> LinearClassifier:
    """Fit a linear support vector classifier, minimising mean hinge loss + penalty / 2 * sum(weight^2).

    Rows with an absolute value above `MAX_ROW_MAGNITUDE` are scaled down to that magnitude to prevent overflow.
    Such a row effectively acts only as a constraint that it be classified correctly, and scaling preserves that
    constraint within double precision.
    """
    n_rows = df.count() if n_rows is None else n_rows
    cost = 1 / (penalty * max(n_rows, 1))
    scale_factor = (
        greatest(lit(MAX_ROW_MAGNITUDE), *map(F.abs, features)) / MAX_ROW_MAGNITUDE
    )
    scaled_df = df.withColumns({name: col(name) / scale_factor for name in features})
    model = fit_support_vector_classifier(
        scaled_df, features, label, linear_kernel(), cost=cost, fit_intercept=False
    )
    return LinearClassifier(features, model.weights.tolist())
