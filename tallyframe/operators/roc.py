"""ROC curves and AUC. A higher score always indicates class 1; scores are never inverted automatically.

Only rows with a finite score and a label of 0 or 1 are included.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, equal_null, get, lit, try_divide

from tallyframe.functions.aggregates import total
from tallyframe.functions.columns import nested_literal
from tallyframe.functions.numbers import is_finite
from tallyframe.operators.ordering import (
    compute_group_sizes,
    with_group_running_totals,
    with_running_totals,
)
from tallyframe.operators.slicing import with_search_position
from tallyframe.storage import inline_table, materialize

# The approximate curve is exact at this many negative-class score quantiles and linearly interpolated between them.
APPROXIMATE_THRESHOLDS = 500
THRESHOLD_RANK_ERROR = 0.001


def _filter_valid_rows(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.filter(is_finite(score) & col(label).isin(0, 1))


def _class_counts(label: str) -> list[Column]:
    return [
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    ]


def _counts_per_score(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    grouped = _filter_valid_rows(df, score, label).groupBy(
        *by, col(score).alias("threshold")
    )
    return materialize(grouped.agg(*_class_counts(label)))


def area_under_curve() -> Column:
    """Return an aggregate expression for the AUC over the points of a `roc_curve`.

    AUC is the fraction of correctly ranked positive-negative pairs, with ties counting as half. It is null if
    either class is empty.
    """
    concordant_pairs = F.sum(col("negatives") * (col("tp") - col("positives") / 2))
    return try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """Compute the exact ROC curve: the origin as `point_no` 0, then one point per distinct score, descending.

    Each point has its `threshold`, the `positives` and `negatives` with exactly that score, `tp` and `fp` at or
    above it, and the rates `sensitivity` and `false_positive_rate`, each null if its class is empty.
    """
    counts = _counts_per_score(df, score, label)
    n_scores, n_positive, n_negative = counts.agg(
        count("*"), total("positives"), total("negatives")
    ).first()
    weights = {"point_no": lit(1), "tp": "positives", "fp": "negatives"}
    points = with_running_totals(counts, [-col("threshold")], weights, n_rows=n_scores)
    origin = df.sparkSession.range(1, numPartitions=1).select(
        *(
            lit(None if name == "threshold" else 0).alias(name)
            for name in points.columns
        )
    )
    rates = {
        "sensitivity": try_divide("tp", lit(n_positive)),
        "false_positive_rate": try_divide("fp", lit(n_negative)),
    }
    return origin.unionByName(points).withColumns(rates)


def roc_areas(df: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    """Return `n_positive`, `n_negative` and the exact `auc` for each group with at least one valid row."""
    counts = _counts_per_score(df, score, label, by)
    order = [-col("threshold")]
    weights = {"tp": "positives"}
    return (
        with_group_running_totals(
            counts, by, order, weights, compute_group_sizes(counts, by)
        )
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            area_under_curve().alias("auc"),
        )
    )


def approximate_roc(
    df: DataFrame, score: str, label: str, n_steps: int = 100
) -> DataFrame:
    """Estimate `auc` and `sensitivity` at evenly spaced `false_positive_rate` values, without sorting the scores.

    The first pass computes approximate quantiles of the negative-class scores, and the second counts both
    classes at and between those thresholds. Only the order within each interval, which holds at most 0.4% of
    the negatives, is unknown. Returns no rows if either class is empty.
    """
    schema = "point_no int, false_positive_rate double, sensitivity double, auc double"
    valid_df = _filter_valid_rows(df, score, label)
    probs = np.linspace(0, 1, APPROXIMATE_THRESHOLDS + 1).tolist()
    thresholds = sorted(
        set(
            valid_df.filter(col(label) == 0).approxQuantile(
                score, probs, THRESHOLD_RANK_ERROR
            )
        )
    )
    threshold_array = nested_literal(thresholds, "array<double>")
    position = col("_cuts_passed")
    bucket_id = 2 * position - equal_null(
        get(threshold_array, position - 1), score
    ).cast("int")
    indexed_df = with_search_position(
        valid_df, "_cuts_passed", threshold_array, len(thresholds), col(score)
    )
    bucket_counts = sorted(
        indexed_df.groupBy(bucket_id).agg(*_class_counts(label)).collect(), reverse=True
    )

    tp = np.cumsum([0, *(row.positives for row in bucket_counts)])
    fp = np.cumsum([0, *(row.negatives for row in bucket_counts)])
    if not tp[-1] or not fp[-1]:
        return inline_table(df.sparkSession, [], schema)
    tpr, fpr = tp / tp[-1], fp / fp[-1]
    auc = float(np.trapezoid(tpr, fpr))
    interpolated_tpr = [
        0.0,
        *np.interp(np.arange(1, n_steps) / n_steps, fpr, tpr).tolist(),
        1.0,
    ]
    return inline_table(
        df.sparkSession,
        [(i, i / n_steps, y, auc) for i, y in enumerate(interpolated_tpr)],
        schema,
    )
