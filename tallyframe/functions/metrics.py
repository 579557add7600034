"""Model evaluation metrics. Labels and predicted classes are 0 or 1."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from tallyframe.functions.aggregates import weighted_mean
from tallyframe.functions.columns import ColumnOrName, as_column

# Clip probabilities this far from 0 and 1 so that one confident misprediction cannot make the loss infinite.
PROBABILITY_CLIP = 1e-7


def predicted_class(score: ColumnOrName, threshold: float) -> Column:
    """Return 1 if the score exceeds the threshold, otherwise 0."""
    return (as_column(score) > threshold).cast("int")


def confusion_counts(label: ColumnOrName, prediction: ColumnOrName) -> list[Column]:
    """Return the `tp`, `tn`, `fp` and `fn` aggregates. Rows with a null label or prediction are ignored."""
    label, prediction = as_column(label), as_column(prediction)
    cells = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}
    return [
        count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in cells.items()
    ]


def classification_metrics() -> dict[str, Column]:
    """Compute precision, recall and F1 for class 1 from the confusion count columns. A zero denominator yields 0."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    ratios = {
        "precision_score": try_divide(tp, tp + fp),
        "recall_score": try_divide(tp, tp + fn),
        "f1_score": try_divide(2 * tp, 2 * tp + fp + fn),
    }
    return {name: coalesce(ratio, lit(0.0)) for name, ratio in ratios.items()}


def accuracy(
    label: ColumnOrName, prediction: ColumnOrName, weight: ColumnOrName | None = None
) -> Column:
    """Return an aggregate for the fraction of correct predictions."""
    return _mean((as_column(label) == as_column(prediction)).cast("double"), weight)


def log_loss(label: ColumnOrName, probability: ColumnOrName) -> Column:
    """Return an aggregate for the mean binary cross-entropy (natural log), given the probability of class 1."""
    label = as_column(label)
    probability = as_column(probability)
    clipped = (
        when(probability < PROBABILITY_CLIP, PROBABILITY_CLIP)
        .when(probability > 1 - PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
        .otherwise(probability)
    )
    return avg(-log(when(label == 1, clipped).when(label == 0, 1 - clipped)))


def rmse(
    target: ColumnOrName, prediction: ColumnOrName, weight: ColumnOrName | None = None
) -> Column:
    """Return an aggregate for the root mean squared error."""
    error = as_column(target) - as_column(prediction)
    return sqrt(_mean(error * error, weight))


def _mean(value: Column, weight: ColumnOrName | None) -> Column:
    return avg(value) if weight is None else weighted_mean(value, weight)
