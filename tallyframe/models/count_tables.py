"""Count-based classifiers for a 0/1 label: naive Bayes and OneR.

Features are categorical and share one data type; null is its own category. The count tables remain DataFrames,
so feature cardinality is unlimited. Fitting returns None if there are no training rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)
from pyspark.sql.types import ArrayType

from tallyframe.functions.aggregates import total
from tallyframe.functions.columns import nested_literal
from tallyframe.functions.numbers import sigmoid
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.selection import label_counts
from tallyframe.storage import materialize

# Features with at most this many categories use an array literal lookup instead of a join.
MAX_INLINE_CATEGORIES = 256


@dataclass(frozen=True)
class CategoryCounts:
    """Materialised `label_counts`, reusable across rankings and classifiers, plus one summary row per feature."""

    cells: DataFrame
    summaries: Mapping[str, Row]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], label: str) -> "CategoryCounts":
        cells = materialize(label_counts(df, features, label))
        summaries = (
            pivot_label_counts(cells)
            .groupBy("feature")
            .agg(
                count("*").alias("n_categories"),
                F.sum("n0").alias("n0"),
                F.sum("n1").alias("n1"),
                F.sum(greatest("n0", "n1")).alias("n_correct"),
            )
        )
        return cls(cells, {row.feature: row for row in sorted(summaries.collect())})

    def only(self, features: Sequence[str]) -> "CategoryCounts":
        """Return the counts for a subset of features without rescanning the input."""
        summaries = {
            name: row for name, row in self.summaries.items() if name in features
        }
        return CategoryCounts(
            self.cells.filter(col("feature").isin(list(features))), summaries
        )


def pivot_label_counts(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot `label_counts` into `n0` and `n1` columns per `feature` and `category`."""
    label_totals = (
        total(when(col("label") == value, col("n"))).alias(f"n{value}")
        for value in (0, 1)
    )
    return cells.groupBy(*by, "feature", "category").agg(*label_totals)


def evidence() -> Column:
    """Return a category's contribution to the log odds of label 1, from `n0` and `n1`, relative to an unseen category."""
    return log1p("n1") - log1p("n0")


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted naive Bayes model: category counts and the baseline log odds for a row with only unseen categories."""

    counts: CategoryCounts
    base_log_odds: Column

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the posterior `probability` of label 1. No shuffle is needed unless a feature has very high cardinality."""
        evidence_df = pivot_label_counts(self.counts.cells).select(
            "feature", "category", evidence().alias("evidence")
        )
        cardinalities = {
            name: row.n_categories for name, row in self.counts.summaries.items()
        }
        inline_features = [
            name
            for name, cardinality in cardinalities.items()
            if cardinality <= MAX_INLINE_CATEGORIES
        ]
        inline_rows = evidence_df.filter(col("feature").isin(inline_features)).collect()
        category_type = evidence_df.schema[1].dataType
        scored, log_odds = df, self.base_log_odds
        for name, cardinality in cardinalities.items():
            if name in inline_features:
                lookup = {
                    category: weight
                    for feature, category, weight in inline_rows
                    if feature == name
                }
                null_weight = lookup.pop(None, 0.0)
                position = array_position(
                    nested_literal(list(lookup), ArrayType(category_type)), col(name)
                ).cast("int")
                log_odds += coalesce(
                    get(
                        nested_literal([0.0, *lookup.values()], "array<double>"),
                        position,
                    ),
                    lit(null_weight),
                )
            else:
                lookup = (
                    evidence_df.filter(col("feature") == name)
                    .drop("feature")
                    .toDF(name, f"_evidence_{name}")
                )
                scored = join_lookup(scored, lookup, [name], cardinality, "left")
                log_odds += coalesce(f"_evidence_{name}", lit(0.0))
        return scored.select(*df.columns, sigmoid(log_odds).alias("probability"))


def gaussian_log_likelihood_ratios(
    df: DataFrame, numeric_features: Sequence[str], label: str
) -> list[Column]:
    """Return a Gaussian log-likelihood ratio for each feature that varies in both classes. Nulls contribute 0."""
    stats = (
        array(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in numeric_features
    )
    stats_by_label = (
        {row[0]: row[1:] for row in df.groupBy(col(label) == 1).agg(*stats).collect()}
        if numeric_features
        else {}
    )
    log_ratios = []
    for name, (mean0, sd0), (mean1, sd1) in zip(
        numeric_features, stats_by_label.get(False, ()), stats_by_label.get(True, ())
    ):
        if sd0 and sd1:
            z0 = (col(name) - mean0) / sd0
            z1 = (col(name) - mean1) / sd1
            log_ratios.append(
                coalesce((z0 * z0 - z1 * z1) / 2 + math.log(sd0 / sd1), lit(0.0))
            )
    return log_ratios


def fit_naive_bayes(
    counts: CategoryCounts, extra_log_ratios: Sequence[Column] = ()
) -> NaiveBayes | None:
    """Fit naive Bayes with Laplace (add-one) smoothing, assuming features are independent given the label.

    `extra_log_ratios` adds terms for non-categorical features, such as those from `gaussian_log_likelihood_ratios`.
    """
    if not (summaries := list(counts.summaries.values())):
        return None
    n0, n1 = summaries[0].n0, summaries[0].n1
    prior_log_odds = (
        math.log(n1 / n0) if n0 and n1 else math.copysign(math.inf, n1 - n0)
    )
    unseen_log_ratio = sum(
        math.log((n0 + row.n_categories) / (n1 + row.n_categories)) for row in summaries
    )
    return NaiveBayes(
        counts, sum(extra_log_ratios, lit(prior_log_odds + unseen_log_ratio))
    )


@dataclass(frozen=True)
class OneRule:
    """A fitted OneR model: the `predicted` label per `category` of one feature, and a default for unseen categories."""

    feature: str
    rule: DataFrame
    n_categories: int
    default: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `predicted` column."""
        rule = self.rule.withColumnRenamed("category", self.feature)
        return join_lookup(df, rule, [self.feature], self.n_categories, "left").fillna(
            self.default, "predicted"
        )


def fit_one_rule(counts: CategoryCounts) -> OneRule | None:
    """Fit OneR (Holte 1993): predict each category's majority label, using the feature with the best training accuracy.

    Ties go to label 0 and to the feature whose name sorts first.
    """
    if not counts.summaries:
        return None
    best = min(counts.summaries.values(), key=lambda row: (-row.n_correct, row.feature))
    majority_label = (col("n1") > col("n0")).cast("int").alias("predicted")
    rule = pivot_label_counts(counts.only([best.feature]).cells).select(
        "category", majority_label
    )
    return OneRule(best.feature, rule, best.n_categories, int(best.n1 > best.n0))
