"""Feature ranking and subset selection for a categorical label.

Except in the correlation ranking, features are categorical and share a data type, and null is its own category.
Rankings have one row per `feature`, with `rank_no` starting at 1; ties are broken by ascending feature name.
"""

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    greatest,
    grouping_id,
    inline,
    lit,
    log2,
    try_divide,
    when,
)

from tallyframe.functions.columns import nested_literal
from tallyframe.operators.describing import correlation
from tallyframe.operators.ordering import top_n
from tallyframe.storage import inline_table

# Compare scores at this precision so that floating-point error does not affect the ranking.
RANK_DECIMALS = 9
MERIT_TOLERANCE = 1e-12


def label_counts(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the contingency tables of all features in one pass: `n` per `feature`, `category` and `label`."""
    unpivoted = df.unpivot(
        [*by, col(label).alias("label")], list(features), "feature", "category"
    )
    return unpivoted.groupBy(*by, "feature", "category", "label").agg(
        count("*").alias("n")
    )


def _entropy() -> Column:
    """Return an aggregate expression for the entropy, in bits, of the distribution given by the counts `n`."""
    n = col("n")
    return when(
        count("*") > 1, log2(F.sum(n)) - F.sum(n * log2(n)) / F.sum(n)
    ).otherwise(0.0)


def _rank_features(
    scores: DataFrame, score: Column, features: Sequence[str]
) -> DataFrame:
    sort_keys = [F.round(score, RANK_DECIMALS).desc_nulls_last(), "feature"]
    return top_n(scores, sort_keys, len(features), "rank_no")


def rank_one_rules(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by the accuracy of predicting each category's majority label (OneR, Holte 1993).

    Takes the output of `label_counts` and returns `n_categories`, `n_correct` and `accuracy`.
    """
    scores = (
        counts.groupBy("feature", "category")
        .agg(F.max("n").alias("n_correct"), F.sum("n").alias("n"))
        .groupBy("feature")
        .agg(
            count("*").alias("n_categories"),
            F.sum("n_correct").alias("n_correct"),
            (F.sum("n_correct") / F.sum("n")).alias("accuracy"),
        )
    )
    return _rank_features(scores, col("n_correct"), features)


def gain_ratios(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each feature's gain ratio: its information gain divided by its own entropy (Quinlan 1986).

    Takes the output of `label_counts` and returns `info_gain`, `split_entropy` and `gain_ratio`, which are all
    0 for a constant feature.
    """
    group_keys = [*by, "feature"]
    margins = [
        [*group_keys, "category", "label"],
        [*group_keys, "category"],
        [*group_keys, "label"],
    ]
    h_joint, h_feature, h_label = (
        F.max(when(col("margin") == i, col("entropy"))) for i in range(len(margins))
    )
    return (
        counts.groupingSets(margins, *margins[0])
        .agg(grouping_id().alias("margin"), F.sum("n").alias("n"))
        .groupBy(*group_keys, "margin")
        .agg(_entropy().alias("entropy"))
        .groupBy(*group_keys)
        .agg(
            when(h_feature > 0, greatest(h_feature + h_label - h_joint, lit(0.0)))
            .otherwise(0.0)
            .alias("info_gain"),
            h_feature.alias("split_entropy"),
        )
        .withColumn(
            "gain_ratio", coalesce(try_divide("info_gain", "split_entropy"), lit(0.0))
        )
    )


def rank_gain_ratios(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by gain ratio; see `gain_ratios`."""
    return _rank_features(gain_ratios(counts), col("gain_ratio"), features)


def rank_correlations(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Rank numeric features by absolute Pearson's `r` with the label, over the `n` pairwise-complete rows."""
    unpivoted = df.unpivot([label], list(features), "feature", "value")
    all_features = inline_table(
        df.sparkSession, [(name,) for name in features], "feature string"
    )
    scores = correlation(
        unpivoted.unionByName(all_features, allowMissingColumns=True),
        "value",
        label,
        ["feature"],
    )
    return _rank_features(scores, F.abs("r"), features)


def symmetric_uncertainties(
    df: DataFrame, variables: Sequence[str]
) -> dict[frozenset[str], float]:
    """Compute pairwise symmetric uncertainty: twice the mutual information divided by the sum of the entropies.

    All contingency tables are computed in one pass; only their entropies are collected to the driver.
    """
    pairs = [
        {"i": i, "j": j}
        for i, j in combinations_with_replacement(range(len(variables)), 2)
    ]
    cell_counts = (
        df.select(array(*variables).alias("values"))
        .select(
            "values", inline(nested_literal(pairs, "array<struct<i: int, j: int>>"))
        )
        .groupBy("i", "j", get("values", "i"), get("values", "j"))
        .agg(count("*").alias("n"))
    )
    entropy = {
        (i, j): bits
        for i, j, bits in cell_counts.groupBy("i", "j").agg(_entropy()).collect()
    }
    uncertainties = {}
    for (i, a), (j, b) in combinations(enumerate(variables), 2):
        entropy_sum = entropy.get((i, i), 0.0) + entropy.get((j, j), 0.0)
        uncertainties[frozenset((a, b))] = (
            2 * (entropy_sum - entropy[i, j]) / entropy_sum if entropy_sum else 0.0
        )
    return uncertainties


def select_subset(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Run correlation-based feature selection (CFS, Hall 1999) with a greedy forward search.

    Favours features that correlate with the label but not with each other. Returns one row per selected
    `feature`, with its `step_no` and the subset's `merit` after adding it.
    """
    uncertainties = symmetric_uncertainties(df, [*features, label])

    def compute_merit(subset: Sequence[str]) -> float:
        relevance = sum(uncertainties[frozenset((name, label))] for name in subset)
        redundancy = sum(
            uncertainties[frozenset(pair)] for pair in combinations(subset, 2)
        )
        return relevance / math.sqrt(len(subset) + 2 * redundancy)

    selected: list[str] = []
    steps, current_merit = [], 0.0
    while merits := {
        name: compute_merit([*selected, name])
        for name in features
        if name not in selected
    }:
        best_merit = max(merits.values())
        if best_merit <= current_merit + MERIT_TOLERANCE:
            break
        best_feature = min(
            name
            for name, merit in merits.items()
            if merit >= best_merit - MERIT_TOLERANCE
        )
        selected.append(best_feature)
        current_merit = merits[best_feature]
        steps.append((best_feature, len(selected), current_merit))
    return inline_table(
        df.sparkSession, steps, "feature string, step_no int, merit double"
    )
