"""Tests for quantiles, histograms, densities, scaling, ROC curves and feature scores against known results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyframe.operators import roc, selection
from tallyframe.operators.density import kernel_density
from tallyframe.operators.describing import density_histogram
from tallyframe.operators.quantiles import Distribution, QuantileRule
from tallyframe.operators.scaling import fit_min_max_scaler, fit_standard_scaler
from tests.support import to_pandas, create_spark_df


@pytest.fixture
def two_by_two(spark):
    return create_spark_df(
        spark,
        x=[0] * 50 + [1] * 50,
        flat=[3] * 100,
        y=[1] * 10 + [0] * 40 + [1] * 30 + [0] * 20,
    )


@pytest.mark.parametrize(
    ("rule", "q1", "q3"),
    [
        (QuantileRule.LINEAR, 2, 4),
        (QuantileRule.HINGES, 2, 4),
        (QuantileRule.HAZEN, 1.75, 28),
    ],
)
def test_box_stats_for_each_quantile_rule(spark, rule, q1, q3):
    df = create_spark_df(
        spark, group=["a"] * 6 + [None], rank=[1, 2, 3, 4, 100, np.nan, 7]
    )
    assert set(Distribution(df, "rank", ["group"]).box_stats(rule).collect()) == {
        ("a", 5, 1, q1, 3, q3, 100, 1, 4, 1),
        (None, 1, 7, 7, 7, 7, 7, 7, 7, 0),
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("rule", [QuantileRule.LINEAR, QuantileRule.HAZEN])
def test_quartiles_match_numpy_with_skewed_group_sizes(spark, rule):
    rng = np.random.default_rng(2)
    groups = np.where(rng.random(9_000) < 0.8, -1, rng.integers(0, 400, 9_000))
    values = rng.exponential(3, 9_000).round(3)
    actual = (
        Distribution(create_spark_df(spark, group=groups, v=values), "v", ["group"])
        .five_numbers(rule)
        .collect()
    )
    assert len(actual) == len(set(groups))
    for group, _, *summary in actual:
        assert np.allclose(
            summary,
            np.quantile(
                values[groups == group], [0, 0.25, 0.5, 0.75, 1], method=rule.value
            ),
        )


def test_histogram_has_right_closed_bins_and_unit_area(spark):
    histogram_df = density_histogram(
        create_spark_df(spark, v=[1.0, 1.2, 3.0, 3.2, None]), "v", width=2.0
    )
    assert sorted(histogram_df.collect()) == [
        (0, 1, 0.125),
        (2, 2, 0.25),
        (4, 1, 0.125),
    ]


def test_kernel_density_matches_known_values(spark):
    df = create_spark_df(
        spark,
        group=list("aaaaaaaabbbbbcc"),
        v=[1, 2, 3, 4, 5, 6, 7, 100, 4, 4, 4, 4, 9, 2, 2.0],
    )
    distribution = Distribution(df, "v", ["group"])
    curves = to_pandas(
        kernel_density(distribution, lit(0.0), lit(8.0), n_points=3), "group", "x"
    )
    assert list(curves.group) == list("aaabbb")
    assert (curves.bandwidth[1], curves.density[1]) == pytest.approx(
        (1.550914, 0.122294), abs=1e-6
    )
    assert curves.bandwidth[3] == pytest.approx(
        0.9 * np.std([4, 4, 4, 4, 9], ddof=1) * 5**-0.2
    )


def test_scalers_apply_fitted_parameters_to_unseen_rows(spark):
    train_df = create_spark_df(spark, a=[2.0, 6.0, np.nan], b=[7.0, 7.0, 7.0])
    test_df = create_spark_df(spark, a=[4.0, 10.0, np.inf], b=[7.0, 9.0, None])
    assert fit_min_max_scaler(train_df, ["a", "b"]).transform(test_df).collect() == [
        (0.5, 0),
        (2, 0),
        (None, None),
    ]
    assert fit_standard_scaler(train_df, ["a", "b"]).transform(test_df).collect() == [
        (0, 0),
        (3, 0),
        (None, None),
    ]


def test_min_max_scaler_handles_range_that_overflows_double(spark):
    df = create_spark_df(spark, a=[-1.7e308, 0.0, 1.7e308])
    assert fit_min_max_scaler(df, ["a"]).transform(df).collect() == [(0,), (0.5,), (1,)]


def test_roc_gives_ties_half_credit_and_preserves_score_direction(two_by_two):
    curve_df = roc.roc_curve(two_by_two, "x", "y")
    points_df = curve_df.select(
        "point_no", "threshold", "sensitivity", "false_positive_rate"
    )
    assert sorted(points_df.collect()) == [
        (0, None, 0, 0),
        (1, 1, 0.75, 1 / 3),
        (2, 0, 1, 1),
    ]
    assert curve_df.agg(roc.area_under_curve()).first()[0] == pytest.approx(17 / 24)
    assert roc.approximate_roc(two_by_two, "x", "y").first().auc == pytest.approx(
        17 / 24
    )
    negated_df = two_by_two.withColumn("x", -col("x"))
    assert roc.roc_areas(negated_df, "x", "y", ["flat"]).first() == (
        3,
        40,
        60,
        pytest.approx(7 / 24),
    )


def test_roc_is_undefined_for_single_class(two_by_two):
    positives_df = two_by_two.where("y = 1")
    assert {
        row.false_positive_rate
        for row in roc.roc_curve(positives_df, "x", "y").collect()
    } == {None}
    assert roc.roc_areas(positives_df, "x", "y", ["flat"]).first() == (3, 40, 0, None)
    assert roc.approximate_roc(positives_df, "x", "y").isEmpty()


def test_feature_scores_on_two_by_two_contingency_table(two_by_two):
    features = ["flat", "x"]
    counts = selection.label_counts(two_by_two, features, "y")

    def collect_scores(ranking_df, column):
        return [
            (row.feature, row[column])
            for row in ranking_df.orderBy("rank_no").collect()
        ]

    assert collect_scores(selection.rank_one_rules(counts, features), "accuracy") == [
        ("x", 0.7),
        ("flat", 0.6),
    ]
    gain_ratios = collect_scores(
        selection.rank_gain_ratios(counts, features), "gain_ratio"
    )
    assert gain_ratios == [("x", pytest.approx(0.124511, abs=1e-6)), ("flat", 0)]
    correlations = collect_scores(
        selection.rank_correlations(two_by_two, features, "y"), "r"
    )
    assert correlations == [("x", pytest.approx(0.408248)), ("flat", None)]
    duplicate_feature_df = two_by_two.withColumn("copy", col("x"))
    subset_df = selection.select_subset(duplicate_feature_df, [*features, "copy"], "y")
    assert subset_df.collect() == [("copy", 1, pytest.approx(0.126346, abs=1e-6))]
