"""Tests for logistic regression and Wald inference on known solutions and degenerate data."""

import math

import numpy as np
import pytest

from tallyframe.models import logit
from tallyframe.models.inference import chi_square_tail
from tests.brute_force import logistic_regression
from tests.support import to_pandas, create_spark_df

CHI_SQUARE_5_PERCENT = {
    1: 3.841459,
    2: 5.991465,
    3: 7.814728,
    4: 9.487729,
    9: 16.918978,
}
TABLE_X = [0.0] * 50 + [1.0] * 50
TABLE_Y = [1] * 10 + [0] * 40 + [1] * 30 + [0] * 20


def test_2x2_contingency_table_matches_closed_form_solution(spark):
    df = create_spark_df(spark, x=TABLE_X, y=TABLE_Y)
    fit = logit.fit_logit(df, ["x"], "y")
    np.testing.assert_allclose(
        fit.estimates, [math.log(1 / 4), math.log(6)], rtol=1e-12
    )
    np.testing.assert_allclose(
        fit.covariance, [[1 / 8, -1 / 8], [-1 / 8, 5 / 24]], rtol=1e-7
    )
    expected = (1.791759, 0.456435, 3.925548, 8.65325e-05, 6, 2.452634, 14.678099, 100)
    assert fit.coefficient_rows()[0][1:] == pytest.approx(expected, rel=1e-5)
    assert fit.wald_test(["x"]) == pytest.approx((1, 15.409930, 8.65325e-05), rel=1e-5)
    assert sorted(
        row[0] for row in df.select(fit.probability()).distinct().collect()
    ) == pytest.approx([0.2, 0.6])


@pytest.mark.parametrize("huge", [1e9, 1e20, 1e38])
def test_outlier_following_trend_does_not_change_estimates(spark, huge):
    df = create_spark_df(spark, x=[*TABLE_X, huge], y=[*TABLE_Y, 1]).coalesce(1)
    np.testing.assert_allclose(
        logit.fit_logit(df, ["x"], "y").estimates,
        [math.log(1 / 4), math.log(6)],
        rtol=1e-9,
    )


@pytest.mark.parametrize("huge", [1e20, 1e38])
def test_outlier_against_trend_forces_slightly_negative_slope(spark, huge):
    # At slope 0, the other rows add 30 - 50 * 0.4 = 10 to its gradient, which the outlier's probability * x must cancel.
    intercept = math.log(40 / 60)
    fit = logit.fit_logit(
        create_spark_df(spark, x=[*TABLE_X, huge], y=[*TABLE_Y, 0]).coalesce(1),
        ["x"],
        "y",
    )
    np.testing.assert_allclose(
        fit.estimates, [intercept, (math.log(10 / huge) - intercept) / huge], rtol=1e-7
    )


def test_perfect_separation_returns_none_even_with_outlier():
    assert (
        logit.fit_in_memory(
            np.array([[0.0], [1], [2], [3], [1e38]]), np.array([0, 0, 1, 1, 1]), ["x"]
        )
        is None
    )


def test_raises_if_not_converged_within_max_steps(monkeypatch):
    monkeypatch.setattr(logit, "MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        logit.fit_in_memory(np.reshape(TABLE_X, (-1, 1)), np.array(TABLE_Y), ["x"])


@pytest.mark.parametrize(("df", "critical"), CHI_SQUARE_5_PERCENT.items())
def test_chi_square_tail_at_5_percent_critical_values(df, critical):
    assert [chi_square_tail(x, df) for x in (0, critical, 1e6)] == pytest.approx(
        [1, 0.05, 0]
    )


@pytest.mark.parametrize(
    "large_share", [0.0, 0.2, 1.0], ids=["distributed", "mixed", "within tasks"]
)
def test_skips_degenerate_groups_without_affecting_valid_groups(
    spark, monkeypatch, large_share
):
    monkeypatch.setattr(logit, "LARGE_GROUP_SHARE", large_share)
    rng = np.random.default_rng(4)
    a = rng.normal(size=200)
    b = rng.integers(0, 2, 200).astype(float)
    y = (rng.logistic(size=200) < a + b).astype(int)
    valid_groups = {
        "plain": (np.tile(a, 3), np.tile(b, 3), np.tile(y, 3)),
        "far from zero": (a + 1e6, b, y),
        "one wild value": (np.where(np.arange(200) == y.argmax(), 500.0, a), b, y),
    }
    groups = valid_groups | {
        "one outcome": (a, b, y * 0),
        "separated": (a, b, (a > 0.1).astype(int)),
        "one empty cell": (a, b, np.where(b == 1, 1, y)),
        "constant term": (a, b * 0 + 0.1, y),
        "dependent terms": (a, 3 * a - 1, y),
    }
    a, b, y = map(np.concatenate, zip(*groups.values()))
    df = create_spark_df(
        spark,
        group=[name for name, columns in groups.items() for _ in columns[0]],
        a=a,
        b=b,
        y=y,
    )
    actual = to_pandas(logit.fit_per_group(df, ["group"], ["a", "b"], "y"), "term")
    assert set(actual.group) == set(valid_groups)
    for name, (a, b, y) in valid_groups.items():
        estimates, covariance = logistic_regression(
            np.column_stack([np.ones(len(a)), a - np.median(a), b]), y
        )
        np.testing.assert_allclose(
            actual.estimate[actual.group == name], estimates[1:], rtol=1e-7
        )
        np.testing.assert_allclose(
            actual.std_error[actual.group == name],
            np.sqrt(np.diag(covariance))[1:],
            rtol=1e-6,
        )
