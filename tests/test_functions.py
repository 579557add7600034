"""Unit tests for column expressions, using small inputs with known results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyframe.functions import (
    aggregates,
    categories,
    geometry,
    metrics,
    numbers,
    randomness,
)
from tests.support import to_pandas, create_spark_df


def evaluate(spark, expression, values):
    return [
        row[0]
        for row in create_spark_df(spark, v=list(values)).select(expression).collect()
    ]


# The malformed numbers are synthetic test inputs.
@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            lambda: numbers.parse_decimal("v"),
            {" 27.4 ": 27.4, "-.5e+1": -5, "3.": 3}
            | dict.fromkeys(
                [
                    "",
                    ".",
                    "1e",
                    "27,4",
                    "NaN",
                    "Infinity",
                    "1e999",
                    "1d",
                    "0x1p3",
                    "1\n",
                    "\t1",
                    None,
                ]
            ),
        ),
        (
            lambda: numbers.parse_integer("v", "int"),
            {"+007": 7, "-2147483648": -(2**31)}
            | dict.fromkeys(["2147483648", "1.0", "1e3", "٣", "-"]),
        ),
        (
            lambda: numbers.finite_or_null("v"),
            {1.7e308: 1.7e308, math.nan: None, math.inf: None, -math.inf: None},
        ),
        (
            lambda: numbers.round_down_to("v", 2.0),
            {3.9: 2, 4.0: 4, -1e-20: -2, 1e300: 1e300},
        ),
        (
            lambda: numbers.format_fixed_point("v", 2),
            {0.125: "0.12", 0.375: "0.38", 1234.5: "1234.50", None: None},
        ),
        (lambda: numbers.evaluate_polynomial("v", [1, 0, 2]), {3.0: 19}),
        (lambda: numbers.sigmoid("v"), {0.0: 0.5, 1e4: 1, -1e4: 0}),
        (
            lambda: categories.is_present("v", "N/A"),
            {"N/A": False, "n/a": True, None: False},
        ),
        (
            lambda: categories.recode("v", {"a": "A"}, default="other"),
            {"a": "A", "a ": "other", None: None},
        ),
        (
            lambda: categories.ordinal_label("v", ["low", "high"]),
            {0: "low", 1: "high", 2: None, -1: None},
        ),
        (
            lambda: categories.ordinal_code("v", ["low", "high"], first=1),
            {"high": 2, "HIGH": None},
        ),
        (
            lambda: categories.collapse_levels("v", ["a"], "rest"),
            {"a": "a", "b": "rest", None: None},
        ),
        (lambda: categories.indicator("v", "a"), {"a": 1, "": 0, None: None}),
        (lambda: categories.binarize("v", 1), {0: 0, 1: 1, 3: 1}),
        (lambda: categories.bin_index("v", 10), {19: 1, 20: 2, -1: -1}),
    ],
)
def test_expression(spark, expression, cases):
    assert evaluate(spark, expression(), cases) == list(cases.values())


def test_triangle_area_is_zero_for_collinear_points_in_any_order(spark):
    def compute_side_and_area(*vertices):
        a, b, c = ((lit(x), lit(y)) for x, y in vertices)
        return (
            spark.range(1)
            .select(geometry.distance(b, c), geometry.triangle_area(a, b, c))
            .first()
        )

    assert compute_side_and_area((1, 1), (4, 1), (1, 5)) == (5, 6)
    assert (
        compute_side_and_area((1, 1), (2, 2), (7, 7))[1]
        == compute_side_and_area((2, 2), (7, 7), (1, 1))[1]
        == 0
    )


def test_strict_mean_is_null_if_any_value_is_null(spark):
    df = create_spark_df(spark, group=list("aaabb"), v=[1, None, 3, 2, 4])
    assert dict(df.groupBy("group").agg(aggregates.strict_mean("v")).collect()) == {
        "a": None,
        "b": 3,
    }


def test_correlation_with_a_constant_is_null_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select(
        "id", lit(0.1).alias("constant"), (-col("id")).alias("reversed")
    )
    correlations = df.agg(
        aggregates.pearson("id", "constant"), aggregates.pearson("id", "reversed")
    ).first()
    assert correlations == (None, pytest.approx(-1))


def test_metrics_for_known_confusion_matrix(spark):
    df = create_spark_df(
        spark, x=[0] * 50 + [1] * 50, y=[1] * 10 + [0] * 40 + [1] * 30 + [0] * 20
    )
    metrics_df = df.agg(
        *metrics.confusion_counts("y", "x"),
        metrics.accuracy("y", "x"),
        metrics.log_loss("y", 0.2 + 0.4 * col("x")),
        metrics.rmse("y", "x"),
        metrics.log_loss("y", col("x") * 1.0),
    )
    expected = (
        30,
        40,
        20,
        10,
        0.7,
        0.586707,
        math.sqrt(0.3),
        -0.3 * math.log(1e-7),
        0.6,
        0.75,
        2 / 3,
    )
    assert tuple(
        metrics_df.withColumns(metrics.classification_metrics()).first()
    ) == pytest.approx(expected)


def test_scores_are_zero_without_positive_predictions(spark):
    counts_df = create_spark_df(spark, y=[0, 1]).agg(
        *metrics.confusion_counts("y", lit(0))
    )
    assert counts_df.select(*metrics.classification_metrics().values()).first() == (
        0,
        0,
        0,
    )


def test_random_values_are_uniform_and_independent_across_seeds_and_salts(spark):
    random_cols = [
        randomness.uniform(seed, salt, "id")
        for seed, salt in ((1, "a"), (2, "a"), (1, "b"))
    ]
    values = to_pandas(
        spark.range(40_000).select(
            *random_cols, randomness.bootstrap_count(random_cols[0])
        )
    ).to_numpy()
    uniforms, counts = values[:, :3], values[:, 3]
    assert (
        np.abs(np.sort(uniforms, axis=0).T - np.linspace(0, 1, len(values))).max()
        < 0.01
    )
    assert np.abs(np.corrcoef(uniforms.T) - np.eye(3)).max() < 0.02
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == pytest.approx(
        (1, 1, math.exp(-1)), abs=0.03
    )
