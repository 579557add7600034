"""Test text statistics against a Python reference and robust estimates against the true inlier distribution."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyframe.llm.quality import judge_quality
from tallyframe.llm.queries import document_quality
from tallyframe.llm.robust_covariance import (
    chi_square_quantile,
    robust_estimates,
    squared_mahalanobis_distance,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sorted_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import run_sql_to_pandas, to_pandas, create_spark_df


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_rules_match_reference_on_edge_case_rows(spark):
    fragments = ["a ", "b\n", "\n", "<é> ", "b\r\n"]
    rows = [
        *EDGE_CASE_DOCS,
        *(
            (
                100 + n,
                "".join(random.Random(n).choices(fragments, [9, 3, 1, 1, 1], k=n)),
            )
            for n in range(70)
        ),
    ]
    actual = judge_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert sorted_rows((*row[:6], row.base_failed) for row in actual) == sorted_rows(
        expected
    )
    assert all(
        (
            (row.kept, row.distance) == (False, None)
            if row.base_failed
            else row.distance >= 0
        )
        for row in actual
    )


def test_estimates_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    true_cholesky = np.array([[2, 0, 0], [1, 1, 0], [-1, 0.5, 0.5]])
    points = rng.normal(size=(5_000, 3)) @ true_cholesky.T
    points[::5] = [0, 8, 8] + 0.1 * points[::5]
    df = create_spark_df(
        spark,
        group=["a"] * 5_000 + [None] * 5_000 + ["one"],
        vector=[*points, *(points + 50), [1, 2, 3]],
    )
    estimates_df = robust_estimates(df, ["group"], floors=[0.05] * 3)
    distances_df = estimates_df.withColumn("vector", lit([1.0, 2.0, 4.0])).withColumn(
        "distance", squared_mahalanobis_distance()
    )
    actual = {row.group: row for row in distances_df.collect()}
    for group, shift in (("a", 0), (None, 50)):
        cholesky = np.array(
            [row + [0] * (3 - len(row)) for row in actual[group].factor]
        )
        np.testing.assert_allclose(actual[group].center, shift, atol=0.1)
        np.testing.assert_allclose(cholesky, true_cholesky, atol=0.1)
        offset = np.subtract([1, 2, 4], actual[group].center)
        assert actual[group].distance == pytest.approx(
            offset @ np.linalg.solve(cholesky @ cholesky.T, offset)
        )
    assert (actual["one"].n_rows, actual["one"].distance) == (1, pytest.approx(400))


def test_chi_square_quantile():
    assert chi_square_quantile(0.95, 3) == pytest.approx(7.815, abs=1e-3)


def test_outlier_detection_is_per_group_and_robust_to_duplicates(spark):
    uppercase_text = generate_text("shouted", 100).upper()
    mixed_case_df = make_documents_df(
        spark,
        [
            *((i, generate_text(i, 80 + i)) for i in range(200)),
            *[(-1, uppercase_text)] * 300,
        ],
        "calm",
    )
    uppercase_df = make_documents_df(
        spark,
        [(1_000 + i, generate_text(i, 80 + i).upper()) for i in range(55)],
        "loud",
    )
    small_group_df = make_documents_df(
        spark, [(-2, uppercase_text), (2_000, uppercase_text.lower())], "rare"
    )
    rejected = (
        judge_quality(mixed_case_df.union(uppercase_df).union(small_group_df))
        .where("NOT kept")
        .collect()
    )
    assert Counter(row.doc_id for row in rejected) == {-1: 300, -2: 1}


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "none passes"])
def test_handles_input_with_no_valid_documents(spark, rows):
    assert [
        row.kept for row in judge_quality(make_documents_df(spark, rows)).collect()
    ] == [False] * len(rows)


def test_quality_filter_agrees_with_unseen_labels(spark, medium_dir):
    result = to_pandas(document_quality(spark, medium_dir).where("NOT base_failed"))
    labeled = result.merge(run_sql_to_pandas(medium_dir, "FROM labels"))
    assert (
        (labeled.kept == labeled.quality).groupby(labeled.quality).mean() > 0.97
    ).all()
