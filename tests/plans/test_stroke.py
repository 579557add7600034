"""Tests for the stroke model queries against a single-node reference fit on the same rows."""

import math
import os

import numpy as np
import pytest

from tallyframe.equivalent_sql import get_equivalent_sql
from tallyframe.plans import stroke
from tests.brute_force import logistic_regression, pairwise_auc
from tests.support import (
    assert_uniform_sample,
    assert_same_rows,
    run_sql,
    run_sql_to_pandas,
    to_pandas,
)

TERMS = ["bmi", "glucose", "private", "urban"]


def read_complete_cases(data_dir):
    sql = f"""
        SELECT record_id, smoking_status, bmi_value AS bmi, glucose, is_private AS private, is_urban AS urban, stroke
        FROM ({get_equivalent_sql(stroke.stroke_clean_recode)}) JOIN stroke_records USING (record_id, stroke)
        WHERE stroke IN (0, 1) ORDER BY record_id"""
    return run_sql_to_pandas(data_dir, sql).dropna(subset=TERMS)


def fit_reference_logistic(rows, terms=TERMS):
    design_matrix = np.column_stack([np.ones(len(rows)), rows[terms]])
    estimates, covariance = logistic_regression(design_matrix, rows.stroke.to_numpy())
    return (
        estimates,
        covariance,
        1 / (1 + np.exp(-(design_matrix * estimates).sum(axis=1))),
    )


def test_study_reports_wald_tests_odds_ratios_and_auc(spark, data_dir, tmp_path):
    rows = read_complete_cases(data_dir)
    estimates, covariance, probabilities = fit_reference_logistic(rows)
    slopes = estimates[1:]
    std_errors = np.sqrt(np.diag(covariance))[1:]
    chi2 = slopes @ np.linalg.inv(covariance[1:, 1:]) @ slopes
    expected = {
        "estimate": slopes,
        "std_error": std_errors,
        "z": slopes / std_errors,
        "p_value": [math.erfc(abs(z) / math.sqrt(2)) for z in slopes / std_errors],
        "odds_ratio": np.exp(slopes),
        "or_low": np.exp(slopes - 1.959964 * std_errors),
        "or_high": np.exp(slopes + 1.959964 * std_errors),
        "n": len(rows),
        "wald_chi2": chi2,
        "wald_p": math.exp(-chi2 / 2) * (1 + chi2 / 2),
        "auc": pairwise_auc(probabilities, rows.stroke.to_numpy()),
    }
    actual = to_pandas(stroke.stroke_risk_study(spark, data_dir, str(tmp_path)), "term")
    assert list(actual.term) == TERMS and list(actual.columns[1:]) == list(expected)
    for column, values in expected.items():
        np.testing.assert_allclose(
            actual[column], values, rtol=1e-7, atol=1e-12, err_msg=column
        )
    assert {
        "sample",
        "frequency_tables",
        "correlation",
        "box_stats",
        "roc_curve",
    } < set(os.listdir(tmp_path))


def test_covariance_wald_tests_and_probabilities_match_reference_fit(spark, odd_dir):
    rows = read_complete_cases(odd_dir)
    estimates, covariance, probabilities = fit_reference_logistic(rows)
    term_names = ["intercept", *TERMS]
    entries = to_pandas(stroke.stroke_coefficient_covariance(spark, odd_dir))
    matrix = entries.pivot(index="term_a", columns="term_b", values="covariance").loc[
        term_names, term_names
    ]
    np.testing.assert_allclose(matrix, covariance, rtol=1e-7)

    wald_tests = {
        row.hypothesis: row
        for row in stroke.stroke_joint_wald_tests(spark, odd_dir).collect()
    }
    for name, indices in {
        "all": [1, 2, 3, 4],
        "physical": [1, 2],
        "social": [3, 4],
    }.items():
        chi2 = (
            estimates[indices]
            @ np.linalg.inv(covariance[np.ix_(indices, indices)])
            @ estimates[indices]
        )
        assert (wald_tests[name].df, wald_tests[name].chi2) == (
            len(indices),
            pytest.approx(chi2),
        )
        assert wald_tests[name].rejected == (wald_tests[name].p_value < 0.05)

    fitted = to_pandas(stroke.stroke_fitted_probabilities(spark, odd_dir), "record_id")
    np.testing.assert_allclose(fitted.probability, probabilities, rtol=1e-9)
    assert fitted.probability.sum() == pytest.approx(rows.stroke.sum())


def test_unadjusted_odds_ratios(spark, odd_dir):
    rows = read_complete_cases(odd_dir)
    actual = {
        term: values
        for term, *values in stroke.stroke_unadjusted_odds_ratios(
            spark, odd_dir
        ).collect()
    }
    for term in TERMS:
        (_, slope), covariance, _ = fit_reference_logistic(rows, [term])
        ci_margin = 1.959964 * math.sqrt(covariance[1, 1])
        assert actual[term] == pytest.approx(
            [len(rows), *np.exp([slope, slope - ci_margin, slope + ci_margin])]
        )


def test_models_by_smoking_status(spark, medium_dir):
    fits = to_pandas(stroke.stroke_models_by_smoking_status(spark, medium_dir), "term")
    groups = read_complete_cases(medium_dir).groupby("smoking_status")
    assert set(fits.smoking_status) == set(groups.groups)
    for status, rows in groups:
        (estimates, covariance, _), actual = (
            fit_reference_logistic(rows),
            fits[fits.smoking_status == status],
        )
        assert set(actual.n) == {len(rows)}
        np.testing.assert_allclose(actual.estimate, estimates[1:], rtol=1e-7)
        np.testing.assert_allclose(
            actual.std_error, np.sqrt(np.diag(covariance))[1:], rtol=1e-7
        )


def test_approximate_roc_is_close_to_exact_curve(spark, data_dir):
    exact = to_pandas(stroke.stroke_model_roc_curve(spark, data_dir), "point_no")
    rows = read_complete_cases(data_dir)
    auc = pairwise_auc(fit_reference_logistic(rows)[2], rows.stroke.to_numpy())
    assert np.trapezoid(exact.sensitivity, exact.false_positive_rate) == pytest.approx(
        auc
    )

    curve = to_pandas(stroke.stroke_approximate_roc(spark, data_dir), "point_no")
    fpr_grid = np.arange(101) / 100
    low, high = (
        np.interp(fpr_grid + d, exact.false_positive_rate, exact.sensitivity)
        for d in (-0.005, 0.005)
    )
    assert (
        list(curve.false_positive_rate) == list(fpr_grid)
        and curve.sensitivity.is_monotonic_increasing
    )
    assert (curve.sensitivity[0], curve.sensitivity[100]) == (0, 1)
    assert curve.sensitivity.between(low - 1e-12, high + 1e-12).all()
    assert np.abs(curve.auc - auc).max() < 0.002


def test_exported_sample_is_uniform_and_reproduces_sample_model(spark, medium_dir):
    sample = to_pandas(stroke.stroke_sample_export(spark, medium_dir))
    eligible_ids = run_sql_to_pandas(
        medium_dir, "FROM stroke_records WHERE bmi <> 'N/A'"
    ).record_id
    assert len(sample) == len(set(sample.record_id) & set(eligible_ids)) == 1000
    assert_uniform_sample(sample.record_id, eligible_ids)
    rows = read_complete_cases(medium_dir)
    rows = rows[rows.record_id.isin(sample.record_id)]
    estimates, covariance, probabilities = fit_reference_logistic(rows)
    np.testing.assert_allclose(
        to_pandas(stroke.stroke_sample_model(spark, medium_dir), "term").estimate,
        estimates[1:],
    )
    study = stroke.stroke_sample_study(spark, medium_dir).first()
    chi2 = estimates[1:] @ np.linalg.inv(covariance[1:, 1:]) @ estimates[1:]
    auc = pairwise_auc(probabilities, rows.stroke.to_numpy())
    assert (study.n, study.wald_chi2, study.auc) == pytest.approx(
        (len(rows), chi2, auc)
    )


def test_replication_fits_disjoint_samples_that_cover_all_records(
    spark, data_dir, tmp_path
):
    samples = sorted(
        stroke.stroke_study_replication(spark, data_dir, str(tmp_path)).collect()
    )
    records = read_complete_cases(data_dir).set_index("record_id")
    assert sorted(i for sample in samples for i in sample.record_ids) == list(
        records.index
    )
    assert [(sample.sample_no, sample.n) for sample in samples[:-1]] == [
        (i, 1000) for i in range(1, len(samples))
    ]
    fitted = [sample for sample in samples if sample.auc is not None]
    assert len(fitted) >= max(len(samples) - 1, 1)
    for sample in fitted:
        assert sample.record_ids == sorted(sample.record_ids)
        assert_uniform_sample(sample.record_ids, records.index)
        rows = records.loc[sample.record_ids]
        estimates, covariance, probabilities = fit_reference_logistic(rows)
        z_scores = (estimates / np.sqrt(np.diag(covariance)))[1:]
        assert sample.odds_ratios == pytest.approx(np.exp(estimates[1:]))
        assert sample.p_values == pytest.approx(
            [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
        )
        assert sample.wald_chi2 == pytest.approx(
            estimates[1:] @ np.linalg.inv(covariance[1:, 1:]) @ estimates[1:]
        )
        assert sample.auc == pytest.approx(
            pairwise_auc(probabilities, rows.stroke.to_numpy())
        )
    rejection_rates = dict(
        spark.read.parquet(f"{tmp_path}/rejections")
        .select("test", "share_rejected")
        .collect()
    )
    expected_rates = np.mean(
        [np.array([*sample.p_values, sample.wald_p]) < 0.05 for sample in fitted],
        axis=0,
    )
    assert rejection_rates == pytest.approx(
        dict(zip([*TERMS, "joint"], expected_rates))
    )


def test_export_round_trips_all_eligible_records_when_below_sample_size(spark, odd_dir):
    text_columns = "gender", "work_type", "residence_type", "bmi", "smoking_status"
    text_sql = ", ".join(f"nullif({c}, '') AS {c}" for c in text_columns)
    numeric_sql = ", ".join(
        f"CASE WHEN isfinite({c}) THEN {c} END AS {c}"
        for c in ("age", "avg_glucose_level")
    )
    expected = run_sql(
        odd_dir,
        f"SELECT * REPLACE ({text_sql}, {numeric_sql}) FROM stroke_records WHERE bmi <> 'N/A'",
    )
    assert_same_rows(stroke.stroke_sample_export(spark, odd_dir), expected)
