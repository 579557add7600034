"""Tests for the malnutrition queries whose results cannot be expressed in SQL."""

import math
import os

import numpy as np
import pytest
from pyspark.sql.functions import lit, raise_error

from tallyframe.equivalent_sql import get_equivalent_sql
from tallyframe.plans import nutrition
from tallyframe.plans.nutrition.deliveries import StuntingSummary, read_district_sheets
from tallyframe.plans.nutrition.measures import MEASURES
from tallyframe.sources.tables import (
    NUTRITION_SURVEYS,
    SURVEY_CSV_LINES,
    SchemaMismatchError,
)
from tests.support import (
    assert_uniform_sample,
    assert_same_rows,
    run_sql,
    run_sql_to_pandas,
    to_pandas,
)


def read_districts(data_dir, condition="true"):
    sql = f"SELECT * FROM district_rates WHERE isfinite(stunting) AND {condition} ORDER BY district_id"
    return run_sql_to_pandas(data_dir, sql).set_index("district_id")


def test_density_curves_match_exact_kde(spark, data_dir):
    curves = to_pandas(nutrition.measure_density_curves(spark, data_dir), "grid_no")
    districts = run_sql_to_pandas(data_dir, "FROM district_rates")
    for measure, limit in {
        "stunting": 60,
        "underweight": 60,
        "wasting": 30,
        "overweight": 30,
    }.items():
        values = districts[measure][districts[measure].between(0, limit)]
        curve = curves[curves.measure == measure]
        if values.nunique() < 2:
            assert curve.empty
            continue
        scaled_iqr = (values.quantile(0.75) - values.quantile(0.25)) / 1.34
        bandwidth = (
            0.9 * min(values.std(), scaled_iqr or math.inf) * len(values) ** -0.2
        )
        grid = np.linspace(0, limit, 512)
        z = np.subtract.outer(grid, values.to_numpy()) / bandwidth
        exact_density = np.exp(-(z**2) / 2).mean(axis=1) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        assert set(curve.n) == {len(values)}
        assert np.allclose(curve.x, grid) and np.allclose(curve.bandwidth, bandwidth)
        assert (
            np.abs(curve.density - exact_density).max() < 0.0005 * exact_density.max()
        )


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    surveys = run_sql_to_pandas(data_dir, "FROM nutrition_surveys")
    rows = nutrition.survey_approximate_quartiles(spark, data_dir).collect()
    assert (
        sum(row.n for row in rows)
        == np.isfinite(surveys.dropna(subset="ref_year")[list(MEASURES)]).sum().sum()
    )
    for row in rows:
        values = surveys[row.measure][surveys.ref_year == row.ref_year]
        values = np.sort(values[np.isfinite(values)])
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for p, actual in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            low, high = np.clip(
                [math.floor((p - 0.005) * row.n), math.ceil((p + 0.005) * row.n) + 1],
                1,
                row.n,
            )
            assert values[low - 1] <= actual <= values[high - 1]


def test_sample_with_replacement_makes_twenty_draws(spark, data_dir):
    frame = read_districts(data_dir)
    sample = to_pandas(nutrition.district_sample_with_replacement(spark, data_dir))
    assert (
        sample.n_draws.sum() == 20
        and sample.district_id.is_unique
        and set(sample.n_frame) == {len(frame)}
    )
    assert list(sample.stunting) == list(frame.stunting[sample.district_id])
    assert_uniform_sample(sample.district_id.repeat(sample.n_draws), frame.index)


def test_systematic_sample_uses_fixed_interval(spark, data_dir):
    frame = read_districts(data_dir)
    sample = to_pandas(nutrition.district_systematic_sample(spark, data_dir), "row_no")
    step, (start,) = math.ceil(len(frame) / 20), set(sample.start_no)
    assert set(sample.step_size) == {step} and 1 <= start <= step
    assert list(sample.district_id) == list(frame.index[start - 1 :: step])
    assert list(sample.row_no) == list(range(start, len(frame) + 1, step))


def test_unequal_probability_sample_matches_systematic_pps_selection(spark, data_dir):
    frame = read_districts(data_dir, "income_class BETWEEN 0 AND 3")
    sample = to_pandas(
        nutrition.district_unequal_probability_sample(spark, data_dir), "district_id"
    )
    low, high = 0.0, 1.0
    for _ in range(60):
        factor = (low + high) / 2
        low, high = (
            (factor, high)
            if np.minimum(1, factor * frame.income_class).sum() < 20
            else (low, factor)
        )
    probabilities = np.minimum(1, high * frame.income_class)
    expected_ids = frame.index[
        np.searchsorted(probabilities.cumsum(), sample.u[0] + np.arange(20))
    ]
    assert list(sample.district_id) == list(expected_ids)
    assert np.allclose(sample.inclusion_prob, probabilities[expected_ids])
    assert np.allclose(sample.running_prob, probabilities.cumsum()[expected_ids])


def test_stratified_district_sample_is_proportional(spark, data_dir):
    sizes = read_districts(
        data_dir, "income_class BETWEEN 0 AND 3"
    ).income_class.value_counts()
    sample = to_pandas(nutrition.district_stratified_sample(spark, data_dir))
    assert len(sample) == 20 and sample.district_id.is_unique
    for income_class, rows in sample.groupby("income_class"):
        assert abs(len(rows) - 20 * sizes[income_class] / sizes.sum()) < 1
        assert set(rows.n_allocated) == {len(rows)} and set(rows.n_stratum) == {
            sizes[income_class]
        }
        assert set(rows.inclusion_prob) == {len(rows) / sizes[income_class]}


def test_stratified_survey_sample_matches_country_allocation(spark, data_dir):
    allocation = run_sql_to_pandas(
        data_dir, get_equivalent_sql(nutrition.country_sample_allocation)
    ).set_index("iso")
    frame = run_sql_to_pandas(
        data_dir, "FROM nutrition_surveys WHERE iso <> '' AND isfinite(stunting)"
    )
    sample = to_pandas(nutrition.survey_stratified_sample(spark, data_dir))
    assert dict(sample.iso.value_counts()) == dict(
        allocation.n_allocated[allocation.n_allocated > 0]
    )
    assert (
        len(sample.merge(frame))
        == sample.survey_id.nunique()
        == math.ceil(len(frame) / 10)
    )
    assert_uniform_sample(sample.survey_id, frame.survey_id)


def test_design_comparison_summarizes_written_samples(spark, odd_dir, tmp_path):
    comparison = nutrition.sampling_design_comparison(
        spark, odd_dir, str(tmp_path)
    ).collect()
    written_df = spark.read.parquet(f"{tmp_path}/design_samples")
    assert_same_rows(written_df, nutrition.sampling_design_samples(spark, odd_dir))
    values = {
        design: rows.stunting
        for design, rows in to_pandas(written_df).groupby("design")
    }
    values["population"] = read_districts(odd_dir).stunting
    assert {row.design for row in comparison} == {
        "population",
        "simple",
        "systematic",
        "unequal",
        "stratified",
    }
    for design, n, *five_number_summary in comparison:
        assert n == len(values[design])
        assert np.allclose(
            five_number_summary,
            np.quantile(values[design], [0, 0.25, 0.5, 0.75, 1], method="hazen"),
        )


def test_resampled_means_match_sampled_districts(spark, data_dir):
    stunting = read_districts(data_dir).stunting.to_dict()
    resamples = nutrition.stunting_resampled_means(spark, data_dir).collect()
    assert sorted(row[:2] for row in resamples) == [
        (size, i) for size in (10, 20, 30, 40) for i in range(1, 501)
    ]
    for size, replicate, caption, ids, mean in resamples:
        assert (len(ids), caption, ids) == (size, f"Mean {replicate}", sorted(ids))
        assert mean == pytest.approx(sum(stunting[i] for i in ids) / size)
    assert_uniform_sample(
        [i for row in resamples for i in row.district_ids], list(stunting)
    )


def test_sampling_distribution_follows_central_limit_theorem(
    spark, medium_dir, tmp_path
):
    stunting = read_districts(medium_dir).stunting
    for row in nutrition.stunting_sampling_distribution(
        spark, medium_dir, str(tmp_path)
    ).collect():
        assert (row.n_replicates, row.frame_mean) == (
            500,
            pytest.approx(stunting.mean()),
        )
        assert row.expected_sd == pytest.approx(
            stunting.std(ddof=0) / math.sqrt(row.sample_size)
        )
        assert abs(
            row.mean_of_means - row.frame_mean
        ) < 4 * row.expected_sd / math.sqrt(500)
        variance_ratio_se = math.sqrt((2 + stunting.kurt() / row.sample_size) / 500)
        assert abs((row.sd_of_means / row.expected_sd) ** 2 - 1) < 4 * variance_ratio_se
    histograms = to_pandas(spark.read.parquet(f"{tmp_path}/resampled_mean_histograms"))
    assert np.allclose(histograms.groupby("sample_size").density.sum(), [1, 1, 1, 1])


def test_report_writes_every_section(spark, small_dir, tmp_path):
    figures_df = nutrition.nutrition_report(spark, small_dir, str(tmp_path))
    assert_same_rows(figures_df, spark.read.parquet(f"{tmp_path}/headline_figures"))
    sections = os.listdir(tmp_path)
    assert {
        "income_box_stats",
        "density_curves",
        "resampled_means",
        "design_samples",
    } < set(sections)
    assert not [
        section
        for section in sections
        if spark.read.parquet(f"{tmp_path}/{section}").isEmpty()
    ]


def test_ingest_accepts_or_rejects_every_non_header_line(spark, odd_dir, tmp_path):
    accepted = nutrition.survey_csv_ingest(spark, odd_dir, str(tmp_path))
    rejected = to_pandas(spark.read.parquet(f"{tmp_path}/rejected_lines"))
    records = run_sql_to_pandas(odd_dir, "FROM survey_csv_lines WHERE line_no > 1")
    assert sorted([*to_pandas(accepted).line_id, *rejected.line_id]) == sorted(
        records.line_id
    )
    assert dict(rejected.merge(records).verdict.value_counts()) == {
        "bad_quoting": 3,
        "wrong_field_count": 3,
    }


def test_merge_resumes_after_failed_batch_and_is_idempotent(spark, odd_dir, tmp_path):
    lines_df = SURVEY_CSV_LINES.read(spark, odd_dir)
    summary = StuntingSummary(spark, str(tmp_path))
    summary.start(NUTRITION_SURVEYS.read(spark, odd_dir))
    assert summary.merge(lines_df.where("file_name = 'delivery_1.csv'")) == 1
    with pytest.raises(Exception, match="unreadable"):
        summary.merge(
            lines_df.withColumn(
                "raw_line", raise_error(lit("unreadable")).cast("string")
            )
        )

    resumed_df = nutrition.survey_delivery_merge(
        spark, odd_dir, str(tmp_path), n_batches=2
    )
    assert_same_rows(
        resumed_df,
        run_sql(odd_dir, get_equivalent_sql(nutrition.survey_delivery_merge)),
    )
    assert StuntingSummary(spark, str(tmp_path)).merge(lines_df) == 0


def test_district_sheets_map_columns_by_position_and_reject_non_numeric_values(
    spark, tmp_path
):
    # Both sheets are synthetic test data; the second is intentionally malformed.
    header = "No.,Land,Class,SW %,W %,O %,S %,U %,Children\n"
    (tmp_path / "good.csv").write_text(header + '1,"Norra, East",2,NA,3,4.5,,6,70\n')
    (tmp_path / "bad.csv").write_text(header + "1,Norra,2,1,<0.1,4.5,5,6,70\n")
    assert read_district_sheets(spark, f"{tmp_path}/good.csv").collect() == [
        (1, "Norra, East", 2, None, 3.0, 4.5, None, 6.0, 70.0)
    ]
    with pytest.raises(SchemaMismatchError, match="wasting holds text"):
        read_district_sheets(spark, f"{tmp_path}/bad.csv")
