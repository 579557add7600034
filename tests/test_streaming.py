"""Tests that streaming jobs match batch results, even when a failure causes a micro-batch to be replayed."""

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, count, count_if, lit

from tallyframe.catalog import STREAMS
from tallyframe.plans import phones
from tallyframe.plans.stroke.cleaning import clean_records, sample_records, has_bmi
from tallyframe.sources.tables import (
    HEALTH_INTERVIEWS,
    NUTRITION_SURVEYS,
    STROKE_RECORDS,
)
from tallyframe.sources.versions import VersionedTables
from tallyframe.storage import inline_table
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import assert_same_rows, run_sql, write_table


@pytest.fixture
def interrupted_run(spark, tmp_path, monkeypatch):
    """Provide a runner that streams a table to a job as two files and returns the final result and output tables.

    The first run fails after writing its micro-batch but before the checkpoint commit, so the batch is replayed.
    """
    original_commit = VersionedTables.commit
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError

    def run(name, data_dir):
        job, table = STREAMS[name]
        rows = run_sql(data_dir, f"FROM {table.name}").to_pylist()
        write_table(table, rows[len(rows) // 3 :], input_dir / "first.parquet")
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTables, "commit", commit_then_fail)
            job(table.read_stream(spark, str(input_dir)), job_dir)
        write_table(table, rows[: len(rows) // 3], input_dir / "late.parquet")
        return job(table.read_stream(spark, str(input_dir)), job_dir), VersionedTables(
            spark, job_dir
        )

    return run


def groups(rows, key_func):
    """Group rows by composite key, excluding keys that contain a null."""
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[tuple(key_func(row))].append(row)
    return {
        key: group_rows for key, group_rows in rows_by_key.items() if None not in key
    }


def test_yearly_means(spark, interrupted_run, odd_dir):
    result, _ = interrupted_run("yearly_means", odd_dir)
    expected = []
    for (year,), surveys in groups(
        EDGE_CASE_ROWS[NUTRITION_SURVEYS], lambda row: [row["ref_year"]]
    ).items():
        for measure in ("stunting", "wasting", "underweight"):
            values = [
                row[measure]
                for row in surveys
                if row.get(measure) is not None and math.isfinite(row[measure])
            ]
            mean = statistics.fmean(values)
            strict_mean = mean if len(values) == len(surveys) else None
            expected.append(
                (year, measure, len(surveys), len(values), mean, strict_mean)
            )
    assert_same_rows(result, inline_table(spark, expected, result.schema))


def test_phone_scoring(spark, interrupted_run, odd_dir):
    result, tables = interrupted_run("phone_scoring", odd_dir)
    expected = (
        phones.phone_confusion_metrics(spark, odd_dir)
        .filter("dataset = 'test'")
        .drop("dataset", "accuracy")
    )
    assert_same_rows(result.drop("n_invalid"), expected)
    assert_same_rows(
        tables.appended("predictions"), phones.phone_batch_scoring(spark, odd_dir)
    )
    assert tables.appended("quarantine").dropna().count() == result.first().n_invalid
    assert sum(result.first()[:5]) == run_sql(odd_dir, "FROM phone_test_lines").num_rows


def test_stroke_frequencies(spark, interrupted_run, odd_dir):
    result, tables = interrupted_run("stroke_frequencies", odd_dir)
    cleaned_df = clean_records(
        STROKE_RECORDS.read(spark, odd_dir).dropna(
            subset=["work_type", "residence_type"]
        )
    )
    agg_exprs = (
        count("*"),
        count_if(col("stroke") == 1),
        count("*") / cleaned_df.count(),
    )
    assert_same_rows(
        result,
        cleaned_df.groupBy("work_label", "residence_type")
        .agg(*agg_exprs)
        .toDF(*result.columns),
    )
    columns = "record_id", "bmi_value", "work_group"
    assert_same_rows(
        tables.appended("records").select(*columns), cleaned_df.select(*columns)
    )


def test_stroke_sample_matches_batch_sample(spark, interrupted_run, medium_dir):
    result, _ = interrupted_run("stroke_sample", medium_dir)
    records_df = STROKE_RECORDS.read(spark, medium_dir)
    n_eligible = lit(records_df.filter(has_bmi()).count()).alias("n_eligible")
    assert_same_rows(
        result,
        sample_records(records_df, seed=42).select(
            "record_id", "bmi", "stroke", n_eligible
        ),
    )


def test_monthly_shares_deduplicates_interviews(spark, interrupted_run, odd_dir):
    result, _ = interrupted_run("arthritis_monthly_shares", odd_dir)
    deduped = {
        row["interview_id"]: row
        for row in EDGE_CASE_ROWS[HEALTH_INTERVIEWS]
        if row["interviewed_at"]
    }.values()
    rows_by_state_month = groups(
        deduped,
        lambda row: [row["state_code"], row["interviewed_at"].date().replace(day=1)],
    )
    expected = []
    for key, rows in rows_by_state_month.items():
        labels = [row["arthritis"] for row in rows if row["arthritis"] in (0, 1)]
        expected.append(
            (
                *key,
                len(rows),
                len(labels),
                sum(labels),
                statistics.fmean(labels) if labels else None,
            )
        )
    assert_same_rows(result, inline_table(spark, expected, result.schema))


@pytest.mark.parametrize("name", STREAMS)
def test_job_handles_empty_input_directory(spark, tmp_path_factory, name):
    job, table = STREAMS[name]
    input_dir, job_dir = (
        str(tmp_path_factory.mktemp(dir_name)) for dir_name in ("inbox", "job")
    )
    assert job(table.read_stream(spark, input_dir), job_dir).collect() == (
        [(0,) * 8] if name == "phone_scoring" else []
    )
