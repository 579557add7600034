"""End-to-end stroke study pipeline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyframe.models.inference import COEFFICIENT_SCHEMA
from tallyframe.operators.roc import area_under_curve, roc_curve
from tallyframe.operators.sampling import simple_sample
from tallyframe.plans import DEFAULT_SEED
from tallyframe.plans.stroke import description
from tallyframe.plans.stroke.cleaning import (
    SAMPLE_SIZE,
    TERMS,
    select_model_terms,
    clean_records,
    sample_records,
    filter_complete_cases,
)
from tallyframe.plans.stroke.risk_model import fit_stroke_model, with_probability
from tallyframe.session import run_concurrently
from tallyframe.sources.reports import Report
from tallyframe.sources.tables import STROKE_RECORDS
from tallyframe.storage import inline_table, materialize, scratch_space

FINDINGS_SCHEMA = f"{COEFFICIENT_SCHEMA}, wald_chi2 double, wald_p double, auc double"


def stroke_risk_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute descriptive statistics, fit the model to all complete cases and return one row per term.

    Each row has the term's coefficient test and odds ratio, plus the model's joint Wald test and in-sample
    ROC AUC. Writes the descriptive sections, a CSV `sample` of the cleaned records, `roc_curve` and
    `findings`.
    """
    return _run_study(
        STROKE_RECORDS.read_checked(spark, data_dir),
        Report(spark, "stroke-study", output_dir),
        seed,
    )


def stroke_sample_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the `stroke_risk_study` pipeline, including the joint test and AUC, on the exported 1,000-record sample."""
    sample = sample_records(STROKE_RECORDS.read_checked(spark, data_dir), seed)
    return _run_study(sample, Report(spark, "stroke-sample-study", output_dir), seed)


def _run_study(records: DataFrame, report: Report, seed: int) -> DataFrame:
    """Run the study in two input scans: one for the full-width sample, one for the projection all other outputs use."""
    spark = records.sparkSession
    cleaned = clean_records(records)
    with scratch_space(spark):
        projected = materialize(
            cleaned.select(*description.DESCRIBED_COLUMNS, *TERMS.values(), "stroke")
        )
        sample_ids = broadcast(
            simple_sample(
                filter_complete_cases(projected).select("record_id"),
                "record_id",
                SAMPLE_SIZE,
                seed,
            )
        )
        sections = {
            name: partial(build_section, projected)
            for name, build_section in description.SECTIONS.items()
        }
        actions = {
            "findings": lambda: _report_findings(select_model_terms(projected), report),
            "sample": lambda: report.write_csv(
                "sample", cleaned.join(sample_ids, "record_id", "left_semi")
            ),
            "description": lambda: report.write_all(sections),
        }
        return run_concurrently(spark, actions)["findings"]


def _report_findings(model_rows: DataFrame, report: Report) -> DataFrame:
    fit = fit_stroke_model(model_rows)
    findings = []
    if fit:
        curve = report.write(
            "roc_curve",
            roc_curve(with_probability(model_rows, fit), "probability", "stroke"),
        )
        auc = curve.agg(area_under_curve()).first()[0]
        joint_test = fit.wald_test(fit.terms)
        findings = [
            (*row, joint_test.chi2, joint_test.p_value, auc)
            for row in fit.coefficient_rows()
        ]
    return report.write(
        "findings", inline_table(model_rows.sparkSession, findings, FINDINGS_SCHEMA)
    )
