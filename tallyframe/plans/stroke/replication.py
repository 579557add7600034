"""Replicate the 1,000-record study on disjoint samples to measure sampling variability."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.functions.randomness import random_key
from tallyframe.models.blocks import rowwise_product, to_matrix
from tallyframe.models.logit import fit_in_memory
from tallyframe.operators.ordering import with_row_numbers
from tallyframe.plans import DEFAULT_SEED
from tallyframe.plans.stroke.cleaning import SAMPLE_SIZE, TERMS, prepare_model_rows
from tallyframe.plans.stroke.risk_model import SIGNIFICANCE_LEVEL
from tallyframe.sources.reports import Report
from tallyframe.sources.tables import STROKE_RECORDS
from tallyframe.storage import materialize, scratch_space

_REPLICATION_SCHEMA = pa.schema(
    {
        "sample_no": pa.int64(),
        "n": pa.int64(),
        "record_ids": pa.list_(pa.int64()),
        "odds_ratios": pa.list_(pa.float64()),
        "p_values": pa.list_(pa.float64()),
        "wald_chi2": pa.float64(),
        "wald_p": pa.float64(),
        "auc": pa.float64(),
    }
)


def stroke_study_replication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the complete cases into samples of 1,000, then fit and test the stroke model on each.

    The last sample holds the remainder. Samples without a unique finite fit have null statistics. Writes
    `samples` and `rejections`, the proportion of fitted samples in which each test is significant at the 5% level.
    """
    report = Report(spark, "stroke-replication", output_dir)
    with scratch_space(spark):
        model_rows = materialize(
            prepare_model_rows(STROKE_RECORDS.read(spark, data_dir))
        )
        shuffled = with_row_numbers(
            model_rows,
            [random_key(seed, "replication", "record_id"), "record_id"],
            first=0,
        )
        by_sample = shuffled.withColumn(
            "sample_no", expr(f"row_no DIV {SAMPLE_SIZE} + 1")
        ).groupBy("sample_no")
        samples = report.write(
            "samples",
            by_sample.applyInArrow(
                _analyze_sample, from_arrow_schema(_REPLICATION_SCHEMA)
            ),
        )
    p_values = {term: col("p_values")[index] for index, term in enumerate(TERMS)} | {
        "joint": col("wald_p")
    }
    rejection_rates = (
        avg((p_value < SIGNIFICANCE_LEVEL).cast("int")).alias(test)
        for test, p_value in p_values.items()
    )
    rejections = samples.agg(count("wald_p").alias("n_fitted"), *rejection_rates)
    report.write(
        "rejections",
        rejections.unpivot("n_fitted", list(p_values), "test", "share_rejected"),
    )
    return samples


def _analyze_sample(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by("record_id")
    features = to_matrix(sample.select(list(TERMS)))
    labels = sample["stroke"].to_numpy()
    row = {
        "sample_no": sample["sample_no"][0].as_py(),
        "n": len(sample),
        "record_ids": sample["record_id"].to_numpy(),
    }
    if fit := fit_in_memory(features, labels, list(TERMS)):
        _, _, _, _, row["p_values"], row["odds_ratios"], *_ = zip(
            *fit.coefficient_rows()
        )
        _, row["wald_chi2"], row["wald_p"] = fit.wald_test(fit.terms)
        scores = rowwise_product(features, fit.estimates[1:])
        positives = scores[labels == 1]
        negatives = np.sort(scores[labels == 0])
        concordant_counts = (
            sum(
                np.searchsorted(negatives, positives, side)
                for side in ("left", "right")
            )
            / 2
        )
        row["auc"] = concordant_counts.mean() / len(negatives)
    return pa.Table.from_pylist([row], _REPLICATION_SCHEMA)
