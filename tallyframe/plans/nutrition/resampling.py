"""Sampling distribution of the mean district stunting rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    format_string,
    lit,
    sqrt,
    stddev_pop,
    stddev_samp,
)

from tallyframe.operators.describing import density_histogram
from tallyframe.operators.ordering import RowIndex
from tallyframe.operators.sampling import resampled_means
from tallyframe.plans import DEFAULT_SEED
from tallyframe.plans.nutrition.samples import build_district_index
from tallyframe.sources.reports import Report

# Resampling settings: sample sizes, replicates per size, and histogram bin width for the sample means.
RESAMPLE_SIZES = (10, 20, 30, 40)
N_REPLICATES = 500
MEANS_BIN_WIDTH = 1.0


def _resample_stunting_means(index: RowIndex, seed: int) -> DataFrame:
    return resampled_means(
        index, "stunting", RESAMPLE_SIZES, N_REPLICATES, seed
    ).select(
        "sample_size",
        "replicate",
        format_string("Mean %d", "replicate").alias("caption"),
        col("keys").alias("district_ids"),
        "sample_mean",
    )


def stunting_resampled_means(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return mean stunting and the sampled district IDs for 500 resamples at each of four sample sizes."""
    return _resample_stunting_means(build_district_index(spark, data_dir), seed)


def describe_resamples(index: RowIndex, report: Report, seed: int) -> DataFrame:
    """Write the `resampled_means` and the `resampled_mean_histograms`, and summarise the means per size."""
    means = report.write("resampled_means", _resample_stunting_means(index, seed))
    histograms = density_histogram(
        means,
        "sample_mean",
        MEANS_BIN_WIDTH,
        ["sample_size"],
        n_groups=len(RESAMPLE_SIZES),
    )
    report.write("resampled_mean_histograms", histograms)
    frame_mean, frame_sd = index.rows.agg(
        avg("stunting"), stddev_pop("stunting")
    ).first()
    return means.groupBy("sample_size").agg(
        count("*").cast("int").alias("n_replicates"),
        lit(frame_mean).cast("double").alias("frame_mean"),
        (lit(frame_sd) / sqrt("sample_size")).alias("expected_sd"),
        avg("sample_mean").alias("mean_of_means"),
        stddev_samp("sample_mean").alias("sd_of_means"),
    )


def stunting_sampling_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the mean and SD of the resampled means with central limit theorem predictions, by sample size."""
    return describe_resamples(
        build_district_index(spark, data_dir),
        Report(spark, "sampling-distribution", output_dir),
        seed,
    )
