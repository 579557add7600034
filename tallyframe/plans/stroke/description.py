"""Descriptive statistics for stroke predictors: frequencies, distributions, correlation and univariate ROC analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.functions.numbers import parse_decimal
from tallyframe.operators.describing import correlation, frequency_tables, histogram_2d
from tallyframe.operators.joins import broadcast_if_small
from tallyframe.operators.quantiles import Distribution, QuantileRule
from tallyframe.operators.reshaping import with_columns_no_pushdown, melt
from tallyframe.operators.roc import roc_areas, roc_curve
from tallyframe.plans.stroke.cleaning import clean_records
from tallyframe.sources.tables import STROKE_RECORDS
from tallyframe.storage import inline_table

ROC_COLUMNS = (
    "point_no",
    "threshold",
    "tp",
    "fp",
    "sensitivity",
    "false_positive_rate",
)
MARKERS = ("age", "glucose", "bmi")
# Each bin spans 1 BMI point by 5 mg/dL of glucose.
SCATTER_BIN_WIDTHS = (1.0, 5.0)


def _load_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(STROKE_RECORDS.read(spark, data_dir))


def _measurement_distribution(cleaned: DataFrame) -> Distribution:
    measurements = cleaned.select("record_id", col("bmi_value").alias("bmi"), "glucose")
    values = melt(measurements, ["glucose", "bmi"], keep=["record_id"], name="variable")
    return Distribution(values, "value", ["variable"])


def _frequencies(cleaned: DataFrame) -> DataFrame:
    renamed = cleaned.withColumnRenamed("residence_type", "residence")
    return frequency_tables(renamed, ["residence", "work_label", "work_group"])


def _box_stats(cleaned: DataFrame) -> DataFrame:
    return _measurement_distribution(cleaned).box_stats(QuantileRule.HINGES)


def _correlation(cleaned: DataFrame) -> DataFrame:
    return correlation(cleaned, "bmi_value", "glucose")


def _scatter(cleaned: DataFrame) -> DataFrame:
    return histogram_2d(cleaned, "bmi_value", "glucose", SCATTER_BIN_WIDTHS)


# Functions that build the descriptive sections from cleaned records, and the columns they need besides the model terms.
SECTIONS = {
    "box_stats": _box_stats,
    "frequency_tables": _frequencies,
    "correlation": _correlation,
    "scatter": _scatter,
}
DESCRIBED_COLUMNS = ("record_id", "residence_type", "work_label", "work_group")


def stroke_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequencies of cleaned records by residence, work label and work group (private or non-private)."""
    return _frequencies(_load_cleaned_records(spark, data_dir))


def stroke_five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Tukey's five-number summary for glucose and BMI, with whiskers and outlier counts."""
    return _box_stats(_load_cleaned_records(spark, data_dir))


def stroke_outlier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers counted by `stroke_five_number_summary`, for verification against the source data."""
    return _measurement_distribution(_load_cleaned_records(spark, data_dir)).outliers(
        QuantileRule.HINGES
    )


def bmi_glucose_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of BMI and glucose. Strong collinearity would make their effects hard to separate."""
    return _correlation(_load_cleaned_records(spark, data_dir))


def bmi_glucose_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histogram counts for plotting glucose (y) against BMI (x)."""
    return _scatter(_load_cleaned_records(spark, data_dir))


def stroke_glucose_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for glucose as the sole predictor of stroke, using all records with both values."""
    return roc_curve(
        STROKE_RECORDS.read(spark, data_dir), "avg_glucose_level", "stroke"
    ).select(*ROC_COLUMNS)


def stroke_marker_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC separately for age, glucose and BMI."""
    records = STROKE_RECORDS.read(spark, data_dir).withColumnRenamed(
        "avg_glucose_level", "glucose"
    )
    scores = melt(
        with_columns_no_pushdown(records, {"bmi": parse_decimal("bmi")}),
        MARKERS,
        keep=["stroke"],
        name="marker",
    )
    auc_by_marker = broadcast_if_small(
        roc_areas(scores, "value", "stroke", by=["marker"]), len(MARKERS)
    )
    all_markers = inline_table(
        spark, [(marker,) for marker in MARKERS], "marker string"
    )
    return all_markers.join(auc_by_marker, "marker", "left").fillna(
        0, ["n_positive", "n_negative"]
    )
