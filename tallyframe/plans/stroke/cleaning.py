"""Clean raw patient records and prepare the model input table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.functions.categories import (
    collapse_levels,
    indicator,
    is_present,
    recode,
)
from tallyframe.functions.numbers import finite_or_null, parse_decimal
from tallyframe.operators.reshaping import with_columns_no_pushdown
from tallyframe.operators.sampling import simple_sample
from tallyframe.plans import DEFAULT_SEED
from tallyframe.sources.reports import Report
from tallyframe.sources.tables import STROKE_RECORDS

MISSING_BMI = "N/A"
SAMPLE_SIZE = 1_000

# Display labels for work types. Unmapped values default to private employment.
WORK_LABELS = {
    "children": "Children",
    "Govt_job": "Govt Job",
    "Self-employed": "Self Employed",
    "Never_worked": "Never Worked",
}
PRIVATE, NON_PRIVATE = "Private", "Non-Private"

# Maps each model term to its source column in the cleaned records.
TERMS = {
    "bmi": "bmi_value",
    "glucose": "glucose",
    "private": "is_private",
    "urban": "is_urban",
}


def has_bmi() -> Column:
    """Return a predicate for raw records whose body mass index (BMI) is not marked as missing."""
    return is_present("bmi", MISSING_BMI)


def clean_records(records: DataFrame) -> DataFrame:
    """Filter out records with a missing BMI, then add parsed numeric and recoded categorical columns."""
    parsed = with_columns_no_pushdown(
        records.filter(has_bmi()), {"bmi_value": parse_decimal("bmi")}
    )
    return parsed.withColumn(
        "work_label", recode("work_type", WORK_LABELS, default=PRIVATE)
    ).withColumns(
        {
            "glucose": finite_or_null("avg_glucose_level"),
            "work_group": collapse_levels(
                "work_label", keep=[PRIVATE], other=NON_PRIVATE
            ),
            "is_private": indicator("work_label", PRIVATE),
            "is_urban": indicator("residence_type", "Urban"),
        }
    )


def filter_complete_cases(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned records with non-null model terms and a 0/1 outcome."""
    return cleaned.filter(col("stroke").isin(0, 1)).dropna(subset=list(TERMS.values()))


def select_model_terms(
    cleaned: DataFrame, keep: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Filter cleaned records to complete cases and select the `keep` columns, model terms and `stroke`."""
    return filter_complete_cases(cleaned).select(
        *keep, *(col(source).alias(term) for term, source in TERMS.items()), "stroke"
    )


def prepare_model_rows(
    records: DataFrame, keep: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Clean raw records and apply `select_model_terms`."""
    return select_model_terms(clean_records(records), keep)


def stroke_clean_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned records with numeric BMI and glucose, work labels and groups, and 0/1 indicators."""
    return clean_records(STROKE_RECORDS.read(spark, data_dir)).select(
        "record_id",
        "bmi_value",
        "glucose",
        "work_label",
        "work_group",
        "is_private",
        "is_urban",
        "stroke",
    )


def sample_records(records: DataFrame, seed: int) -> DataFrame:
    """Draw a simple random sample of 1,000 raw records with a non-missing BMI."""
    return simple_sample(records.filter(has_bmi()), "record_id", SAMPLE_SIZE, seed)


def stroke_sample_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export 1,000 random records to the CSV directory `sample` and return the rows read back from it."""
    sample = sample_records(STROKE_RECORDS.read(spark, data_dir), seed)
    return Report(spark, "stroke-sample", output_dir).write_csv("sample", sample)
