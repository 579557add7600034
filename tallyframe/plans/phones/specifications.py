"""Parsing and auditing the lines of phone specification files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyframe.functions.categories import binarize
from tallyframe.operators.reshaping import union_with_tag
from tallyframe.sources.lines import LINE, is_valid, parse_labelled_lines
from tallyframe.sources.reports import Report
from tallyframe.sources.tables import PHONE_TEST_LINES, PHONE_TRAIN_LINES

# Maps each model feature to its zero-based field index in an input line.
FEATURE_FIELDS = {
    "battery_power": 0,
    "clock_speed": 2,
    "fc": 4,
    "int_memory": 6,
    "m_dep": 7,
    "mobile_wt": 8,
    "n_cores": 9,
    "pc": 10,
    "px_height": 11,
    "px_width": 12,
}
FEATURES = tuple(FEATURE_FIELDS)
PRICE_RANGE_FIELD = 20
# Price ranges at or above this threshold get label 1.
FIRST_POSITIVE_RANGE = 1


def parse_specifications(lines: DataFrame) -> DataFrame:
    """Add the validation `verdict`, features and binary `label`. Features and label apply only to valid lines."""
    parsed = parse_labelled_lines(lines, FEATURE_FIELDS, PRICE_RANGE_FIELD)
    return parsed.withColumn(
        "label", binarize("label_class", FIRST_POSITIVE_RANGE)
    ).drop("label_class")


def parse_labelled_points(lines: DataFrame) -> DataFrame:
    """Parse valid lines and return any passthrough columns, followed by `label` and the features."""
    passthrough_cols = [name for name in lines.columns if name != LINE]
    return (
        parse_specifications(lines)
        .filter(is_valid())
        .select(*passthrough_cols, "label", *FEATURES)
    )


def read_train_and_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the training and test lines, tagging each with its source in `dataset`."""
    tables = {"train": PHONE_TRAIN_LINES, "test": PHONE_TEST_LINES}
    return union_with_tag(
        {name: table.read(spark, data_dir) for name, table in tables.items()}, "dataset"
    )


def phone_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid training and test lines as labelled feature rows."""
    return parse_labelled_points(read_train_and_test_lines(spark, data_dir))


def phone_line_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count lines by `dataset` and `verdict`, and write invalid lines to `quarantine`."""
    lines = parse_specifications(read_train_and_test_lines(spark, data_dir))
    quarantined = lines.filter(~is_valid()).select(
        "dataset", "line_id", "verdict", LINE
    )
    Report(spark, "phone-line-audit", output_dir).write("quarantine", quarantined)
    agg_exprs = count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    return lines.groupBy("dataset", "verdict").agg(*agg_exprs)
