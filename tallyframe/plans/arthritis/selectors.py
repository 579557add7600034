"""Feature selection and ranking for arthritis prediction. These queries use all labelled interviews."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.selection import (
    label_counts,
    rank_correlations,
    rank_gain_ratios,
    rank_one_rules,
    select_subset,
)
from tallyframe.plans.arthritis.interviews import (
    FEATURES,
    LABEL,
    to_categorical,
    to_numeric,
    is_labelled,
    read_interviews,
)


def select_by_subset_merit(labelled_df: DataFrame) -> DataFrame:
    """Run correlation-based feature selection (CFS) and return its steps."""
    return select_subset(to_categorical(labelled_df), FEATURES, LABEL)


def rank_by_correlation(labelled_df: DataFrame) -> DataFrame:
    """Rank features by absolute Pearson correlation with the label."""
    return rank_correlations(to_numeric(labelled_df), FEATURES, LABEL)


def _read_labelled_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_interviews(spark, data_dir).filter(is_labelled())


def _load_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_counts(
        to_categorical(_read_labelled_interviews(spark, data_dir)), FEATURES, LABEL
    )


def arthritis_subset_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features that correlate with arthritis but not with each other, in selection order."""
    return select_by_subset_merit(_read_labelled_interviews(spark, data_dir))


def arthritis_one_rule_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the number of interviews a single-feature rule (OneR) classifies correctly."""
    return rank_one_rules(_load_label_counts(spark, data_dir), FEATURES)


def arthritis_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by absolute Pearson correlation with arthritis."""
    return rank_by_correlation(_read_labelled_interviews(spark, data_dir))


def arthritis_gain_ratio_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by gain ratio: information gain for the arthritis label divided by split information."""
    return rank_gain_ratios(_load_label_counts(spark, data_dir), FEATURES)
