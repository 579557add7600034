"""Profiling, feature scaling and holdout splitting for the house table."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyframe.functions.categories import collapse_levels
from tallyframe.functions.columns import all_of
from tallyframe.functions.numbers import is_finite
from tallyframe.operators.describing import profile_columns
from tallyframe.operators.neighbors import knn_self_join
from tallyframe.operators.ordering import top_n
from tallyframe.operators.reshaping import nullify_non_finite
from tallyframe.operators.scaling import fit_min_max_scaler
from tallyframe.operators.splitting import split_exactly, validation_sizes
from tallyframe.plans import DEFAULT_SEED
from tallyframe.sources.tables import HOUSES

# Column roles depend on schema order: the key, ten features, then the label.
KEY, *FEATURES, LABEL = HOUSES.names

HOLDOUT_FRACTION = Fraction(3, 10)
PREVIEW_ROWS = 5
N_NEIGHBORS = 5
NEIGHBOR_SLACK = 0.25


def filter_finite_features(houses: DataFrame) -> DataFrame:
    """Return the houses whose features are all finite."""
    return houses.filter(all_of(map(is_finite, FEATURES)))


def min_max_scale(houses: DataFrame) -> DataFrame:
    """Scale each feature to [0, 1] using its minimum and maximum in `houses`."""
    return fit_min_max_scaler(houses, FEATURES).transform(houses)


def house_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table shape and each column's ordinal, missing count and range, to verify positional selection."""
    columns = [*FEATURES, LABEL]
    return profile_columns(HOUSES.read(spark, data_dir), columns).select(
        "column_name",
        "ordinal",
        "n_rows",
        lit(len(columns)).alias("n_columns"),
        (col("n_rows") - col("n")).alias("n_missing"),
        "min_value",
        "max_value",
    )


def house_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the source file, with non-finite values replaced by null."""
    preview = top_n(HOUSES.read(spark, data_dir), [KEY], PREVIEW_ROWS)
    return nullify_non_finite(preview, FEATURES).select(KEY, "row_no", *FEATURES, LABEL)


def house_min_max_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature to [0, 1] for all houses, including those with missing values."""
    return min_max_scale(HOUSES.read(spark, data_dir))


def house_holdout_split(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each house's subset in an exact 70/30 split and in the 70/15/15 split that halves the holdout set."""
    split = split_exactly(
        HOUSES.read(spark, data_dir), KEY, validation_sizes(HOLDOUT_FRACTION), seed
    )
    two_way = collapse_levels("subset", keep=["train"], other="holdout")
    return split.rows.select(
        KEY, two_way.alias("two_way"), col("subset").alias("three_way")
    )


def house_approximate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors on the scaled features for each house with complete features.

    Reported distances are exact, but a returned neighbor may be up to 25% farther than the true nearest neighbor.
    """
    houses = min_max_scale(filter_finite_features(HOUSES.read(spark, data_dir)))
    neighbors = knn_self_join(
        houses, FEATURES, N_NEIGHBORS, key=KEY, slack=NEIGHBOR_SLACK
    )
    return neighbors.withColumnRenamed("neighbor_key", "neighbor_id")
