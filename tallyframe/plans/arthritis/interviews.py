"""Interview loading, time-based train/test splitting and feature encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallyframe.functions.categories import bin_index
from tallyframe.sources.tables import HEALTH_INTERVIEWS

KEY, LABEL = "interview_id", "arthritis"
ANSWERS = tuple(name for name in HEALTH_INTERVIEWS.names if name.startswith("q_"))
MEASUREMENTS = tuple(name for name in HEALTH_INTERVIEWS.names if name.startswith("m_"))
FEATURES = ANSWERS + MEASUREMENTS

# Non-response codes for "don't know" and "refused". These do not apply to measurement columns.
NON_ANSWERS = (77, 99)
MEASUREMENT_BAND_WIDTH = 10
TRAINING_END = "2018-09-01"


def is_labelled() -> Column:
    """Return a predicate for rows with a known arthritis label (0 or 1)."""
    return col(LABEL).isin(0, 1)


def read_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated interviews (key, features and label), flagging labelled rows before September as `is_train`."""
    is_before_cutoff = col("interviewed_at") < lit(TRAINING_END).cast("timestamp_ntz")
    is_train = coalesce(is_labelled() & is_before_cutoff, lit(False)).alias("is_train")
    return (
        HEALTH_INTERVIEWS.read(spark, data_dir)
        .select(KEY, *FEATURES, LABEL, is_train)
        .distinct()
    )


def to_categorical(
    interviews: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Bin measurements with a width of ten. Answers are unchanged, including non-response codes and nulls."""
    measurement_cols = [name for name in features if name in MEASUREMENTS]
    return interviews.withColumns(
        {
            name: bin_index(name, MEASUREMENT_BAND_WIDTH).cast("int")
            for name in measurement_cols
        }
    )


def to_numeric(interviews: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace non-response codes with null so they are not treated as numeric values."""
    answer_cols = {name: col(name) for name in features if name in ANSWERS}
    return interviews.withColumns(
        {
            name: when(~code.isin(*NON_ANSWERS), code)
            for name, code in answer_cols.items()
        }
    )
