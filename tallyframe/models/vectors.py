"""Adapters for `pyspark.ml`, which expects all features in a single vector column."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble non-null numeric features into the vector column `features`."""
    values = array(*features).cast("array<double>")
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(features)}}
    )


def to_labelled_vectors(
    df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select `features`, `label` and the `keep` columns.

    Declaring both classes in the label metadata saves a pass, and works even if only one class is present.
    """
    metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return df.select(
        feature_vector(features),
        col(label).cast("double").alias("label", metadata=metadata),
        *keep
    )
