"""K-nearest-neighbour classification by majority vote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_remove, size

from tallyframe.operators.neighbors import knn_join


def predict_knn(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    k: int,
    key: str
) -> DataFrame:
    """Add the `votes` for label 1 among the k nearest training rows, `max_squared_distance` and `predicted`.

    The neighbour search is exact, with distance ties broken by smallest key. A tied vote predicts 0.
    """
    with_neighbors = knn_join(df, train_df, features, k, key=key, target=label)
    votes = size(array_remove("neighbors.target", 0.0))
    return with_neighbors.select(
        *df.columns,
        votes.alias("votes"),
        array_max("neighbors.squared_distance").alias("max_squared_distance"),
        (2 * votes > size("neighbors")).cast("int").alias("predicted"),
    )
