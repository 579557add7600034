"""Decision tree and random forest classifiers for a 0/1 label, built on `pyspark.ml`. Features must not be null."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from tallyframe.models.vectors import feature_vector, to_labelled_vectors
from tallyframe.storage import materialize

MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 500_000
MIN_LEAF_ROWS = 10


@dataclass(frozen=True)
class TreeClassifier:
    """A fitted tree or forest and its input feature columns."""

    features: Sequence[str]
    model: Model

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `probability`: the fraction of training rows with label 1 in the row's leaf, averaged over the trees."""
        scored = self.model.transform(df.select("*", feature_vector(self.features)))
        return scored.select(
            *df.columns, vector_to_array(col("probability"))[1].alias("probability")
        )


def _repartition_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Partition and sort by row hash for reproducibility: split candidates and resamples are drawn per partition."""
    row_hash = xxhash64(*df.columns)
    n_partitions = max(MIN_PARTITIONS, n_rows // ROWS_PER_PARTITION)
    return df.repartition(n_partitions, row_hash).sortWithinPartitions(
        row_hash, *df.columns
    )


def fit_tree(
    df: DataFrame, features: Sequence[str], label: str, *, seed: int, max_depth: int
) -> TreeClassifier:
    """Fit a decision tree by information gain. Duplicates are aggregated into weighted rows, which preserves gains."""
    weighted_df = materialize(df.groupBy(*features, label).count())
    n_distinct, n_rows = weighted_df.agg(count("*"), F.sum("count")).first()
    tree = DecisionTreeClassifier(
        impurity="entropy", maxDepth=max_depth, seed=seed, weightCol="count"
    )
    tree.setMinWeightFractionPerNode(min(MIN_LEAF_ROWS / n_rows, 0.25))
    train_df = to_labelled_vectors(
        _repartition_deterministically(weighted_df, n_distinct),
        features,
        label,
        keep=["count"],
    )
    return TreeClassifier(features, tree.fit(train_df))


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    key: str,
    seed: int,
    max_depth: int,
    n_trees: int,
) -> TreeClassifier:
    """Fit a random forest on bootstrap resamples, considering a random subset of the features at each split.

    The unique `key` spreads duplicate rows across partitions.
    """
    rows = df.select(key, *features, label)
    n_rows = rows.count()
    forest = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed)
    forest.setMinInstancesPerNode(min(MIN_LEAF_ROWS, n_rows // 4 + 1))
    return TreeClassifier(
        features,
        forest.fit(
            to_labelled_vectors(
                _repartition_deterministically(rows, n_rows), features, label
            )
        ),
    )
