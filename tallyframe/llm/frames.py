"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, transform

from tallyframe.operators.joins import (
    MAX_BROADCAST_ROWS,
    join_lookup,
    broadcast_if_small,
)
from tallyframe.storage import materialize

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FILES_PER_CORE = 4


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and clean up its shuffle files without waiting for garbage collection.

    A job's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, original_value)


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Coalesce and `store` a narrow DataFrame (ids, counts) to avoid writing a small file per shuffle partition."""
    return store(
        df.coalesce(FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism)
    )


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    costly_rows: bool = False
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a narrow lookup table with one row per key.

    If the lookup is too large to broadcast, `df` is scanned three times. Set `costly_rows` to materialize it first
    in that case.
    """
    lookup = materialize_narrow(lookup)
    n_keys = lookup.count()
    return join_lookup(
        store(df) if costly_rows and n_keys > MAX_BROADCAST_ROWS else df,
        lookup,
        on,
        n_keys,
        how,
    )


def with_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast or merge join hint to a narrow, materialized DataFrame based on its row count."""
    return broadcast_if_small(materialized_df, materialized_df.count())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any columns with the same names."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: df[name][field] for field in df.schema[name].dataType.names}
    ).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise recompute it at each reference inside a higher-order array function.
    """
    return transform(array(value), lambda x: body(x))[0]
