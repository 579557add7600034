"""Equal-probability sampling designs and resampling.

Sampling is deterministic given a unique key and a `seed`. Designs that select rows by position take their
sampling `frame` as a `RowIndex`, which can be reused across designs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
)

from tallyframe.functions.randomness import random_key, draw_uniform_scalar, uniform
from tallyframe.operators.ordering import RowIndex
from tallyframe.operators.splitting import split_exactly

# A top-k needs only one pass, but a single task merges the top rows of every partition. Above this many rows
# to merge, use a count-based cutoff instead.
MAX_MERGED_ROWS = 1_000_000


def simple_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample exactly `n` rows without replacement, or return all rows if there are fewer.

    Selects the rows with the smallest random keys, so sampling the union of a previous sample and new rows
    gives the same result as sampling the full dataset.
    """
    purpose = "simple sample"
    if n * df.rdd.getNumPartitions() <= MAX_MERGED_ROWS:
        return df.orderBy(random_key(seed, purpose, key), key).limit(n)
    split = split_exactly(
        df,
        key,
        lambda n_rows: {"in": min(n, n_rows), "out": max(n_rows - n, 0)},
        seed,
        purpose,
    )
    return split.subset("in").drop("subset")


def _sample_with_replacement(
    frame: RowIndex, draws: DataFrame, n_draws: int, seed: int, purpose: str
) -> DataFrame:
    """Join each row of `draws` to a uniformly sampled row of the frame and add the frame size `n_frame`."""
    positions = draws.withColumn(
        "row_no", floor(uniform(seed, purpose, *draws.columns) * frame.n_rows) + 1
    )
    return frame.rows_at(positions, n_draws).withColumn(
        "n_frame", lit(frame.n_rows).cast("bigint")
    )


def sample_with_replacement(frame: RowIndex, n: int, seed: int) -> DataFrame:
    """Return the distinct rows from `n` independent draws, with frame size `n_frame` and draw count `n_draws`."""
    draws = frame.rows.sparkSession.range(n).toDF("draw_no")
    sampled = _sample_with_replacement(frame, draws, n, seed, "sample with replacement")
    return sampled.groupBy(*frame.rows.columns, "n_frame").agg(
        count("*").alias("n_draws")
    )


def systematic_sample(frame: RowIndex, n: int, seed: int) -> DataFrame:
    """Select every `step_size`-th row, with its `row_no`, from a random `start_no` in the first interval.

    The step is the row count divided by `n`, rounded up, so the last positions may be out of range and the
    sample may have fewer than `n` rows.
    """
    step = max(1, -(-frame.n_rows // n))
    start = 1 + int(draw_uniform_scalar(seed, "systematic sample") * step)
    positions = frame.rows.sparkSession.range(start, frame.n_rows + 1, step).toDF(
        "row_no"
    )
    design_columns = {
        "step_size": lit(step).cast("bigint"),
        "start_no": lit(start).cast("bigint"),
    }
    return frame.rows_at(positions, n).withColumns(design_columns)


def resampled_means(
    frame: RowIndex, value: str, sizes: Sequence[int], n_replicates: int, seed: int
) -> DataFrame:
    """Per `sample_size` and `replicate`: the sorted `keys` of a sample with replacement, and its `sample_mean`.

    All draws of all replicates form one table, which meets the data in a single join.
    """
    draws = (
        frame.rows.sparkSession.range(1, n_replicates + 1)
        .select(
            col("id").cast("int").alias("replicate"),
            explode(lit(list(sizes))).alias("sample_size"),
        )
        .withColumn("draw_no", explode(sequence(lit(1), "sample_size")))
    )
    sampled = _sample_with_replacement(
        frame, draws, n_replicates * sum(sizes), seed, "resampling"
    )
    return sampled.groupBy("sample_size", "replicate").agg(
        sort_array(collect_list(frame.key)).alias("keys"),
        avg(value).alias("sample_mean"),
    )
