"""Repeated passes over a numeric DataFrame, for models that need dense linear algebra.

Rows are serialised once into small matrices and cached on the executors. Each pass applies a NumPy function to
every matrix and combines the results with a tree reduction in deterministic order.
"""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from tallyframe.storage import cached

BLOCK_SCHEMA = "block binary"
# Maximum number of partial results combined in one step of the tree reduction.
FAN_IN = 64
# Pre-aggregated tables with at most this many rows are summarised on the driver, avoiding a Spark job per pass.
MAX_INLINE_ROWS = 256

Summarize = Callable[[np.ndarray], np.ndarray]
Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]


def to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert numeric Arrow columns to a float64 matrix."""
    return np.column_stack(
        [np.asarray(column, dtype=np.float64) for column in batch.columns]
    )


def serialize_array(array: np.ndarray) -> bytes:
    """Serialise an array for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def unpack(packed: bytes) -> np.ndarray:
    """Deserialise an array written by `serialize_array`."""
    return np.load(io.BytesIO(packed), allow_pickle=False)


def rowwise_product(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute `matrix @ weights` so equal rows round identically at any position, which BLAS does not guarantee."""
    product = np.zeros((len(matrix), *weights.shape[1:]))
    for column, weight in zip(matrix.T, weights, strict=True):
        product += np.multiply.outer(column, weight)
    return product


class MatrixBlocks:
    """A cached DataFrame of serialised matrices."""

    def __init__(self, packed: DataFrame, n_partitions: int):
        self._packed = packed
        self._n_partitions = n_partitions

    def reduce(
        self, summarize: Summarize, combine: Combine = np.add
    ) -> np.ndarray | None:
        """Summarise every matrix and combine the results in one pass. Return None if the table is empty."""

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = (
                summarize(unpack(block.as_py()))
                for batch in batches
                for block in batch["block"]
            )
            if (first := next(summaries, None)) is not None:
                summary = reduce(combine, summaries, first)
                yield pa.record_batch(
                    {
                        "part": [TaskContext.get().partitionId()],
                        "summary": [serialize_array(summary)],
                    }
                )

        def combine_partials(group_key: tuple, partials: pa.Table) -> pa.Table:
            summary = reduce(
                combine, map(unpack, partials.sort_by("part")["summary"].to_pylist())
            )
            return pa.table(
                {"part": [group_key[0].as_py()], "summary": [serialize_array(summary)]}
            )

        schema = "part bigint, summary binary"
        partials, n_partials = (
            self._packed.mapInArrow(summarize_partition, schema),
            self._n_partitions,
        )
        while n_partials > FAN_IN:
            grouped = partials.withColumn("group", floor(col("part") / FAN_IN)).groupBy(
                "group"
            )
            partials, n_partials = grouped.applyInArrow(combine_partials, schema), -(
                -n_partials // FAN_IN
            )
        summaries = [unpack(row.summary) for row in sorted(partials.collect())]
        return reduce(combine, summaries) if summaries else None


class _InlineBlock:
    """Driver-side replacement for `MatrixBlocks`, used when the table has only a few weighted rows."""

    def __init__(self, matrix: np.ndarray):
        self._matrix = matrix

    def reduce(
        self, summarize: Summarize, combine: Combine = np.add
    ) -> np.ndarray | None:
        return summarize(self._matrix) if len(self._matrix) else None


@contextmanager
def numeric_blocks(df: DataFrame, n_rows: int | None = None) -> Iterator[MatrixBlocks]:
    """Yield a DataFrame of non-null numeric columns as `MatrixBlocks`. Pass `n_rows` for a pre-aggregated table."""
    if n_rows is not None and n_rows <= MAX_INLINE_ROWS:
        yield _InlineBlock(np.array(sorted(df.collect()), dtype=np.float64))
        return

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [serialize_array(to_matrix(batch))]})
            for batch in batches
            if batch.num_rows
        )

    positional_df = df.toDF(*(f"column{i}" for i in range(len(df.columns))))
    n_partitions = positional_df.rdd.getNumPartitions()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if n_partitions < parallelism:
        positional_df = positional_df.repartition(parallelism)
        n_partitions = parallelism
    with cached(positional_df.mapInArrow(serialize_batches, BLOCK_SCHEMA)) as packed:
        yield MatrixBlocks(packed, n_partitions)
