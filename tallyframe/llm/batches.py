"""Helpers for running NumPy and Arrow code on size-bounded slices inside Spark tasks."""

from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyframe.functions.columns import ColumnOrName
from tallyframe.llm.ragged import lengths_to_bounds, find_runs

Built = TypeVar("Built")

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20
BATCH_BYTES = SLICE_BYTES
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to `BATCH_BYTES` unless the session already configures one.

    The JVM and Python each hold several copies of a batch, so Spark's 64 MB default uses hundreds of MB per task.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_free_memory() -> None:
    """Release unused memory to the OS.

    Otherwise the Arrow allocator and the C allocator used by NumPy each retain their peak allocation. Workers are
    reused across tasks, so memory retained by one stage would add to the next stage's peak.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a string or binary array into slices. Each exceeds `max_bytes` by at most the size of its last value."""
    return find_runs(_byte_offsets(values) // max_bytes)


def _byte_offsets(values: pa.Array) -> np.ndarray:
    return lengths_to_bounds(pc.binary_length(values).fill_null(0).to_numpy())[:-1]


def map_slices(
    function: Callable[..., pa.Array], result_type: str, *columns: ColumnOrName
) -> Column:
    """Apply `function` per slice in an Arrow UDF. Only `columns` go to Python; the first must be string or binary."""
    configure_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*batch: pa.Array) -> pa.Array:
        parts = (
            function(*(column[row_slice] for column in batch))
            for row_slice in slice_by_bytes(batch[0])
        )
        result = pa.chunked_array(
            [pc.cast(part, arrow_type) for part in parts], arrow_type
        ).combine_chunks()
        release_free_memory()
        return result

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(*columns)


def sanitize_text(text: ColumnOrName) -> Column:
    """Prepare text for Python by replacing invalid UTF-8 and converting null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_shards(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    shard_bytes: int,
) -> DataFrame:
    """Repartition by the bigint `key` column and apply `function` to shards of about `shard_bytes` of `text`.

    Each shard holds all rows for one or more keys, sorted by key. Shard size is independent of the partition
    count because Spark sorts partitions and spills to disk. The caller must ensure that no single key is too large.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            keys = batch["key"].to_numpy()
            key_offsets = _byte_offsets(batch["text"])[np.searchsorted(keys, keys)]
            *complete_shards, last_shard = (
                batch[row_slice] for row_slice in find_runs(key_offsets // shard_bytes)
            )
            yield from complete_shards
            pending = [last_shard]
        yield from pending

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches):
            yield function(shard).cast(arrow_schema)
            release_free_memory()

    return (
        rows.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(process_partition, schema)
    )


class WorkerSingleton(Generic[Built]):
    """An object built lazily from a broadcast factory, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Built]):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Built:
        state = self._shared.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]
