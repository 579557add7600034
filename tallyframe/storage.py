"""Utilities for persisting intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Stored as a thread-local Spark property so that concurrent actions inherit it from their parent thread.
SCRATCH_PROPERTY = "tallyframe.scratch"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which every node can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all nodes of the cluster share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for a path on any storage that Spark supports."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing `scratch_space` (or else the application) exits."""
    parent_dir = spark.sparkContext.getLocalProperty(SCRATCH_PROPERTY)
    scratch_dir = (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else new_shared_path(spark, "intermediate")
    )
    fs, path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(path)
    if not parent_dir:
        fs.deleteOnExit(path)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and write it to the shared directory for reuse by downstream steps.

    Unlike a checkpoint, the Parquet copy is compressed, supports column pruning and has accurate size statistics.
    It goes in a new directory that is deleted when the enclosing `scratch_space` (or else the application) exits.
    """
    return write_and_read(df, f"{_new_scratch_dir(df.sparkSession)}/rows")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside the block on exit, even on error. Blocks may be nested."""
    sc = spark.sparkContext
    parent_dir = sc.getLocalProperty(SCRATCH_PROPERTY)
    scratch_dir = _new_scratch_dir(spark)
    sc.setLocalProperty(SCRATCH_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(SCRATCH_PROPERTY, parent_dir)
        fs, path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and clean up its intermediate data.

    The job's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(
        spark_or_df: SparkSession | DataFrame, *args: Any, **kwargs: Any
    ) -> DataFrame:
        spark = (
            spark_or_df.sparkSession
            if isinstance(spark_or_df, DataFrame)
            else spark_or_df
        )
        result_dir = _new_scratch_dir(spark)
        with scratch_space(spark):
            return write_and_read(
                job(spark_or_df, *args, **kwargs), f"{result_dir}/rows"
            )

    return wrapper


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame on the executors for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model coefficients. Reading it starts no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
