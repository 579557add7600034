"""Ingest raw CSV or text files into the declared tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from tallyframe.operators.joins import join_lookup
from tallyframe.operators.ordering import with_row_numbers
from tallyframe.sources.csv_files import read_csv
from tallyframe.sources.lines import LINE
from tallyframe.sources.tables import SchemaMismatchError, Table
from tallyframe.storage import materialize, write_and_read

_SOURCE_ORDER = ("_file", "_split", "_place")


def with_source_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Add 1-based row numbers ordered by file path and position in the file. `df` must be read directly from files."""
    sort_keys = (
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    # Materialize first so that the sort keys are stable across later passes.
    with_sort_keys = materialize(df.withColumns(dict(zip(_SOURCE_ORDER, sort_keys))))
    return with_row_numbers(with_sort_keys, _SOURCE_ORDER, name).drop(*_SOURCE_ORDER)


def read_numbered_lines(spark: SparkSession, table: Table, source: str) -> DataFrame:
    """Read text files as numbered lines, with the columns required by a raw-line table."""
    raw_lines = spark.read.text(source).select(
        col("value").alias(LINE), "_metadata.file_name"
    )
    lines = with_source_row_numbers(raw_lines, "line_id")
    if "line_no" not in table.names:
        return lines.select(table.names)
    file_offsets = lines.groupBy("file_name").agg(F.min("line_id").alias("_first"))
    with_offsets = join_lookup(
        lines, file_offsets, ["file_name"], len(raw_lines.inputFiles())
    )
    return with_offsets.withColumn(
        "line_no", (col("line_id") - col("_first") + 1).cast("int")
    )


def _read_csv_records(
    spark: SparkSession, table: Table, source: str, header: bool, line_breaks: bool
) -> DataFrame:
    def read_source(schema: StructType | None) -> DataFrame:
        return read_csv(spark, source, schema, header=header, line_breaks=line_breaks)

    id_field, *fields = table.schema.fields
    n_columns = len(read_source(None).columns)
    if n_columns == len(fields):
        return with_source_row_numbers(read_source(StructType(fields)), id_field.name)
    if n_columns == len(fields) + 1:
        return read_source(table.schema)
    raise SchemaMismatchError(
        f"{source} has {n_columns} columns; {table.name} needs {len(fields)}, after an optional id"
    )


def import_table(
    spark: SparkSession,
    table: Table,
    source: str,
    data_dir: str,
    *,
    header: bool = True,
    line_breaks: bool = False,
) -> DataFrame:
    """Import the files at `source` into a new table under `data_dir` and return it.

    CSV columns are mapped by position, and values that cannot be cast to the column type become null. If the
    files lack the id column, rows are numbered in file order. Raw-line tables store every line unchanged
    and identify source files by file name only.
    """
    if LINE in table.names:
        df = read_numbered_lines(spark, table, source)
    else:
        df = _read_csv_records(spark, table, source, header, line_breaks)
    return write_and_read(df.select(table.names), table.path(data_dir))
