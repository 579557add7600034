"""Helpers for building tables and comparing results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyframe.sources.tables import Table


def write_table(table: Table, rows: list[dict], path: str) -> None:
    """Write rows to a single Parquet file, filling omitted columns with nulls."""
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def create_spark_df(spark, **columns) -> DataFrame:
    """Create a DataFrame from the given columns without converting NaN to null."""
    return spark.createDataFrame(pa.table(columns))


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [str(value) for value in row if not isinstance(value, float)]
        return non_float_values, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for a, b in zip(actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
                if both_floats
                else a == b
            ), (actual_row, expected_row)


def assert_uniform_sample(sampled_keys, all_keys) -> None:
    """Assert that the mean rank of the sampled keys is within five standard errors of the population mean rank."""
    ranks = np.searchsorted(np.sort(all_keys), sampled_keys)
    standard_error = len(all_keys) / math.sqrt(12 * len(ranks))
    assert abs(ranks.mean() - (len(all_keys) - 1) / 2) <= 5 * standard_error


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()
