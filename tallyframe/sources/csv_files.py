"""Read and write standard CSV, where fields may be double-quoted and embedded quotes are escaped by doubling."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, nullif, regexp_replace
from pyspark.sql.types import StructType

from tallyframe.functions.numbers import finite_or_null, parse_integer

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Set lineSep explicitly because auto-detection can mistake a quoted carriage return for the line separator.
_MULTILINE_CSV_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "lineSep": "\n"}


def write_csv(df: DataFrame, path: str, *, header: bool = True) -> None:
    """Write a new CSV directory, preserving whitespace. Empty strings and non-finite numbers are written as nulls."""
    normalized_cols = {
        name: finite_or_null(name)
        for name, data_type in df.dtypes
        if data_type in ("float", "double")
    }
    normalized_cols |= {
        name: nullif(name, lit(""))
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    df.withColumns(normalized_cols).write.csv(path, header=header, **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    *,
    header: bool,
    line_breaks: bool = False,
    crlf: bool = True,
) -> DataFrame:
    """Read CSV files, applying `schema` by position. If `schema` is None, read all columns as strings.

    Records may end in LF or CRLF, even within one file. Set `line_breaks` if quoted fields may span lines. Each
    file is then read by one task, and a record's trailing carriage return is treated as part of the line ending.
    Set `crlf=False` to preserve it in files known to use LF endings, such as those produced by `write_csv`.
    """
    if not (line_breaks and crlf):
        return spark.read.csv(
            path,
            schema=schema,
            header=header,
            **(_MULTILINE_CSV_OPTIONS if line_breaks else _CSV_OPTIONS),
        )
    if schema is None:
        schema = spark.read.csv(path, header=header, **_MULTILINE_CSV_OPTIONS).schema
    *leading_fields, last_field = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    df = spark.read.csv(
        path,
        schema=StructType(leading_fields).add("_last", "string"),
        header=header,
        **_MULTILINE_CSV_OPTIONS,
    )
    last_value = nullif(regexp_replace("_last", r"\r\z", ""), lit(""))
    return df.withColumn(
        last_field.name.removesuffix("\r"), last_value.try_cast(last_field.dataType)
    ).drop("_last")


def with_inferred_types(
    df: DataFrame, keep_as_text: Collection[str] = (), null_value: str = "NA"
) -> DataFrame:
    """Cast each string column to bigint, or failing that double, if all its values parse. Requires one scan.

    `keep_as_text` lists columns that must remain strings, such as numeric-looking codes like `004`.
    """

    def nullify_missing(name: str) -> Column:
        return nullif(col(f"`{name.replace('`', '``')}`"), lit(null_value))

    def count_cast_failures(name: str) -> Column:
        casts = parse_integer(nullify_missing(name)), nullify_missing(name).try_cast(
            "double"
        )
        return array(*(count(nullify_missing(name)) - count(cast) for cast in casts))

    types = {name: "string" for name, data_type in df.dtypes if data_type == "string"}
    cols_to_infer = [name for name in types if name not in keep_as_text]
    for name, (n_non_integer, n_non_numeric) in zip(
        cols_to_infer,
        df.agg(*map(count_cast_failures, cols_to_infer), count("*")).first(),
    ):
        types[name] = (
            "string" if n_non_numeric else "double" if n_non_integer else "bigint"
        )
    return df.withColumns(
        {
            name: nullify_missing(name).cast(data_type)
            for name, data_type in types.items()
        }
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    *,
    names: Sequence[str] | None = None,
    keep_as_text: Collection[str] = (),
    missing: str = "NA",
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with a header and infer column types using `with_inferred_types`.

    `names` overrides the header's column names by position. See `read_csv` for `line_breaks`.
    """
    raw_df = read_csv(spark, path, None, header=True, line_breaks=line_breaks)
    return with_inferred_types(
        raw_df if names is None else raw_df.toDF(*names), keep_as_text, missing
    )
