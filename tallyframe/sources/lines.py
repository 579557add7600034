"""Validate and parse comma-separated lines stored in the `raw_line` string column.

Spark's CSV reader silently repairs or drops malformed lines. This module validates every line before parsing,
so that a job can quarantine invalid lines and account for all of its input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    from_csv,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, IntegralType, StructField, StructType

from tallyframe.functions.columns import all_of
from tallyframe.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_decimal,
    is_finite,
    parse_decimal,
    parse_integer,
)
from tallyframe.operators.reshaping import with_columns_no_pushdown

LINE = "raw_line"
VALID = "valid"
MISSING_MARKERS = ("", "NA")

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from text files or from a `.parquet` table of previously ingested lines."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(LINE)
    return spark.read.text(path).toDF(LINE)


def split_records(files: DataFrame, content_col: str) -> DataFrame:
    """Explode CSV contents (one file per row) into one row per record, with `raw_line` and a zero-based `record_no`.

    Records end in an unquoted LF or CRLF. A quote that does not enclose a whole field invalidates only its own line.
    """
    # Treat a field as quoted only if it is followed by a comma or the end of the record.
    field_pattern = rf"(?>{_QUOTED}(?=,|\r?\n|\r?\z)|(?:[^,\r\n]++|\r(?!\n|\z))*+)"
    record_pattern = (
        rf"(?!\z)(?:\A\uFEFF)?+({field_pattern}(?:,{field_pattern})*+)\r?(?:\n|\z)"
    )
    records = posexplode(regexp_extract_all(content_col, lit(record_pattern), 1))
    return files.select(
        *files.drop(content_col).columns, records.alias("record_no", LINE)
    )


def is_valid() -> Column:
    """Return a predicate for lines that passed validation."""
    return col("verdict") == VALID


def is_csv_record(n_fields: int) -> Column:
    """Return a predicate for lines of exactly `n_fields` fields, each quote-free or fully quoted with inner quotes doubled."""
    return col(LINE).rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}+\z")


def csv_error_reason() -> Column:
    """Return the error reason for a malformed line: 'bad_quoting' if applicable, otherwise 'wrong_field_count'."""
    has_valid_quoting = col(LINE).rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return when(has_valid_quoting, "wrong_field_count").otherwise("bad_quoting")


def _with_text_fields(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add each CSV field as an unquoted, trimmed string column."""
    fields = from_csv(
        LINE, ", ".join(f"`{name}` string" for name in names), {"escape": '"'}
    )
    trimmed_cols = {name: trim(f"_fields.`{name}`") for name in names}
    return (
        records.withColumn("_fields", fields).withColumns(trimmed_cols).drop("_fields")
    )


def _cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, DoubleType):
        return parse_decimal(field.name)
    if isinstance(field.dataType, IntegralType):
        return parse_integer(field.name, field.dataType.simpleString())
    text = col(field.name)
    return when(~text.isin(*MISSING_MARKERS), text.try_cast(field.dataType))


def with_typed_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines that passed `is_csv_record` and add typed columns, applying `schema` by position.

    Values that are missing or cannot be cast to the column type become null. No rows are dropped.
    """
    return _with_text_fields(records, schema.names).withColumns(
        {field.name: _cast_field(field) for field in schema}
    )


def infer_field_types(records: DataFrame, n_fields: int) -> DataFrame:
    """Count missing, integer, decimal and text values for each `field_no` and infer its data type."""
    text = col("text")
    count_cols = ("n_missing", "n_integer", "n_decimal", "n_text")
    type_code = (
        when(text.isNull() | text.isin(*MISSING_MARKERS), count_cols.index("n_missing"))
        .when(parse_integer(text).isNotNull(), count_cols.index("n_integer"))
        .when(is_decimal(text), count_cols.index("n_decimal"))
        .otherwise(count_cols.index("n_text"))
    )
    names = [f"field{index}" for index in range(n_fields)]
    value_types = (
        _with_text_fields(records, names)
        .select(posexplode(array(*names)).alias("place", "text"))
        .select("place", type_code.alias("kind"))
    )
    all_fields = records.sparkSession.range(n_fields, numPartitions=1).toDF("place")
    inferred_type = (
        when(col("n_text") > 0, "string")
        .when(col("n_decimal") > 0, "double")
        .when(col("n_integer") > 0, "bigint")
        .otherwise("string")
    )
    return (
        value_types.unionByName(all_fields, allowMissingColumns=True)
        .groupBy((col("place") + 1).cast("int").alias("field_no"))
        .agg(
            *(
                count_if(col("kind") == code).alias(name)
                for code, name in enumerate(count_cols)
            )
        )
        .withColumn("inferred_type", inferred_type)
    )


def _matches_field_patterns(n_fields: int, patterns: Mapping[int, str]) -> Column:
    """Return a predicate for lines with at least `n_fields` fields that match `patterns`, ignoring surrounding whitespace."""
    field_patterns = (
        rf"\s*+{patterns[index]}\s*+" if index in patterns else "[^,]*+"
        for index in range(n_fields)
    )
    return col(LINE).rlike(rf"\A{','.join(field_patterns)}(?:,|\z)")


def parse_labelled_lines(
    lines: DataFrame, features: Mapping[str, int], label_index: int
) -> DataFrame:
    """Parse numeric features and an integer class label from unquoted lines, using zero-based field indices.

    Adds the feature columns, `label_class` and `verdict`, which is the first matching status of 'blank',
    'too_few_fields', 'bad_label', 'bad_feature' and 'valid'. Unselected fields are not validated. A valid line
    costs one regex match and one split; further checks run only on invalid lines.
    """
    n_fields = max(label_index, *features.values()) + 1
    well_formed = _matches_field_patterns(
        n_fields,
        dict.fromkeys(features.values(), DECIMAL_PATTERN)
        | {label_index: INTEGER_PATTERN},
    )
    tokenized = lines.withColumn(
        "_fields", when(well_formed, split(LINE, ",", n_fields + 1))
    )
    indices = {**features, "label_class": label_index}
    parsed = with_columns_no_pushdown(
        tokenized,
        {name: get("_fields", index).cast("double") for name, index in indices.items()},
    )
    validation_status = (
        when(all_of(map(is_finite, features)), VALID)
        .when(~col(LINE).rlike(r"\S"), "blank")
        .when(~_matches_field_patterns(n_fields, {}), "too_few_fields")
        .when(
            ~_matches_field_patterns(n_fields, {label_index: INTEGER_PATTERN}),
            "bad_label",
        )
        .otherwise("bad_feature")
    )
    return parsed.withColumn("verdict", validation_status).drop("_fields")
