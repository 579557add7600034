"""Tests for CSV line validation against Python's CSV writer, using synthetic edge-case text."""

import csv
import io
import random

from pyspark.sql.types import StructType

from tallyframe.sources.lines import is_csv_record, with_typed_fields
from tests.support import create_spark_df

# Field values are built by concatenating these tokens; all of the text is synthetic.
FUZZ_TOKENS = [
    '"',
    '"',
    ",",
    " ",
    "\\",
    "\t",
    "\r",
    "#",
    "'",
    "a",
    "NA",
    "é",
    " ",
    "\U0001f600",
]


def test_csv_fields_round_trip(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices(FUZZ_TOKENS, k=rng.randrange(5))) for _ in "abc"]
        for _ in range(5_000)
    ]
    buffer = io.StringIO()
    for i, record in enumerate(records):
        csv.writer(
            buffer,
            lineterminator="\n",
            quoting=csv.QUOTE_ALL if i % 2 else csv.QUOTE_MINIMAL,
        ).writerow(record)
    df = create_spark_df(spark, raw_line=buffer.getvalue().split("\n")[:-1]).filter(
        is_csv_record(3)
    )
    actual = (
        with_typed_fields(df, StructType.fromDDL("a string, b string, c string"))
        .drop("raw_line")
        .collect()
    )
    for row, record in zip(actual, records, strict=True):
        assert list(row) == [
            None if field.strip(" ") in ("", "NA") else field.strip(" ")
            for field in record
        ]


def test_very_long_lines_are_fully_validated(spark):
    unclosed_field = '"' + 'x""' * 100_000
    df = create_spark_df(
        spark, raw_line=[f'a,{unclosed_field}"', f"a,{unclosed_field}", "," * 300_000]
    )
    assert [row[0] for row in df.select(is_csv_record(2)).collect()] == [
        True,
        False,
        False,
    ]
