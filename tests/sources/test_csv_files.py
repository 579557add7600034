"""Tests for CSV ingestion with LF and CRLF line endings. All input files are handwritten synthetic data."""

import pytest

from tallyframe.plans.endgame.positions import count_quick_wins, read_position_files
from tallyframe.plans.nutrition.deliveries import (
    district_sheet_ingest,
    read_district_sheets,
)
from tallyframe.sources.csv_files import read_csv_inferred
from tallyframe.sources.importing import import_table
from tallyframe.sources.tables import HOUSES, SchemaMismatchError


@pytest.fixture(params=["\n", "\r\n"], ids=["LF", "CRLF"])
def deliver(request, tmp_path):
    def write_records(*records):
        (tmp_path / "file.csv").write_bytes(
            "".join(record + request.param for record in records).encode()
        )
        return str(tmp_path / "file.csv")

    return write_records


@pytest.mark.parametrize("line_breaks", [False, True])
def test_counts_quick_wins(spark, deliver, line_breaks):
    path = deliver(
        "a,1,b,3,c,2,two",
        'a,1,b,3,c,2,"two"',
        "d,3,h,1,d,1,draw",
        "d,3,h,1,d,1,",
        "d,x,h,1,d,1,zero",
    )
    wins_df = count_quick_wins(
        read_position_files(spark, path, line_breaks=line_breaks)
    )
    assert sorted(wins_df.collect()) == [
        ("a", 1, "b", 3, "c", 2, "two", 2),
        ("d", None, "h", 1, "d", 1, "zero", 1),
    ]


def test_import_preserves_last_column(spark, deliver, tmp_path):
    path = deliver(
        '"Lot\narea",' + ",".join("BCDEFGHIJK"),
        "1,2,3,4,5,6,7,8,9,10,1",
        "2,2,3,4,5,6,7,8,9,10,0",
    )
    houses_df = import_table(spark, HOUSES, path, str(tmp_path), line_breaks=True)
    assert sorted(houses_df.select("house_id", "f0", "above_median").collect()) == [
        (1, 1, 1),
        (2, 2, 0),
    ]


def test_sheet_reader_generates_missing_ids_and_supports_multiline_fields(
    spark, deliver
):
    path = deliver(
        '"Land\nname",b,c,d,e,f,g,h',
        '"Two\nlines",2.0,NA,3,4.5,,6,70',
        '"a\r\nb",1,1,2,3,,5,NA',
    )
    assert sorted(read_district_sheets(spark, path, line_breaks=True).collect()) == [
        (1, "Two\nlines", 2, None, 3, 4.5, None, 6, 70),
        (2, "a\r\nb", 1, 1, 2, 3, None, 5, None),
    ]


def test_sheet_reader_keeps_country_codes_as_strings_and_rejects_wrong_column_count(
    spark, deliver
):
    path = deliver("a,b,c,d,e,f,g,h", "004,1,1,2,3,4,5,6", "008,1,1,2,3,4,5,6")
    assert sorted(
        row.country for row in read_district_sheets(spark, path).collect()
    ) == ["004", "008"]
    with pytest.raises(SchemaMismatchError, match="has 3 columns"):
        read_district_sheets(spark, deliver("a,b,c", "1,2,3"))


def test_schema_is_inferred_from_all_rows(spark, deliver):
    path = deliver("code,No.,rate,note", "004,1,2,7", "008,NA,2.5,x")
    df = read_csv_inferred(spark, path, keep_as_text=["code"], line_breaks=True)
    assert df.dtypes == [
        ("code", "string"),
        ("No.", "bigint"),
        ("rate", "double"),
        ("note", "string"),
    ]
    assert df.collect() == [("004", 1, 2.0, "7"), ("008", None, 2.5, "x")]


def test_sheet_ingest_splits_typed_and_rejected_records(spark, odd_dir, tmp_path):
    assert sorted(district_sheet_ingest(spark, odd_dir, str(tmp_path)).collect()) == [
        (0, 1, "004", 2, 1, None, None, 4.5, None, 1200),
        (0, 3, 'Two\r\n"lines"', None, 1, 2, 3, 4, 5, 6),
        (1, 3, "Norra", 3, 1, 2, 3, 4, 5, 6),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_records").select(
        "sheet_id", "record_no", "verdict"
    )
    assert sorted(rejected_df.collect()) == [
        (0, 2, "wrong_field_count"),
        (1, 1, "bad_quoting"),
        (1, 2, "wrong_field_count"),
        (1, 4, "bad_quoting"),
    ]
