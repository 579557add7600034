"""Tests for importing raw files into tables with declared schemas."""

import pytest

from tallyframe.cli import main
from tallyframe.sources.importing import import_table
from tallyframe.sources.tables import (
    ENDGAME_POSITIONS,
    HOUSES,
    STROKE_RECORDS,
    SURVEY_CSV_LINES,
    SchemaMismatchError,
)
from tests.support import to_pandas


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("small_splits")
def test_rows_are_numbered_in_file_order_across_files_and_splits(spark, tmp_path):
    for name, areas in {"a.csv": range(500), "b.csv": range(500, 4_000)}.items():
        rows = [
            ",".join("ABCDEFGHIJK"),
            *(f"{area},7,5,NA,2,1,3,8,0,548,1" for area in areas),
        ]
        (tmp_path / name).write_text("\n".join(rows))
    import_table(spark, HOUSES, f"{tmp_path}/*.csv", str(tmp_path))
    houses_pdf = to_pandas(HOUSES.read_checked(spark, str(tmp_path)), "house_id")
    assert list(houses_pdf.house_id - 1) == list(houses_pdf.f0) == list(range(4_000))
    assert houses_pdf.f3.isna().all() and (houses_pdf.f9 == 548).all()


def test_import_preserves_source_ids_and_rejects_wrong_column_count(spark, tmp_path):
    # This patient record is synthetic test data.
    source = tmp_path / "records.csv"
    source.write_text(
        ",".join("ABCDEFGHIJKL")
        + "\n77,Male,52,0,1,Yes,Private,Urban,101.5,N/A,never,1\n"
    )
    assert import_table(
        spark, STROKE_RECORDS, str(source), str(tmp_path)
    ).collect() == [
        (77, "Male", 52, 0, 1, "Yes", "Private", "Urban", 101.5, "N/A", "never", 1)
    ]
    with pytest.raises(SchemaMismatchError, match="has 12 columns"):
        import_table(spark, ENDGAME_POSITIONS, str(source), str(tmp_path))


def test_line_import_records_file_name_and_line_number(spark, tmp_path):
    (tmp_path / "a.csv").write_text('title\n\n"open\n')
    (tmp_path / "b.csv").write_text("title\nlast")
    assert sorted(
        import_table(
            spark, SURVEY_CSV_LINES, f"{tmp_path}/*.csv", str(tmp_path)
        ).collect()
    ) == [
        (1, "a.csv", 1, "title"),
        (2, "a.csv", 2, ""),
        (3, "a.csv", 3, '"open'),
        (4, "b.csv", 1, "title"),
        (5, "b.csv", 2, "last"),
    ]


def test_cli_imports_headerless_file(spark, tmp_path):
    (tmp_path / "positions.txt").write_text("a,1,b,3,c,2,draw\nd,3,h,1,d,1,zero\n")
    main(
        [
            "import",
            "endgame_positions",
            f"{tmp_path}/positions.txt",
            str(tmp_path),
            "--no-header",
        ]
    )
    assert sorted(ENDGAME_POSITIONS.read_checked(spark, str(tmp_path)).collect()) == [
        (1, "a", 1, "b", 3, "c", 2, "draw"),
        (2, "d", 3, "h", 1, "d", 1, "zero"),
    ]
