"""Tests for table schemas, report output, the shared directory and versioned tables."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, raise_error

from tallyframe.session import run_concurrently
from tallyframe.sources.csv_files import read_csv, write_csv
from tallyframe.sources.reports import Report
from tallyframe.sources.tables import PHONE_TEST_LINES, SchemaMismatchError
from tallyframe.sources.versions import VersionedTables
from tallyframe.storage import (
    keeps_only_result,
    materialize,
    scratch_space,
    get_shared_dir,
)
from tests.support import create_spark_df


def test_read_checked_reports_all_schema_mismatches(spark, tmp_path):
    create_spark_df(spark, line_id=["1"]).write.parquet(
        PHONE_TEST_LINES.path(str(tmp_path))
    )
    with pytest.raises(
        SchemaMismatchError,
        match="line_id is string, expected bigint; raw_line is missing",
    ):
        PHONE_TEST_LINES.read_checked(spark, str(tmp_path))


def test_headerless_csv_preserves_first_row_and_whitespace(spark, tmp_path):
    df = create_spark_df(
        spark, text=["text", " d", "", None, 'a "b", c\\'], number=[1, None, 3, 4, 5]
    )
    write_csv(df, f"{tmp_path}/csv", header=False)
    actual_df = read_csv(spark, f"{tmp_path}/csv", df.schema, header=False)
    assert set(actual_df.collect()) == {
        ("text", 1),
        (" d", None),
        (None, 3),
        (None, 4),
        ('a "b", c\\', 5),
    }


def test_csv_supports_multiline_fields(spark, tmp_path):
    df = create_spark_df(
        spark, text=["\r", "two\r\nlines", "last\n"], number=[1, 2, 3]
    ).coalesce(1)
    write_csv(df, f"{tmp_path}/csv", header=False)
    assert (
        read_csv(
            spark, f"{tmp_path}/csv", df.schema, header=False, line_breaks=True
        ).collect()
        == df.collect()
    )


def test_report_does_not_overwrite_existing_section(spark, tmp_path):
    original_df = Report(spark, "test", str(tmp_path)).write("numbers", spark.range(3))
    with pytest.raises(AnalysisException, match="already exists"):
        Report(spark, "test", str(tmp_path)).write("numbers", spark.range(5))
    assert original_df.count() == 3


def session_without_checkpoints(master, settings):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    assert (
        get_shared_dir(
            session_without_checkpoints(master, {"spark.checkpoint.dir": "hdfs:/work"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_checkpoints(master, {}))


def test_multi_table_commit_is_atomic(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    assert (tables.next_version, tables.current("state"), tables.note) == (
        0,
        None,
        None,
    )
    tables.commit({"state": spark.range(1), "log": spark.range(1)}, note={"step": 1})
    failing_df = spark.range(1).select(
        raise_error(lit("disk full")).cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        tables.commit({"state": failing_df, "log": spark.range(50)}, note={"step": 2})
    assert len(os.listdir(tmp_path / "log")) == 2

    tables = VersionedTables(spark, str(tmp_path))
    assert (tables.next_version, tables.appended("log").count(), tables.note) == (
        1,
        1,
        {"step": 1},
    )
    tables.commit({"state": spark.range(7), "log": spark.range(2)}, version=10)
    assert (tables.current("state").count(), tables.appended("log").count()) == (7, 3)
    with pytest.raises(ValueError, match="already past"):
        tables.commit({}, version=10)


def test_compaction_preserves_rows_and_reduces_part_count(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    for version in range(4):
        tables.commit({"log": spark.range(version, version + 1)})
        tables.compact("log", max_parts=2)
    log_df = VersionedTables(spark, str(tmp_path)).appended("log")
    assert sorted(row.id for row in log_df.collect()) == [0, 1, 2, 3]
    assert len(set(map(os.path.dirname, log_df.inputFiles()))) == 2


def is_stored(df):
    return all(os.path.exists(path.removeprefix("file://")) for path in df.inputFiles())


def test_job_cleans_up_intermediate_data_and_keeps_result(spark):
    input_df = materialize(spark.range(2))
    step_dfs = {}

    @keeps_only_result
    def run_job(df):
        step_dfs.update(
            run_concurrently(spark, {"in a thread": lambda: materialize(df)}),
            directly=materialize(df),
        )
        return step_dfs["in a thread"].union(step_dfs["directly"])

    with pytest.raises(InterruptedError), scratch_space(spark):
        result_df = run_job(input_df)
        assert result_df.count() == 4 and not any(map(is_stored, step_dfs.values()))
        raise InterruptedError
    assert is_stored(input_df) and not is_stored(result_df)
