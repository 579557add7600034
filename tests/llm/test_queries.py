"""Tests for corpus queries: SQL equivalence, physical plans, and recovery from executor loss."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyframe.equivalent_sql import get_equivalent_sql
from tallyframe.llm import queries
from tallyframe.llm.__main__ import main
from tests.support import assert_same_rows, physical_plan, run_sql
from tests.test_recovery import simulate_executor_loss


def patch_pre_write_hook(monkeypatch, hook):
    original_write = DataFrame.write.fget

    def write_with_hook(df):
        hook(df)
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(write_with_hook))


@pytest.mark.parametrize(
    "query", [queries.document_duplicate_groups, queries.document_repeated_passages]
)
def test_query_matches_equivalent_sql_after_executor_loss(
    spark, gappy_dir, monkeypatch, query
):
    patch_pre_write_hook(monkeypatch, lambda _: simulate_executor_loss(spark))
    result_df = query(spark, gappy_dir)
    result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, run_sql(gappy_dir, get_equivalent_sql(query)))


@pytest.mark.parametrize(
    "query",
    [queries.document_pseudonyms, queries.document_quality, queries.page_verdicts],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, small_dir, monkeypatch, query):
    plans = []
    patch_pre_write_hook(monkeypatch, lambda df: plans.append(physical_plan(df)))
    plans.append(physical_plan(query(spark, small_dir)))
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in "".join(plans)
    ]


def test_cli_writes_full_result(spark, small_dir, tmp_path):
    main(["page_verdicts", small_dir, f"{tmp_path}/verdicts"])
    assert (
        spark.read.parquet(f"{tmp_path}/verdicts").count()
        == run_sql(small_dir, "FROM pages").num_rows
    )
