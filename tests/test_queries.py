"""Tests common to all queries: SQL parity, empty input handling and physical plan checks."""

import pytest

from tallyframe.catalog import QUERIES
from tallyframe.equivalent_sql import get_equivalent_sql
from tallyframe.sources.tables import DISTRICT_RATES, STROKE_RECORDS
from tallyframe.storage import resolve_hadoop_path, get_shared_dir
from tests.support import assert_same_rows, physical_plan, run_sql

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]
EMPTY_INPUT_ROW_COUNTS = {
    "house_table_profile": 11,
    "phone_penalty_sweep": 4,
    "phone_price_logistic": 1,
    "phone_price_svm": 1,
    "stroke_model_roc_curve": 1,
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize(
    "data_dir", ["medium_dir", "gappy_dir", "odd_dir", "empty_dir"], indirect=True
)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in physical_plan(result)
    ]
    assert_same_rows(result, run_sql(data_dir, get_equivalent_sql(QUERIES[name])))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "country_box_stats",
        "income_outlier_districts",
        "stroke_five_number_summary",
        "stroke_marker_auc",
        "endgame_nearest_area_targets",
        "arthritis_naive_bayes",
    ],
)
def test_large_table_code_paths_match_equivalent_sql(spark, medium_dir, name):
    assert_same_rows(
        QUERIES[name](spark, medium_dir),
        run_sql(medium_dir, get_equivalent_sql(QUERIES[name])),
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_handles_nulls_and_duplicates(spark, gappy_dir, name):
    assert QUERIES[name](spark, gappy_dir).toArrow().num_rows


@pytest.mark.parametrize(
    ("name", "table", "most"),
    [("nutrition_report", DISTRICT_RATES, 6), ("stroke_risk_study", STROKE_RECORDS, 2)],
)
def test_reports_reuse_scans_and_clean_up_intermediates(
    spark, small_dir, count_scans, name, table, most
):
    def count_intermediates():
        fs, pattern = resolve_hadoop_path(
            spark, f"{get_shared_dir(spark)}/intermediate-*"
        )
        return len(fs.globStatus(pattern))

    scan_counter = count_scans(table)
    intermediates_before = count_intermediates()
    assert QUERIES[name](spark, small_dir).collect()
    assert (
        0 < scan_counter.value <= most and count_intermediates() == intermediates_before
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = physical_plan(QUERIES["country_lowest_stunting"](spark, small_dir))
    assert (
        "ReadSchema: struct<survey_id:bigint,iso:string,ref_year:int,stunting:double>"
        in plan
    )
    assert "GreaterThanOrEqual(stunting" in plan.partition("PushedFilters")[2]
