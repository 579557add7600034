"""Tests for queries on small synthetic tables against hand-computed results."""

import math

import pytest

from tallyframe.plans import arthritis, endgame, nutrition, phones, stroke
from tallyframe.sources import tables
from tests.odd_rows import make_phone_line, make_survey_line
from tests.support import write_table


def build_rows(table, columns, *rows):
    return [
        {table.names[0]: row_id, **dict(zip(columns.split(), row))}
        for row_id, row in enumerate(rows, 1)
    ]


INPUT_ROWS = {
    tables.NUTRITION_SURVEYS: (
        "iso country ref_year income_class stunting wasting",
        ("XAA", "Norra", 2001, 0, 10.0, 1.0),
        ("XAA", "Norra", 2001, 0, 30.0, 3.0),
        ("XAA", "Norra", 2010, 0, 5.0, None),
        ("XAA", "Norra", 2010, 1, math.nan, None),
        ("", None, 2011, 9, 1.0, None),
    ),
    tables.SURVEY_CSV_LINES: (
        "file_name line_no raw_line",
        ("a", 1, make_survey_line(year="title")),
        ("a", 2, make_survey_line(stunting="25")),
        ("a", 3, make_survey_line(stunting="2.5", year="NA")),
        ("a", 4, "short,line"),
    ),
    tables.DISTRICT_RATES: (
        "income_class stunting wasting population",
        (0, 1.0, 0.5, 10.0),
        (0, 3.0, None, 20.0),
        (1, 1.4, 1.9, 30.0),
        (1, 2.6, 4.0, 40.0),
    ),
    tables.STROKE_RECORDS: (
        "bmi avg_glucose_level work_type residence_type stroke",
        ("20", 80.0, "children", "Urban", 0),
        ("30", 100.0, "Private", "Urban", 1),
        ("40", 120.0, "odd jobs", None, 0),
        ("N/A", 140.0, "Govt_job", "Rural", 1),
    ),
    tables.ENDGAME_POSITIONS: (
        "wking_file wking_rank wrook_file wrook_rank bking_file bking_rank outcome",
        ("a", 1, "d", 1, "a", 5, "two"),
        ("a", 1, "c", 1, "a", 5, "one"),
        ("a", 1, "e", 1, "a", 5, "one"),
        ("a", 1, "a", 2, "a", 3, "one"),
    ),
    tables.PHONE_TRAIN_LINES: (
        "raw_line",
        (make_phone_line(price_range="0"),),
        (make_phone_line(),),
        ("",),
        (make_phone_line("?"),),
    ),
    tables.PHONE_TEST_LINES: ("raw_line", (make_phone_line(),)),
    tables.HEALTH_INTERVIEWS: (
        "q_joint_pain q_sex arthritis",
        (1, 1, 1),
        (1, 2, 1),
        (2, 1, 0),
        (2, 2, 0),
        (1, 1, 77),
    ),
}

# Maps each query to (filter on its result, columns to compare, expected rows in sorted order).
EXPECTED_RESULTS = {
    nutrition.country_yearly_change: (
        "true",
        "measure ref_year n mean previous_year growth_factor",
        [
            ("stunting", 2001, 2, 20, None, None),
            ("stunting", 2010, 1, 5, 2001, 0.25),
            ("wasting", 2001, 2, 2, None, None),
        ],
    ),
    nutrition.country_lowest_stunting: (
        "true",
        "iso survey_id stunting",
        [("XAA", 3, 5)],
    ),
    nutrition.country_box_stats: (
        "measure = 'stunting'",
        "n q1 median q3 n_outliers",
        [(3, 6.25, 10, 25, 0)],
    ),
    nutrition.yearly_trends_strict: (
        "true",
        "ref_year mean_stunting in_report",
        [(2001, 20, False), (2011, 1, True)],
    ),
    nutrition.yearly_trends_available: (
        "ref_year = 2010",
        "n_surveys mean_stunting mean_wasting",
        [(2, 5, None)],
    ),
    nutrition.measure_correlation_matrix: (
        "n > 0",
        "measure_a measure_b n r",
        [("stunting", "wasting", 2, 1)],
    ),
    nutrition.survey_csv_type_inference: (
        "field_no IN (5, 10, 12, 14)",
        "field_no n_missing n_integer n_decimal n_text inferred_type",
        [
            (5, 1, 1, 0, 0, "bigint"),
            (10, 0, 0, 0, 2, "string"),
            (12, 2, 0, 0, 0, "string"),
            (14, 0, 1, 1, 0, "double"),
        ],
    ),
    nutrition.survey_csv_ingest: (
        "true",
        "line_id ref_year stunting",
        [(2, 2011, 25), (3, None, 2.5)],
    ),
    nutrition.measure_scatter_matrix: (
        "true",
        "measure_x measure_y x_low y_low n share",
        [
            ("stunting", "wasting", 0, 0, 2, 2 / 3),
            ("stunting", "wasting", 2, 4, 1, 1 / 3),
        ],
    ),
    nutrition.measure_histograms: (
        "measure = 'stunting'",
        "bin_center n density",
        [(1, 2, 0.5), (3, 2, 0.5)],
    ),
    nutrition.measure_mean_sd: (
        "n = 4",
        "mean sd legend",
        [(2, math.sqrt(2.72 / 3), "Mean = 2.00 SD = 0.95")],
    ),
    nutrition.income_box_stats: (
        "measure = 'stunting'",
        "income_class q1 median q3",
        [(0, 1, 2, 3), (1, 1.4, 2, 2.6)],
    ),
    stroke.stroke_frequency_tables: (
        "variable != 'work_group' OR n = 1",
        "variable category n share",
        [
            ("residence", "Urban", 2, 1),
            ("work_group", "Non-Private", 1, 1 / 3),
            ("work_label", "Children", 1, 1 / 3),
            ("work_label", "Private", 2, 2 / 3),
        ],
    ),
    stroke.stroke_clean_recode: (
        "record_id > 2",
        "bmi_value work_label is_urban",
        [(40, "Private", None)],
    ),
    stroke.stroke_five_number_summary: (
        "variable = 'bmi'",
        "min_value q1 median q3",
        [(20, 25, 30, 35)],
    ),
    stroke.bmi_glucose_correlation: ("true", "n r", [(3, 1)]),
    stroke.stroke_glucose_roc_curve: (
        "point_no > 1",
        "threshold tp fp",
        [(80, 2, 2), (100, 2, 1), (120, 1, 1)],
    ),
    stroke.stroke_marker_auc: (
        "true",
        "marker auc",
        [("age", None), ("bmi", 0.5), ("glucose", 0.75)],
    ),
    endgame.endgame_triangle_features: (
        "true",
        "row_index area dist_wrook_wking",
        [(0, 6, 3), (1, 4, 2), (2, 8, 4)],
    ),
    endgame.endgame_nearest_area_targets: (
        "target > 0",
        "position_id match_id target",
        [(1, 2, 4)],
    ),
    endgame.endgame_target_agreement: (
        "true",
        "outcome n rmse",
        [("all", 1, 2), ("two", 1, 2)],
    ),
    endgame.endgame_outcome_order: (
        "true",
        "outcome n previous_outcome",
        [("one", 3, "two"), ("two", 1, None)],
    ),
    phones.phone_batch_scoring: ("true", "label margin predicted", [(1, 0.415, 1)]),
    phones.phone_confusion_metrics: (
        "dataset = 'train'",
        "tp fp f1_score accuracy",
        [(1, 1, 2 / 3, 0.5)],
    ),
    phones.phone_line_audit: (
        "dataset = 'train'",
        "verdict n_lines",
        [("bad_feature", 1), ("blank", 1), ("valid", 2)],
    ),
    arthritis.arthritis_one_rule_ranking: (
        "rank_no < 3",
        "feature accuracy",
        [("m_age", 0.5), ("q_joint_pain", 1)],
    ),
    arthritis.arthritis_gain_ratio_ranking: (
        "split_entropy > 0",
        "feature gain_ratio",
        [("q_joint_pain", 1), ("q_sex", 0)],
    ),
    arthritis.arthritis_correlation_ranking: (
        "n > 0",
        "rank_no feature r",
        [(1, "q_joint_pain", -1), (2, "q_sex", 0)],
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("tiny"))
    for table, rows in INPUT_ROWS.items():
        write_table(table, build_rows(table, *rows), table.path(data_dir))
    return data_dir


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, tiny_dir, query):
    condition, columns, expected = EXPECTED_RESULTS[query]
    actual = sorted(
        query(spark, tiny_dir).filter(condition).select(columns.split()).collect()
    )
    assert list(map(tuple, actual)) == [pytest.approx(row) for row in expected]
