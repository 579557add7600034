"""Tests for order-dependent operators on skewed tables (a third of rows share a value) large enough to range-partition."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, get, lit, nullif

from tallyframe.operators import joins, nearest
from tallyframe.operators.ordering import (
    RowIndex,
    top_n_per_group,
    levels_by_first_appearance,
    with_row_numbers,
    with_running_totals,
)
from tallyframe.operators.slicing import SLICE, with_search_position, with_slices
from tests.support import assert_same_rows, physical_plan, to_pandas, create_spark_df

N_ROWS = 30_000


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(1)
    values = np.where(
        rng.random(N_ROWS) < 1 / 3, 5.0, rng.normal(5, 3, N_ROWS).round(3)
    )
    columns = {
        "key": rng.permutation(N_ROWS) * 2**33,
        "group": rng.integers(0, 3, N_ROWS),
        "value": values,
    }
    return pd.DataFrame(columns)


@pytest.fixture(scope="module")
def table(spark, frame, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ordering") / "rows")
    frame.to_parquet(path)
    return spark.read.parquet(path)


def test_search_position_across_array_lengths(spark):
    for length in range(6):
        boundaries = lit([2 * i for i in range(length)]).cast("array<bigint>")
        actual = with_search_position(
            spark.range(-1, 11), "place", boundaries, length, col("id")
        ).collect()
        assert all(
            position == sum(2 * i <= value for i in range(length))
            for value, position in actual
        )


def test_skewed_value_is_spread_across_slices(table):
    sizes = to_pandas(
        with_slices(table, ["value", "key"], N_ROWS).groupBy(SLICE).count()
    )["count"]
    assert sizes.sum() == N_ROWS and sizes.max() < N_ROWS / 5


def test_running_totals_match_global_sort(table, frame):
    totals_df = with_running_totals(
        table.repartition(5), ["value", "key"], {"row_no": lit(1), "total": "group"}
    )
    actual = to_pandas(totals_df, "row_no")
    expected = frame.sort_values(["value", "key"])
    assert list(actual.row_no) == list(range(1, N_ROWS + 1))
    assert list(actual.key) == list(expected.key) and list(actual.total) == list(
        expected.group.cumsum()
    )
    assert "SinglePartition" not in physical_plan(totals_df)


def test_sort_keys_support_nulls_nan_and_strings(spark):
    words = get(lit(["b", "", "ä", 'q"uote']), col("id") % 5)
    numbers = get(lit([float("nan"), float("-inf"), 0.5]), col("id") % 4)
    df = spark.range(6_000).select("id", words.alias("word"), numbers.alias("number"))
    numbered = to_pandas(
        with_row_numbers(df, ["word", "number", "id"], first=0), "row_no"
    )
    assert list(numbered.id) == list(to_pandas(df.orderBy("word", "number", "id")).id)
    assert list(numbered.row_no) == list(range(6_000))


def test_rows_at_keeps_duplicates_and_skips_out_of_range_positions(spark, table):
    positions = [1, 1, 17_000, N_ROWS, N_ROWS + 1]
    actual_df = RowIndex(table, "key").rows_at(
        create_spark_df(spark, row_no=positions), len(positions)
    )
    assert sorted(row.key // 2**33 + 1 for row in actual_df.collect()) == positions[:-1]


def test_top_n_per_group_applies_limit_before_shuffle(table, frame):
    top_df = top_n_per_group(table, ["value"], ["key"], 2)
    assert sorted(to_pandas(top_df).key) == sorted(
        frame.sort_values("key").groupby("value").head(2).key
    )
    assert "2, Partial" in physical_plan(top_df)


def test_levels_by_first_appearance_handles_high_cardinality(table, frame):
    actual = to_pandas(levels_by_first_appearance(table, "value", "key"), "level_no")
    expected = frame.sort_values("key").value.unique()
    assert list(actual.level) == list(expected) and list(
        actual.previous_level[1:]
    ) == list(expected[:-1])


def test_join_lookup_returns_same_rows_above_broadcast_limit(table):
    df = table.withColumn("value", nullif("value", lit(5.001)))
    lookup_df = df.groupBy("value").count()
    joined_df = joins.join_lookup(
        df, lookup_df, ["value"], joins.MAX_BROADCAST_ROWS + 1
    )
    assert "SortMergeJoin" in physical_plan(joined_df) and joined_df.count() == N_ROWS
    assert_same_rows(joined_df, joins.join_lookup(df, lookup_df, ["value"], N_ROWS))


@pytest.fixture(params=[0, nearest.MAX_INLINE_CANDIDATES], ids=["merged", "searched"])
def either_strategy(request, monkeypatch):
    monkeypatch.setattr(nearest, "MAX_INLINE_CANDIDATES", request.param)


@pytest.mark.usefixtures("either_strategy")
def test_nearest_value_join_handles_ties_and_missing_values(spark):
    candidates_df = create_spark_df(
        spark,
        key=[1, 2, 3, 4, 5, 6],
        group=["a", "a", "a", "c", None, "b"],
        value=[6.0, 4.0, 6.0, 0.0, 5.0, np.nan],
    )
    expected = {
        ("a", 5.0): (1, 6),
        ("a", 4.9): (2, 4),
        ("a", 6.0): (1, 6),
        ("a", -1e9): (2, 4),
        ("c", -0.0): (4, 0),
        **dict.fromkeys(
            [("b", 5.0), (None, 5.0), ("a", None), ("a", np.inf)], (None, None)
        ),
    }
    left_df = create_spark_df(
        spark,
        group=[group for group, _ in expected],
        value=[value for _, value in expected],
    )
    matched_df = nearest.nearest_value_join(
        left_df, candidates_df, "value", "key", by=["group"]
    )
    assert {row[:2]: row[2:] for row in matched_df.collect()} == expected


@pytest.mark.usefixtures("either_strategy")
@pytest.mark.parametrize("n_candidates", [12, 900])
def test_nearest_value_join_matches_brute_force(table, frame, n_candidates):
    candidate_filter = f"key < {n_candidates * 2**33}"
    actual = to_pandas(
        nearest.nearest_value_join(
            table, table.where(candidate_filter), "value", "key", by=["group"]
        )
    )
    assert sorted(actual.key) == sorted(frame.key)
    for group, rows in actual.groupby("group"):
        candidates = frame.query(
            f"{candidate_filter} and group == {group}"
        ).sort_values("key")
        nearest_idx = np.abs(
            np.subtract.outer(rows.value.to_numpy(), candidates.value.to_numpy())
        ).argmin(axis=1)
        assert list(rows.match_key) == list(candidates.key.iloc[nearest_idx])
