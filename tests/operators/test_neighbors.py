"""Tests for the k-nearest-neighbour join against a brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallyframe.operators import neighbors
from tallyframe.operators.space_tree import Cuts, SpaceTree, squared_distances
from tests.support import create_spark_df

RNG = np.random.default_rng(3)
GRID_POINTS = RNG.integers(0, 9, (3_000, 3)).astype(float)
GAUSSIAN_POINTS = RNG.normal(size=(3_000, 3))
CASES = {
    "ties on a grid": (GRID_POINTS[:1_000] + 0.5, GRID_POINTS, 5),
    "a third are one point": (
        GAUSSIAN_POINTS * (GRID_POINTS[:, :1] > 2),
        GAUSSIAN_POINTS[::-1] * (GRID_POINTS[:, :1] > 2),
        5,
    ),
    "queries crowd far from the candidates": (
        GAUSSIAN_POINTS / 10 + 8,
        GAUSSIAN_POINTS[:1_500],
        3,
    ),
    "more neighbours than a cell holds": (GAUSSIAN_POINTS[:40], GAUSSIAN_POINTS, 700),
    "fewer candidates than neighbours": (GAUSSIAN_POINTS, GAUSSIAN_POINTS[:2], 5),
}


def create_points_df(spark, points):
    return create_spark_df(
        spark,
        key=2**60 - np.arange(len(points)),
        a=points[:, 0],
        b=points[:, 1],
        c=points[:, 2],
    )


@pytest.mark.parametrize("case", CASES)
def test_knn_join_is_exact_and_breaks_ties_by_smallest_key(spark, case):
    assert_matches_brute_force(spark, *CASES[case])


def test_task_size_stays_bounded_when_cell_limit_is_reached(spark, monkeypatch):
    limits = {
        "MAX_CELLS": 4,
        "CELLS_PER_TASK": 2,
        "MAX_CELL_POINTS": 60,
        "MIN_CELL_POINTS": 60,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(neighbors, name, limit)
    original_search = neighbors._search

    def search_with_size_limit(queries, candidates, *args):
        if max(len(queries), len(candidates)) > 180:
            raise MemoryError
        return original_search(queries, candidates, *args)

    monkeypatch.setattr(neighbors, "_search", search_with_size_limit)
    assert_matches_brute_force(spark, GAUSSIAN_POINTS[:400] / 2, GAUSSIAN_POINTS, 5)


def assert_matches_brute_force(spark, queries, candidates, k):
    input_dfs = create_points_df(spark, queries), create_points_df(spark, candidates)
    actual = sorted(
        neighbors.knn_join(*input_dfs, list("abc"), k, key="key", target="b").collect(),
        reverse=True,
    )
    keys = 2**60 - np.arange(len(candidates))
    for query, row in zip(queries, actual, strict=True):
        distances = ((candidates - query) ** 2).sum(axis=1)
        nearest = np.lexsort((keys, distances))[:k]
        assert row.neighbors == list(
            zip(distances[nearest], keys[nearest], candidates[nearest, 1])
        )


@settings(deadline=None, database=None)
@given(
    arrays(
        float, st.tuples(st.integers(3, 40), st.just(2)), elements=st.floats(-1e6, 1e6)
    ),
    st.booleans(),
)
def test_radius_search_returns_every_leaf_containing_a_neighbor(points, shrink_bounds):
    tree = SpaceTree(points, leaf_size=2)
    queries = points[::-1] / 2
    if shrink_bounds:
        tree.shrink_to_points()
    squared_radii = tree.sure_reach(queries, 3, n_tried=4)
    distances = squared_distances(queries, points)
    query_idx, neighbor_idx = np.nonzero(distances <= squared_radii[:, None])
    assert (np.bincount(query_idx) >= 3).all()
    assert set(zip(query_idx, tree.home(points)[neighbor_idx])) <= set(
        zip(*tree.leaves_within(queries, squared_radii))
    )
    cuts = Cuts.none().refined({0: tree})
    assert set(zip(query_idx, cuts.home(points)[neighbor_idx])) <= set(
        zip(*cuts.leaves_within(queries, squared_radii))
    )
