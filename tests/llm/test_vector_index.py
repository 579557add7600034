"""Test dimension scan pruning, and check the vector index against brute-force nearest neighbor search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import vector_index
from tallyframe.llm.dimension_scan import (
    Rotation,
    scan_candidates,
    distance_ratio_threshold,
    normalize_vectors,
)
from tallyframe.llm.queries import embedding_neighbors
from tallyframe.llm.vector_index import build_index
from tests.llm.corpora import with_conflicting_columns
from tests.support import run_sql_to_pandas, to_pandas, create_spark_df


def make_vectors_df(spark, ids, vectors):
    return create_spark_df(
        spark,
        vec_id=pa.array(ids, pa.int64()),
        embedding=pa.array(list(vectors), pa.list_(pa.float64())),
    )


def recall(neighbors, vectors, k):
    """Validate neighbor scores and ranks, then return recall@k. IDs are row indices into `vectors`."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_hits = 0
    for query_id, rows in neighbors.groupby("query_id"):
        cosines = np.where(
            np.arange(len(unit_vectors)) == query_id,
            -9,
            unit_vectors @ unit_vectors[query_id],
        )
        assert list(
            rows.sort_values(["score", "vec_id"], ascending=[False, True])["rank"]
        ) == list(range(1, k + 1))
        np.testing.assert_allclose(rows.score, cosines[rows.vec_id], atol=1e-14)
        n_hits += len(
            set(rows.vec_id) & set(np.argsort(-cosines.round(12), kind="stable")[:k])
        )
    return n_hits / len(neighbors)


def test_false_rejection_rate_matches_significance_level():
    ratios = (
        normalize_vectors(np.random.default_rng(0).normal(size=(100_000, 40)))[:, :16]
        ** 2
    ).sum(axis=1)
    assert np.mean(ratios > distance_ratio_threshold(16, 40, 0.01)) == pytest.approx(
        0.01, abs=0.002
    )


@pytest.mark.parametrize(("significance", "least_share"), [(0, 1), (1e-3, 0.98)])
def test_scan_retains_nearest_neighbors_with_few_false_positives(
    significance, least_share
):
    rng = np.random.default_rng(1)
    queries, candidates = (
        normalize_vectors(rng.normal(size=(n, 50))) for n in (100, 500)
    )
    rotation = Rotation.random(50, rng)
    blocks = map(rotation.column_blocks, (queries, candidates))
    actual = set(
        zip(
            *scan_candidates(
                *blocks, np.full(100, np.inf), 5, rotation.share_limits(significance)
            )
        )
    )
    expected = {
        (row, column)
        for row, cosines in enumerate(queries @ candidates.T)
        for column in cosines.argsort()[-5:]
    }
    assert len(actual & expected) >= least_share * 500 and len(actual) < 520


def test_clustered_data_needs_few_probes_and_oversized_list_is_split(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_index, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20, 24)).repeat(60, axis=0) + 0.2 * rng.normal(
        size=(1_200, 24)
    )
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, range(1_200), vectors)
    index = build_index(vectors_df)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    result = to_pandas(index.search(queries_df, 5), "query_id", "rank")
    assert (
        index.n_probes < len(index.list_sizes) / 3
        and max(len(row.ids) for row in index.blocks.collect()) < 100
    )
    assert result.query_id.nunique() == 120 and list(
        result.vec_id[result.query_id == 0]
    ) == [3, 6, 9, 12, 15]
    assert (
        index.recall(queries_df, 5) == pytest.approx(recall(result, vectors, 5))
        and recall(result, vectors, 5) >= 0.95
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1e200, 0]), (2, [0, 1e-200]), (2, [0, 1e-200]), (3, [-3, 0])]
    invalid_rows = [
        (None, [1, 1]),
        *enumerate(
            [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1], [1, 2, 3]], 4
        ),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, *zip(*valid_rows, *invalid_rows))
    )
    assert sorted(build_index(vectors_df).search(vectors_df, 5).collect()) == [
        *[(1, 1, 2, 0), (1, 2, 3, -1)],
        *[(2, 1, 1, 0), (2, 2, 3, 0)],
        *[(3, 1, 2, 0), (3, 2, 1, -1)],
    ]


@pytest.mark.parametrize("n_rows", [0, 1])
def test_search_without_candidates_returns_no_rows(spark, n_rows):
    vectors_df = make_vectors_df(spark, [0] * n_rows, [[1.0]] * n_rows)
    assert build_index(vectors_df).search(vectors_df, 5).collect() == []


def test_embedding_neighbors_recall(spark, medium_dir):
    vectors = np.stack(
        run_sql_to_pandas(medium_dir, "FROM embeddings ORDER BY vec_id").embedding
    ).astype(float)
    result = to_pandas(embedding_neighbors(spark, medium_dir))
    assert (
        set(result.query_id) == set(range(0, len(vectors), 50))
        and recall(result, vectors, 5) >= 0.9
    )
