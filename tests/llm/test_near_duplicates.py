"""Tests comparing near-duplicate groups and connected components with a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import near_duplicates
from tallyframe.llm.components import connected_components
from tallyframe.llm.minhash import MinHash, ShingleSets
from tallyframe.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    replace_words,
    make_documents_df,
    sorted_rows,
    make_edge_case_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_spark_df


def shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def expected_groups(rows):
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 100 * len(a & b) >= 75 * len(a | b)
    ]
    roots = find_component_roots(edges)
    return sorted_rows(
        (i, len(shingle_set), roots.get(i, i), roots.get(i, i) == i)
        for i, shingle_set in doc_shingles
    )


def make_duplicate_clusters():
    """Generate near-duplicates around the threshold, a transitive chain, exact duplicates and shared boilerplate."""
    texts = [replace_words(generate_text("base", 120), i, i % 5) for i in range(150)]
    texts += [
        f"{generate_text('boilerplate', 50)} {generate_text(i // 2, 12 + i % 2)}"
        for i in range(60)
    ]
    texts.append(generate_text("chain", 100))
    for step in range(25):
        texts.append(replace_words(texts[-1], f"step {step}", 2))
    return list(zip(random.Random(0).sample(range(1_000), len(texts)), texts))


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash(n_bands=500)
    texts = [generate_text(0, 300), replace_words(generate_text(0, 300), 1, 12)]
    signature_a, signature_b = minhash.signatures(ShingleSets.of(pa.array(texts), 5))
    a, b = map(shingles, texts)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        len(a & b) / len(a | b), abs=0.04
    )


def test_threshold_is_exact_and_short_texts_form_one_shingle(spark):
    texts = [
        "a b c d e f g",
        "A b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "x y",
        "X\ny",
        "É",
        "é",
    ]
    actual = near_duplicate_groups(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect()
    assert [row.component_id for row in sorted(actual)] == [0, 0, 2, 3, 4, 4, 6, 7]


@pytest.mark.parametrize(
    "block_documents",
    [10_000, 500, 8],
    ids=["small circles", "few outsiders", "many outsiders"],
)
def test_groups_match_all_pairs_reference(spark, monkeypatch, block_documents):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block_documents)
    assert sorted_rows(
        near_duplicate_groups(
            make_documents_df(spark, make_duplicate_clusters())
        ).collect()
    ) == expected_groups(make_duplicate_clusters())


def test_similarity_bound_prunes_documents_sharing_only_boilerplate(spark):
    rows = [
        (i, f"{generate_text('boilerplate', 50)} {generate_text(max(i, 1), 12)}")
        for i in range(30)
    ]
    candidates_df = spark.range(30).selectExpr("0 AS circle", "id AS doc_id")
    filtered_df = near_duplicates._filter_by_similarity_bound(
        make_documents_df(spark, rows), candidates_df, MinHash()
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows_without_broadcasting_full_lookup_tables(spark):
    assert sorted_rows(
        near_duplicate_groups(make_edge_case_documents_df(spark)).collect()
    ) == expected_groups(EDGE_CASE_DOCS)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    deduped_df = drop_near_duplicates(make_edge_case_documents_df(spark))
    assert deduped_df.columns == make_edge_case_documents_df(spark).columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        -3,
        *range(9),
        2**40,
    ]


def test_deduplicates_repeated_rows_before_sharding_and_preserves_edges(
    spark, monkeypatch
):
    text_a = generate_text("one", 100)
    text_b = generate_text("other", 100)
    rows = [
        *[(1, text_a)] * 400,
        (1, text_b),
        (2, replace_words(text_a, 0, 1)),
        (3, replace_words(text_b, 0, 1)),
        *[(None, text_a)] * 5,
    ]
    input_counts = []
    original_map_shards = near_duplicates.map_shards

    def map_shards_spy(df, *args):
        input_counts.append(df.count())
        return original_map_shards(df, *args)

    monkeypatch.setattr(near_duplicates, "map_shards", map_shards_spy)
    actual = (
        drop_near_duplicates(with_conflicting_columns(make_documents_df(spark, rows)))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        [(1, min(text_a, text_b)), *rows[-5:]]
    ) and input_counts == [4]


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_with_long_path_star_and_degenerate_edges(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (7_000, 7_000),
        (800, 900),
        (900, 800),
    ]
    components_df = connected_components(
        create_spark_df(
            spark, root=[a for a, _ in edges] + [5], b=[b for _, b in edges] + [None]
        )
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in find_component_roots(edges).items() if root < node
    }
