"""Tests for the subword toxicity classifier: synthetic insults, misspellings, and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyframe.llm import toxicity
from tallyframe.llm.queries import document_toxicity
from tallyframe.llm.subword_classifier import HASH_BITS, Bags
from tallyframe.llm.subwords import Spellings
from tallyframe.llm.toxicity import fit_toxicity, score_toxicity
from tests.brute_force import pairwise_auc
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import run_sql, run_sql_to_pandas, to_pandas, create_spark_df

# These insults are made up for the tests.
INSULTS = ("snorthwack", "grumblechox")
ROWS = [
    (i, generate_text(i, 40) + f" {INSULTS[i % 2]}" * (i % 5 == 0)) for i in range(300)
]


@pytest.fixture(scope="module")
def labels(spark):
    return create_spark_df(
        spark,
        doc_id=[*range(300), 0, 1, 2, None],
        toxic=[*[1, 0, 0, 0, 0] * 60, 0, None, 9, 1],
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_toxicity(
        with_conflicting_columns(make_documents_df(spark, [*ROWS, ROWS[0], (3, None)])),
        labels,
    )


def test_ngrams_stop_at_punctuation_and_ignore_case():
    buckets, bounds = Spellings.of(pa.array(["ab", "AB!", "ab-ab", "--"]), "L").ngrams(
        (2, 3, 4), 30
    )
    lowercase, uppercase, hyphenated, dashes = map(
        sorted, np.split(buckets, bounds[1:-1])
    )
    assert (
        len(set(lowercase)) == 6
        and uppercase == lowercase
        and hyphenated == sorted(2 * lowercase)
        and dashes == []
    )


def test_bags_spread_is_transpose_of_mean_pooling():
    bags = Bags.of(pa.array(["some words, some more", "", "other words"]))
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(1 << HASH_BITS, 2))
    gradients = rng.normal(size=(3, 2))
    forward = bags.means(embeddings) * gradients
    backward = bags.spread(gradients, len(embeddings)) * embeddings
    assert forward.sum() == pytest.approx(backward.sum())


def test_detects_unseen_misspellings(spark, model):
    suffixes = [
        "",
        "harmless",
        "snorthwack",
        "SNORTHWACKS!",
        "snorthwakk",
        "grumbl3chox",
    ]
    texts = [
        *(f"{generate_text('new', 15)} {suffix}" for suffix in suffixes),
        LONG_TEXT + " snorthwack" * 2_000,
    ]
    scored = sorted(
        score_toxicity(
            make_documents_df(spark, list(enumerate(texts))), model
        ).collect()
    )
    assert [row.predicted for row in scored] == [0, 0, 1, 1, 1, 1, 1]


def test_handles_edge_case_rows(spark, model):
    rows = score_toxicity(make_edge_case_documents_df(spark), model).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) and all(
        0 <= row.score < 0.5 and row.predicted == 0 for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (-3, 0, 1)}) == 1


def test_handles_empty_input(spark, model, labels):
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    untrained_model = fit_toxicity(make_documents_df(spark, []), labels)
    assert (
        score_toxicity(make_documents_df(spark, ROWS[:1]), untrained_model)
        .first()
        .score
        == 0.5
    )


@pytest.mark.parametrize("bound", [{"docs_per_class": 7}, {"bytes_per_class": 1_800}])
def test_training_sample_respects_per_class_limit(spark, labels, monkeypatch, bound):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, classes, *_: np.bincount(classes)
    )
    assert all(
        5 <= n <= 8
        for n in fit_toxicity(make_documents_df(spark, ROWS), labels, **bound)
    )


def test_held_out_scores_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scored = to_pandas(document_toxicity(spark, medium_dir), "doc_id")
    assert list(scored.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(
        run_sql_to_pandas(medium_dir, "FROM labels")
    )
    assert pairwise_auc(held_out.score.to_numpy(), held_out.toxic.to_numpy()) > 0.95
    assert (held_out.predicted == held_out.toxic).mean() > 0.93

    pq.write_table(
        run_sql(medium_dir, "FROM documents"), tmp_path / "documents.parquet"
    )
    train_labels = run_sql(
        medium_dir, f"FROM labels WHERE doc_id NOT IN {tuple(held_out.doc_id)}"
    )
    pq.write_table(train_labels, tmp_path / "labels.parquet")
    np.testing.assert_allclose(
        to_pandas(document_toxicity(spark, str(tmp_path)), "doc_id").score, scored.score
    )
