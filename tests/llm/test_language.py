"""Tests for language identification using exhaustive search, synthetic languages and held-out accuracy."""

import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyframe.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    viterbi,
)
from tallyframe.llm.queries import document_languages
from tallyframe.llm.ragged import lengths_to_bounds
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import run_sql, run_sql_to_pandas, to_pandas

# Syllables for three synthetic languages, two of which share a script.
SYLLABLES = {
    "soft": "ba do fi gu ke lo ma ne pi ru sa te vo wi",
    "hard": "kry tz sch ach qx",
    "east": "ка ло ми ну ре",
}


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(spark, [])
    for n_docs, (lang, syllables) in zip((7, 6, 5), SYLLABLES.items()):
        docs_df = docs_df.union(
            make_documents_df(
                spark,
                [(i, generate_text(i, 200, syllables)) for i in range(n_docs)],
                lang,
            )
        )
    return fit_language_model(
        with_conflicting_columns(
            docs_df.union(make_documents_df(spark, [(0, "unlabelled"), (1, None)]))
        )
    )


def identify(spark, model, text):
    return identify_languages(make_documents_df(spark, [(0, text)]), model).first()


def test_viterbi_matches_exhaustive_search():
    bounds = lengths_to_bounds([4, 0, 1, 6, 6, 2])
    scores = np.random.default_rng(1).normal(size=(bounds[-1], 3)).astype(np.float32)
    actual = viterbi(scores, bounds, 0.8)
    for start, stop in zip(bounds, bounds[1:]):
        paths = np.array(list(product(range(3), repeat=stop - start)), int)
        path_scores = scores[np.arange(start, stop), paths].sum(
            axis=1
        ) - 0.8 * np.count_nonzero(np.diff(paths), axis=1)
        assert list(actual[start:stop]) == list(paths[path_scores.argmax()])


def test_splits_mixed_text_at_language_boundaries(spark, model):
    segments = [
        generate_text("a", 10, SYLLABLES["hard"]),
        generate_text("b", 40),
        "αβγ δεζ",
        generate_text("c", 5, SYLLABLES["east"]),
    ]
    row = identify(spark, model, "\n".join(segments))
    assert row.spans == [
        (0, 10, "hard"),
        (10, 50, "soft"),
        (50, 52, "und"),
        (52, 57, "east"),
    ]
    letter_counts = [len(segment.replace(" ", "")) for segment in segments]
    assert (row.lang_pred, row.score) == (
        "soft",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_single_foreign_word_does_not_trigger_language_switch(spark, model):
    assert identify(
        spark, model, f"{generate_text(1, 8)} kry 42 {generate_text(2, 8)}"
    ).spans == [(0, 18, "soft")]


def test_long_text_is_scored_without_truncation(spark, model):
    assert (
        identify(
            spark,
            model,
            f"{generate_text(1, 8_000)} {generate_text(2, 12_000, SYLLABLES['hard'])}",
        ).lang_pred
        == "hard"
    )


def test_unknown_script_falls_back_to_most_common_language_with_zero_score(
    spark, model
):
    assert identify(spark, model, "αβγ 漢字")[-3:-1] == ("soft", 0)


def test_sentence_without_spaces_uses_majority_script(spark, model):
    sentence = generate_text(1, 20, SYLLABLES["east"]).replace(" ", "")
    assert identify(spark, model, f"Bado{sentence}kelo").spans == [(0, 1, "east")]


def test_handles_edge_case_rows(spark, model):
    rows = identify_languages(make_edge_case_documents_df(spark), model).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) and all(
        0 <= row.score <= 1 and row.fields == "extra" for row in rows
    )
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (-3, 0),
        (0, 0),
        (1, 0),
        (3, 0),
    }
    filtered_df = filter_by_language_score(make_edge_case_documents_df(spark), model)
    assert filtered_df.columns == make_edge_case_documents_df(spark).columns
    assert [
        row.doc_id
        for row in filtered_df.where(
            "doc_id IN (-3, 0, 1, 3, 8) AND score = 'extra'"
        ).collect()
    ] == [8, 8]


def test_handles_invalid_utf8(spark, model):
    invalid_utf8_df = spark.sql("SELECT CAST(X'FF2062616B65' AS STRING) AS text")
    assert identify_languages(invalid_utf8_df, model).select("lang_pred").first() == (
        "soft",
    )


def test_empty_tables(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    assert identify(
        spark, fit_language_model(make_documents_df(spark, [])), "some words"
    )[-3:-1] == ("und", 0)


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    predictions = to_pandas(document_languages(spark, medium_dir), "doc_id")
    assert list(predictions.held_out) == [
        zlib.crc32(str(i).encode()) % 4 == 2 for i in predictions.doc_id
    ]
    is_correct = (
        predictions.lang_pred
        == run_sql_to_pandas(medium_dir, "FROM documents ORDER BY doc_id").lang
    )
    assert is_correct[predictions.held_out].mean() > 0.98

    is_held_out = f"doc_id IN {tuple(predictions.doc_id[predictions.held_out])}"
    relabelled = run_sql(
        medium_dir,
        f"SELECT * REPLACE (if({is_held_out}, 'xx', lang) AS lang) FROM documents",
    )
    pq.write_table(relabelled, tmp_path / "documents.parquet")
    assert to_pandas(document_languages(spark, str(tmp_path)), "doc_id").score.equals(
        predictions.score
    )
