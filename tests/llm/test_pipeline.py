"""Tests for the corpus pipeline, using a corpus with one injected test case per stage."""

import pytest

import corpus_pipeline
from tallyframe.llm.tables import DOCUMENTS
from tallyframe.sources.versions import VersionedTables
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    replace_words,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_tokens

PASSAGE = generate_text("passage", 60)
# Fake card number for testing.
CARD = "4111111111111111"
INJECTED_DOCS = [
    (100, f"{generate_text(100, 200)} {PASSAGE}"),
    (101, f"{generate_text(100, 200)} {PASSAGE}"),
    (102, replace_words(f"{generate_text(100, 200)} {PASSAGE}", 0, 3)),
    (103, f"{generate_text(103, 90)} {PASSAGE}\n{generate_text('rest', 20)}"),
    (104, f"{generate_text(104, 50)} {CARD}"),
]


def test_applies_all_stages_and_reuses_outputs_on_rerun(spark, tmp_path, monkeypatch):
    with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCS + INJECTED_DOCS, "soft")
    ).write.parquet(DOCUMENTS.path(str(tmp_path)))
    segments_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        VersionedTables(spark, str(folder)).current("rows")
        for folder in sorted((tmp_path / "out").iterdir())
    ]
    assert all(
        df.dtypes == DOCUMENTS.read(spark, str(tmp_path)).dtypes
        for df in stage_dfs[:-1]
    )
    identified, deduped, trimmed, redacted = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs[:-1]
    )

    assert identified.keys().isdisjoint([-3, 0, 1, 3]) and identified.keys() >= {
        4,
        8,
        None,
        2**40,
        *range(100, 105),
    }
    assert identified.keys() - deduped.keys() == {
        9,
        101,
        102,
        2**40 + 1,
    } and stage_dfs[1].count() == len(deduped)
    assert {doc_id for doc_id in deduped if trimmed[doc_id] != deduped[doc_id]} == {103}
    assert trimmed[
        103
    ].text == f"{generate_text(103, 90)} {generate_text('rest', 20)}" and trimmed[
        103
    ].n_chars == len(
        trimmed[103].text
    )
    assert {doc_id for doc_id in trimmed if redacted[doc_id] != trimmed[doc_id]} == {
        104
    } and CARD not in redacted[104].text

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    rerun_rows = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        .orderBy("start")
        .collect()
    )
    assert len(rerun_rows) == segments_df.count()
    for (doc_id, _), ids in zip(
        redacted.items(), reference_tokens(row.text for row in redacted.values())
    ):
        assert (
            b"".join(seg.tokens for seg in rerun_rows if seg.doc_id == doc_id)
            == ids.tobytes()
        )


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        ("language_id", 12),
        ("minhash_near_dedup", 12),
        ("substring_dedup", 16),
        ("pii", 16),
        ("packing", 16),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, n_rows):
    make_documents_df(spark, INJECTED_DOCS).write.parquet(DOCUMENTS.path(str(tmp_path)))
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, make_edge_case_documents_df(spark), str(tmp_path)
    )
    if stage == "packing":
        assert result_df.filter("start = 0").count() == n_rows
    else:
        assert (
            result_df.columns == DOCUMENTS.names and len(result_df.collect()) == n_rows
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "none identified"])
def test_output_is_empty_without_valid_documents(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(DOCUMENTS.path(str(tmp_path)))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
