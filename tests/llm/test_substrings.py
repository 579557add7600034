"""Test the FM-index against naive substring search and passage removal against brute-force n-gram matching."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm import substrings
from tallyframe.llm.fm_index import FMIndex
from tallyframe.llm.ragged import lengths_to_bounds
from tallyframe.llm.substrings import remove_repeated_passages, repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    replace_words,
    make_documents_df,
    sorted_rows,
    make_edge_case_documents_df,
    generate_text,
    split_words,
)


def encode_texts(texts):
    return np.array(
        [ord(letter) - ord("a") for letter in "".join(texts)], int
    ), lengths_to_bounds([*map(len, texts)])


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=40), min_size=1),
    st.lists(st.text("abcz", max_size=12)),
    st.integers(0, 9),
)
def test_matching_statistics_finds_longest_suffix_in_earlier_texts(
    texts, patterns, cutoff_id
):
    index, (codes, bounds) = FMIndex(
        *encode_texts(texts), np.arange(len(texts))
    ), encode_texts(patterns)
    actual = index.matching_statistics(
        codes, bounds[:-1], bounds[1:], np.full(len(patterns), cutoff_id)
    )
    earlier_text = "|".join(texts[:cutoff_id])
    assert list(actual) == [
        sum(pattern[i:] in earlier_text for i in range(len(pattern)))
        for pattern in patterns
    ]


def assert_matches_brute_force(docs_df, rows, window=13):
    def get_ngrams(words):
        return [
            (start, " ".join(words[start : start + window]))
            for start in range(len(words) - window + 1)
        ]

    tokenized_docs = sorted(
        ((i, split_words(text)) for i, text in rows if i is not None), reverse=True
    )
    min_id_by_ngram = {
        ngram: i for i, words in tokenized_docs for _, ngram in get_ngrams(words)
    }
    expected = []
    for i, words in ((i, split_words(text)) for i, text in rows):
        starts = [
            start
            for start, ngram in get_ngrams(words)
            if i is not None and min_id_by_ngram[ngram] < i
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        expected.append(
            (
                i,
                len(words),
                len(removed),
                sorted(removed),
                [w for pos, w in enumerate(words) if pos not in removed],
            )
        )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [i for span in row.removed_spans for i in range(*span)],
            words,
        )
        for row in remove_repeated_passages(docs_df, window).collect()
        for words in [split_words(row.text)]
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "a b c",
        "x\na b  c\ty \n",
        " a b c z",
        "w \n a b c\n",
        "\na b c a b c ",
        "A b c",
        "a b",
        None,
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, list(enumerate(texts))), window=3
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        "a b c",
        "x\ny \n",
        " z",
        "w",
        "",
        "A b c",
        "a b",
        None,
    ]


@pytest.mark.parametrize("window", [1, 4, 13])
def test_two_word_vocabulary_with_small_shards(spark, monkeypatch, window):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 500)
    rows = [
        (i * 7 % 40, " ".join(random.Random(i).choices(["yes", "no"], k=3 * i)))
        for i in range(40)
    ]
    assert_matches_brute_force(make_documents_df(spark, rows), rows, window)


@pytest.mark.usefixtures("as_if_large")
def test_detects_frequent_passages_across_shards(spark, monkeypatch):
    monkeypatch.setattr(substrings, "ANCHOR_PASSAGES", 5)
    templates = [
        generate_text("copy", 30),
        f"{generate_text('line', 9)} {{}}",
        f"{{}} {generate_text('passage', 20)}",
    ]
    rows = [
        (
            i * 37 % 240,
            replace_words(
                templates[i % 3].format(generate_text(i // 6, 8)), i, i % 4 // 3
            ),
        )
        for i in range(240)
    ]
    assert_matches_brute_force(make_documents_df(spark, rows), rows)


def test_removes_passages_from_duplicate_rows_without_extra_spans(spark):
    text = f"{generate_text('passage', 60)} {generate_text('rest', 20)}"
    rows = [
        (0, text),
        (1, text),
        *[(2, text)] * 3,
        *[(3, text)] * 300,
        (3, f"{generate_text('own', 30)} {text}"),
    ]
    actual = repeated_spans(make_documents_df(spark, rows[:-1])).collect()
    assert len(actual) == 3 and len({tuple(sorted(row.spans)) for row in actual}) == 1
    assert_matches_brute_force(make_documents_df(spark, rows), rows)


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(make_edge_case_documents_df(spark), EDGE_CASE_DOCS)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    assert_matches_brute_force(make_documents_df(spark, rows), rows)
