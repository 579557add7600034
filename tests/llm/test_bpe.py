"""Tests comparing the backtracking BPE encoder and offset decoder with the `tokenizers` library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyframe.llm import chunks
from tallyframe.llm.bpe import BacktrackingEncoder, BytePairCodec
from tallyframe.llm.chunks import ChunkEncoder, read_tokenizer
from tallyframe.llm.queries import (
    BYTE_PAIR_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_round_trip,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import run_sql_to_pandas, create_spark_df

FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "\r\n",
    "'s",
    *" \n\xa0\N{IDEOGRAPHIC SPACE}\x85\x1c'aé.,7",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(BYTE_PAIR_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return BacktrackingEncoder(read_tokenizer(BYTE_PAIR_TOKENIZER))


def tokens_to_lists(tokens):
    return [np.frombuffer(row, "<u4").tolist() for row in tokens]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_for_arbitrary_text(library, encoder, texts):
    actual = ChunkEncoder(encoder.encode_all).encode(pa.array(texts))
    assert tokens_to_lists(actual.to_pylist()) == [
        library.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_with_ties_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    vocabulary = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(
            list(vocabulary), [len(token) ** -2 for token in vocabulary], k=2
        )
        if left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    texts = ["".join(rng.choices("ab", [3, 1], k=length)) for length in range(60)]
    assert BacktrackingEncoder(tokenizer.to_str()).encode_all(texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_chunk_cache_eviction_does_not_change_results(library, encoder, monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 2_000)
    caching_encoder = ChunkEncoder(encoder.encode_all)
    for text in (generate_text(seed % 5, 60) for seed in range(12)):
        assert tokens_to_lists(
            caching_encoder.encode(pa.array([text])).to_pylist()
        ) == [library.encode(text).ids]


def test_edge_case_rows_round_trip_exactly(spark, library):
    codec = BytePairCodec(spark, read_tokenizer(BYTE_PAIR_TOKENIZER))
    encoded_df = make_edge_case_documents_df(spark).withColumn(
        "tokens", codec.encode("text")
    )
    for text, tokens, decoded in encoded_df.select(
        "text", "tokens", codec.decode("tokens")
    ).collect():
        assert tokens_to_lists([tokens]) == [
            library.encode(text or "").ids
        ] and decoded == (text or "")
    assert (
        make_documents_df(spark, [])
        .select(codec.decode(codec.encode("text")))
        .collect()
        == []
    )

    malformed_ids = [library.encode("a \U0001f600").ids[:-1], [64, 10**6, 50_256], []]
    tokens = create_spark_df(
        spark, tokens=[*(np.array(ids, "<u4").tobytes() for ids in malformed_ids), None]
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in [*malformed_ids, []]
    ]
    assert [
        row[0] for row in tokens.select(codec.decode("tokens")).collect()
    ] == expected


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, read_tokenizer(PACKING_TOKENIZER))


def test_document_digests_match_reference(spark, small_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = run_sql_to_pandas(small_dir, "FROM documents ORDER BY doc_id")
    assert sorted(document_token_round_trip(spark, small_dir).collect()) == [
        (
            doc_id,
            len(encoding.ids),
            sha256_hex(",".join(map(str, encoding.ids))),
            sha256_hex(text),
        )
        for doc_id, text, encoding in zip(
            docs.doc_id, docs.text, map(library.encode, docs.text)
        )
    ]
