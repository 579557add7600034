"""Tests for sum-of-squares bin packing against exhaustive search, and for exact round trips of packed sequences."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyframe.llm import packing
from tallyframe.llm.chunks import read_tokenizer
from tallyframe.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_sequences,
    tokenize,
)
from tallyframe.llm.queries import PACKING_TOKENIZER, document_packing
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sorted_rows,
    make_edge_case_documents_df,
)
from tests.support import run_sql_to_pandas, to_pandas, create_spark_df


def reference_tokens(texts):
    tokenizer = Tokenizer.from_str(read_tokenizer(PACKING_TOKENIZER))
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for text in texts
    ]


def validated_padding_fraction(segments, capacity):
    """Assert that every sequence is contiguous and within capacity, then return the padding fraction."""
    segments = segments.sort_values(["sequence_id", "offset"])
    ends = segments.groupby("sequence_id").length.cumsum()
    assert (
        (segments.length > 0).all()
        and (segments.offset + segments.length == ends).all()
        and ends.max() <= capacity
    )
    return 1 - segments.length.sum() / capacity / segments.sequence_id.nunique()


def test_each_placement_minimises_sum_of_squares():
    packer, loads = SumOfSquaresPacker(12), Counter()

    def sum_of_squares(sequence, size):
        return sum(
            n * n
            for level, n in Counter(
                (loads + Counter({sequence: size})).values()
            ).items()
            if level < 12
        )

    for size in np.random.default_rng(0).choice([2, 3, 7, 8, 12], 150).tolist():
        min_cost = min(
            sum_of_squares(sequence, size)
            for sequence in [*loads, "new"]
            if loads[sequence] + size <= 12
        )
        _, sequence, offset = packer.place(size, packer.best_level(size))
        assert sum_of_squares(sequence, size) == min_cost and offset == loads[sequence]
        loads[sequence] += size


def test_packs_all_documents_with_low_padding(spark, gappy_dir):
    segments = to_pandas(document_packing(spark, gappy_dir), "doc_id", "start")
    docs = run_sql_to_pandas(
        gappy_dir,
        "SELECT doc_id, coalesce(text, '') AS text FROM documents ORDER BY doc_id",
    )
    assert validated_padding_fraction(segments, 4_096) < 0.01 and len(
        segments
    ) < 1.2 * len(docs)
    for ids, (_, group) in zip(
        reference_tokens(docs.text), segments.groupby("doc_id"), strict=True
    ):
        assert [*group.start, len(ids)] == [0, *group.length.cumsum()] and set(
            group.doc_tokens
        ) == {len(ids)}
        assert list(group.ids_crc32) == [
            zlib.crc32(part) for part in np.split(ids, group.start.to_numpy()[1:])
        ]


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    segments_df = pack_sequences(
        tokenize(
            make_edge_case_documents_df(spark), read_tokenizer(PACKING_TOKENIZER), 2
        ),
        capacity=100,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(segments_df, pad_token=7, capacity=100).collect()
    }
    for row in sequences.values():
        assert np.frombuffer(row.tokens, "<u4")[row.n_tokens :].tolist() == [7] * (
            100 - row.n_tokens
        )
    actual = [
        (
            seg.doc_id,
            seg.start + i,
            np.frombuffer(sequences[seg.sequence_id].tokens, "<u4")[seg.offset + i],
        )
        for seg in segments_df.collect()
        for i in range(seg.length)
    ]
    ids, texts = zip(*EDGE_CASE_DOCS)
    expected = [
        (doc_id, *token)
        for doc_id, tokens in zip(ids, reference_tokens(texts))
        for token in enumerate(tokens)
    ]
    assert Counter(actual) == Counter(expected)


def test_packing_is_independent_of_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 500)
    sizes = np.random.default_rng(1).geometric(0.02, 2_000)
    docs_df = create_spark_df(
        spark, doc_id=range(2_001), tokens=[*(bytes(4 * size) for size in sizes), None]
    )
    baseline_df, repartitioned_df = (
        pack_sequences(docs_df.repartition(n), capacity=128) for n in (1, 7)
    )
    assert sorted_rows(baseline_df.collect()) == sorted_rows(repartitioned_df.collect())
    assert (
        validated_padding_fraction(to_pandas(baseline_df), 128) < 0.01
        and to_pandas(baseline_df).length.sum() == sizes.sum()
    )


@pytest.mark.parametrize("frequent_id", ["7", "NULL"])
def test_skewed_duplicate_rows_are_distributed_across_shards(
    spark, monkeypatch, frequent_id
):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 100)
    docs_df = spark.range(0, 3_000, 1, 20).selectExpr(
        f"if(id % 3 = 0, {frequent_id}, id) doc_id", "X'01000000' tokens"
    )
    segments = to_pandas(pack_sequences(docs_df, capacity=8))
    assert len(segments) == 3_000 and validated_padding_fraction(segments, 8) < 0.1
    assert (segments.sequence_id // 2**32).value_counts().max() < 400


def test_empty_table(spark):
    assert (
        pack_sequences(
            tokenize(make_documents_df(spark, []), read_tokenizer(PACKING_TOKENIZER), 2)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least one token"):
        pack_sequences(make_documents_df(spark, []), capacity=0)
