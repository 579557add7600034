"""Exact substring deduplication: remove passages that occur in an earlier document, using one FM-index per shard.

Querying every shard's index with every document would take quadratic time, so passages are sharded by content:
partitioning by anchor co-locates all identical windows. Each shard indexes its distinct passages, queries the index
with all its passages, and emits the intervals whose matching statistics reach the window length. Hashes are only used
for partitioning. Matching compares the actual words, so hash collisions do not affect the result.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyframe.llm.batches import map_shards, map_slices, sanitize_text, slice_by_bytes
from tallyframe.llm.fm_index import FMIndex
from tallyframe.llm.frames import (
    unique_column_name,
    skew_safe_join,
    store,
    with_struct_fields,
)
from tallyframe.llm.passages import Passages
from tallyframe.llm.ragged import (
    lengths_to_bounds,
    coverage_mask,
    to_list_array,
    pack,
    concat_ranges,
    row_indices,
    row_sums,
    to_struct_array,
    unpack,
)
from tallyframe.llm.repeated_rows import reduce_hot_id_rows
from tallyframe.llm.words import Words, is_space
from tallyframe.storage import keeps_only_result

WINDOW_WORDS = 13
SHARD_BYTES = 4 << 20
# An anchor with more passages than this is salted across several shards, with about this many in each.
ANCHOR_PASSAGES = 1_000

_PASSAGE_SCHEMA = "doc_id bigint, version int, start int, anchor bigint, text string"
_MATCH_SCHEMA = (
    "doc_id bigint, version int, start int, stop int, spread bigint, open_text string"
)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Returns all rows with the deduplicated `text`, the original word count `n_words`, the removed word count
    `n_removed`, and `removed_spans`, the maximal removed word intervals (start, stop). Windows are matched against
    the input, so the first occurrence is kept. The remaining text keeps its whitespace; a fully duplicated text
    becomes empty.

    Null, empty and short texts are returned unchanged. Repeats within a text, or among rows with the same id, are
    ignored. Rows with a null id never match other rows. Long texts are searched in full. Other columns are preserved
    unless they share a name with an output column. Empty input returns no rows.
    """
    spans = repeated_spans(docs, window)
    repeats_col = unique_column_name(docs, "repeats")
    repeats = col(repeats_col)
    join_condition = (col("doc_id") == repeats["doc_id"]) & (
        _text_hash() == repeats["version"]
    )
    # Span lists are unbounded in size, so never broadcast this table.
    joined = docs.join(
        spans.select(struct(*spans.columns).alias(repeats_col)).hint("merge"),
        join_condition,
        "left",
    )
    result_schema = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start:int,stop:int>>"
    deduplicated = map_slices(
        _remove_spans,
        result_schema,
        sanitize_text("text"),
        repeats["spans"],
        isnull("text"),
    )
    return with_struct_fields(joined, deduplicated).drop(repeats_col)


@keeps_only_result
def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find the word intervals of each text that also occur in an earlier document.

    Returns `doc_id`, `version` and `spans` for each text with repeats. The intervals are distinct, have at least
    `window` words and may overlap. `version` is a text hash that distinguishes texts with the same id.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    docs_with_id = reduce_hot_id_rows(
        docs.filter(isnotnull("doc_id")).select(col("doc_id").cast("bigint"), "text")
    )
    texts = docs_with_id.select(
        "doc_id", _text_hash().alias("version"), sanitize_text("text").alias("text")
    )
    anchor_stats = store(_count_anchors(texts, window))
    salt_counts = store(anchor_stats.select(inline("crowded")))
    passages = texts.join(
        anchor_stats.drop("crowded").hint("merge"), ["doc_id", "version"], "left"
    ).mapInArrow(partial(_extract_shared_passages, window=window), _PASSAGE_SCHEMA)
    passages = skew_safe_join(
        passages, salt_counts, ["anchor"], "left", costly_rows=True
    ).fillna({"spread": 1})

    # Salting an anchor misses matches across its shards: in each shard, one document's copy of each window stays
    # unmatched. Search these windows again with fewer salt buckets each round, until all copies share one shard.
    round_results = [store(_search(passages, window))]
    max_salt_count = salt_counts.agg(F.max("spread")).first()[0] or 1
    while max_salt_count > 1:
        round_results.append(
            store(_search(_get_unresolved_windows(round_results[-1]), window))
        )
        max_salt_count = -(-max_salt_count // ANCHOR_PASSAGES)
    matches = reduce(DataFrame.union, round_results).filter(isnull("open_text"))
    return matches.groupBy("doc_id", "version").agg(
        collect_set(struct("start", "stop")).alias("spans")
    )


def _text_hash() -> Column:
    return F.hash("text")


def _count_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Count anchor occurrences and list the unique and hot anchors by text.

    `lone` holds the start positions of passages whose anchor occurs only once. These cannot match, so they need not
    be shuffled. `crowded` lists each hot anchor once, under an arbitrary one of its texts. Both come from a plain
    aggregation, so a hot anchor costs only one row per task.
    """

    def extract_anchors(batch: pa.Array) -> pa.Array:
        passages = Passages.of(Words.of(batch), window)
        return to_list_array(
            to_struct_array(anchor=passages.anchors, start=passages.starts),
            passages.rows,
            len(batch),
        )

    anchors = map_slices(
        extract_anchors, "array<struct<anchor:bigint,start:int>>", "text"
    )
    counts = (
        texts.select("doc_id", "version", anchors.alias("anchors"))
        .select("doc_id", "version", inline("anchors"))
        .groupBy("anchor")
        .agg(
            count("*").alias("n"),
            *(F.min(name).alias(name) for name in ("doc_id", "version", "start")),
        )
    )
    is_unique = col("n") == 1
    is_hot = col("n") > ANCHOR_PASSAGES
    anchor_salt_count = struct(
        "anchor", ceil(col("n") / ANCHOR_PASSAGES).alias("spread")
    )
    # Partial aggregation does not shrink collected lists, so shuffle the rows before aggregating.
    by_text = (
        counts.filter(is_unique | is_hot)
        .repartition("doc_id", "version")
        .groupBy("doc_id", "version")
    )
    return by_text.agg(
        collect_list(when(is_unique, col("start"))).alias("lone"),
        collect_list(when(is_hot, anchor_salt_count)).alias("crowded"),
    )


def _extract_shared_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's passages, skipping those with a unique anchor (listed in `lone`)."""
    for batch in batches:
        for texts in (batch[rows] for rows in slice_by_bytes(batch["text"])):
            words = Words.of(texts["text"])
            unique_starts = texts["lone"]
            passages = Passages.of(words, window)
            is_unique = np.zeros(len(words.codes), bool)
            is_unique[
                words.bounds[unique_starts.value_parent_indices().to_numpy()]
                + unique_starts.flatten().to_numpy()
            ] = True
            positions = words.bounds[passages.rows] + passages.starts
            is_shared = ~is_unique[positions]
            yield pa.record_batch(
                {
                    "doc_id": texts["doc_id"].take(passages.rows[is_shared]),
                    "version": texts["version"].take(passages.rows[is_shared]),
                    "start": passages.starts[is_shared].astype(np.int32),
                    "anchor": passages.anchors[is_shared],
                    "text": words.joined(
                        positions[is_shared], passages.lengths[is_shared]
                    ),
                }
            )


def _search(passages: DataFrame, window: int) -> DataFrame:
    salt = pmod(xxhash64("doc_id", "start"), col("spread"))
    keyed = passages.withColumn("key", xxhash64("anchor", salt)).drop("anchor")
    return map_shards(
        keyed, partial(_search_shard, window=window), _MATCH_SCHEMA, SHARD_BYTES
    )


def _get_unresolved_windows(findings: DataFrame) -> DataFrame:
    return findings.filter(col("open_text").isNotNull()).select(
        "doc_id",
        "version",
        "start",
        xxhash64("open_text").alias("anchor"),
        col("open_text").alias("text"),
        ceil(col("spread") / ANCHOR_PASSAGES).alias("spread"),
    )


def _search_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return a shard's matched intervals, plus the unmatched windows of salted anchors (with `open_text` set)."""
    encoded = shard["text"].dictionary_encode()
    words = Words.of(encoded.dictionary)
    dict_indices = encoded.indices.to_numpy()
    doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1]
    min_doc_ranks = np.full(len(encoded.dictionary), len(shard))
    np.minimum.at(min_doc_ranks, dict_indices, doc_ranks)
    index = FMIndex(words.codes, words.bounds, min_doc_ranks)
    offsets = words.bounds[dict_indices]
    lengths = words.lengths[dict_indices]

    def find_match_starts(rows: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return stops - index.matching_statistics(
            words.codes, offsets[rows], offsets[rows] + stops, doc_ranks[rows]
        )

    # One backward search from the end resolves a passage that matches in full. For other passages, each window
    # not covered by that match is searched from its own end position.
    rows = np.arange(len(shard))
    starts = find_match_starts(rows, lengths)
    n_remaining = np.minimum(starts, lengths - window)
    remaining_rows = row_indices(n_remaining)
    remaining_stops = concat_ranges(window, n_remaining)
    starts = np.concatenate(
        [starts, find_match_starts(remaining_rows, remaining_stops)]
    )
    rows, stops = np.concatenate([rows, remaining_rows]), np.concatenate(
        [lengths, remaining_stops]
    )
    keep_mask = stops - starts >= window
    keep_mask[:-1] &= (
        (rows[:-1] != rows[1:]) | (starts[:-1] != starts[1:]) | (stops[:-1] > stops[1:])
    )
    rows, starts, stops = rows[keep_mask], starts[keep_mask], stops[keep_mask]

    n_windows = lengths - window + 1
    bounds = lengths_to_bounds(n_windows)
    window_rows = row_indices(n_windows)
    is_matched = coverage_mask(
        bounds[rows] + starts, bounds[rows] + stops - window + 1, bounds[-1]
    )
    is_unresolved = ~is_matched & (shard["spread"].to_numpy() > 1)[window_rows]
    unresolved_rows = window_rows[is_unresolved]
    unresolved_starts = concat_ranges(0, n_windows)[is_unresolved]
    unresolved_texts = words.joined(
        offsets[unresolved_rows] + unresolved_starts,
        np.full(len(unresolved_rows), window),
    )

    passages = shard.drop_columns("text").take(np.concatenate([rows, unresolved_rows]))
    return pa.record_batch(
        {
            "doc_id": passages["doc_id"],
            "version": passages["version"],
            "start": passages["start"].to_numpy()
            + np.concatenate([starts, unresolved_starts]),
            "stop": passages["start"].to_numpy()
            + np.concatenate([stops, unresolved_starts + window]),
            "spread": passages["spread"],
            "open_text": pa.concat_arrays(
                [pa.nulls(len(rows), unresolved_texts.type), unresolved_texts]
            ),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray, is_null: pa.Array) -> pa.Array:
    """Remove the words in `spans`, the whitespace after each, and any trailing whitespace the removal leaves."""
    content, byte_bounds = unpack(texts)
    in_word = ~is_space(content)
    is_boundary_byte = np.zeros(len(content) + 1, bool)
    is_boundary_byte[byte_bounds] = True
    word_starts = np.flatnonzero(
        in_word & (is_boundary_byte[:-1] | ~np.roll(in_word, 1))
    )
    word_stops = (
        np.flatnonzero(in_word & (is_boundary_byte[1:] | ~np.roll(in_word, -1))) + 1
    )
    bounds = np.searchsorted(word_starts, byte_bounds)

    offsets = bounds[spans.value_parent_indices().to_numpy()]
    flat_spans = spans.flatten()
    is_removed = coverage_mask(
        offsets + flat_spans.field("start").to_numpy(),
        offsets + flat_spans.field("stop").to_numpy(),
        bounds[-1],
    )
    is_first_word = np.zeros(bounds[-1] + 1, bool)
    is_first_word[bounds] = True
    starts = np.flatnonzero(is_removed & (is_first_word[:-1] | ~np.roll(is_removed, 1)))
    stops = (
        np.flatnonzero(is_removed & (is_first_word[1:] | ~np.roll(is_removed, -1))) + 1
    )
    rows = np.searchsorted(bounds, starts, side="right") - 1

    prev_word_stops = np.where(
        is_first_word[starts], byte_bounds[rows], word_stops[starts - 1]
    )
    byte_starts = np.where(is_first_word[stops], prev_word_stops, word_starts[starts])
    byte_stops = np.minimum(
        np.append(word_starts, len(content))[stops], byte_bounds[rows + 1]
    )
    bytes_removed = np.bincount(rows, byte_stops - byte_starts, len(texts)).astype(
        np.int64
    )
    cleaned_texts = pack(
        content[~coverage_mask(byte_starts, byte_stops, len(content))],
        byte_bounds - lengths_to_bounds(bytes_removed),
    )
    return to_struct_array(
        text=pc.if_else(is_null, None, cleaned_texts),
        n_words=np.diff(bounds),
        n_removed=row_sums(is_removed.astype(np.int64), bounds),
        removed_spans=to_list_array(
            to_struct_array(start=starts - bounds[rows], stop=stops - bounds[rows]),
            rows,
            len(texts),
        ),
    )
