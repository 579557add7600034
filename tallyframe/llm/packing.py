"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

See Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin packing" (2006).
"""

from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    spark_partition_id,
    struct,
    when,
)
from tokenizers import Tokenizer

from tallyframe.functions.randomness import random_key
from tallyframe.llm.batches import (
    WorkerSingleton,
    map_slices,
    sanitize_text,
    slice_by_bytes,
)
from tallyframe.llm.chunks import TOKEN_TYPE, ChunkEncoder
from tallyframe.llm.frames import skew_safe_join
from tallyframe.llm.ragged import lengths_to_bounds, pack, find_runs, unpack
from tallyframe.llm.repeated_rows import find_hot_ids

SEQUENCE_TOKENS = 4_096
SHARD_DOCUMENTS = 2_048
# Documents are not split to fill gaps smaller than this fraction of a sequence.
MIN_GAP_SHARE = 1 / 128

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def tokenize(docs: DataFrame, tokenizer_json: str, eos_token: int) -> DataFrame:
    """Add `tokens`: the text's token ids followed by `eos_token`, as little-endian unsigned 32-bit integers.

    `tokenizer_json` must define a `tokenizers` tokenizer whose tokens never span whitespace or a letter-to-punctuation
    boundary. Null or empty text produces only the EOS token.
    """

    def build_encoder() -> ChunkEncoder:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return ChunkEncoder(partial(_encode_chunks, tokenizer))

    encoder = WorkerSingleton(docs.sparkSession, build_encoder)
    token_ids = map_slices(
        lambda texts: encoder.get().encode(texts), "binary", sanitize_text("text")
    )
    return docs.withColumn(
        "tokens", concat(token_ids, lit(np.array(eos_token, TOKEN_TYPE).tobytes()))
    )


def _encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> list[list[int]]:
    encoding = tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
    token_ids = encoding.ids
    bounds = np.searchsorted(encoding.word_ids, np.arange(len(chunks) + 1)).tolist()
    return [token_ids[start:stop] for start, stop in zip(bounds, bounds[1:])]


def pack_sequences(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Pack each row's `tokens` into sequences of at most `capacity` tokens and return one row per piece.

    A piece holds `length` of a document's `doc_tokens` tokens, beginning at `start`, and is placed in `sequence_id` at
    `offset`. Each piece includes its `tokens`. Documents are only split when they exceed `capacity`, in which case
    they first fill whole sequences, or near the end of a shard, to fill the remaining gaps.

    Rows are sharded by hash, which mixes sources and prevents skew from hot keys or duplicates. The layout depends
    on the input partitioning only when one id (including null) has more rows than a shard, since the source
    partition may be the only way to distinguish those rows.

    Duplicate rows and rows with a null id are packed too. Rows with null or empty `tokens` produce no pieces, nor does
    empty input. Placement ties go to the fullest sequence. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    n_shards = docs.count() // SHARD_DOCUMENTS + 1
    rows = docs.select(
        col("doc_id").cast("bigint"), coalesce("tokens", lit(b"")).alias("tokens")
    )
    # Assign shards round-robin, since hash partitioning a small number of shards would cause skew.
    n_partitions = min(
        n_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    shard = pmod("draw", lit(n_shards)).cast("int")
    sharded = (
        _with_random_key(rows, seed)
        .withColumn("shard", shard)
        .repartitionById(n_partitions, "shard")
    )
    ordered = sharded.sortWithinPartitions("shard", "draw", "doc_id").drop("draw")
    return ordered.mapInArrow(partial(_pack_shards, capacity=capacity), _PIECE_SCHEMA)


def _with_random_key(rows: DataFrame, seed: int) -> DataFrame:
    """Add a random key, `draw`, that is independent of row order. Hot ids are salted with the source partition id."""
    build_key = partial(random_key, seed, "packing", "doc_id", "tokens")
    hot_ids = find_hot_ids(rows, SHARD_DOCUMENTS)
    if hot_ids is None:
        return rows.withColumn("draw", build_key())
    with_partition_id = rows.withColumn("origin", spark_partition_id())
    flagged = skew_safe_join(
        with_partition_id,
        hot_ids.withColumn("is_frequent", lit(True)),
        ["doc_id"],
        "left",
        costly_rows=True,
    )
    return flagged.select(
        *rows.columns, build_key(when(col("is_frequent"), col("origin"))).alias("draw")
    )


def assemble_sequences(
    pieces: DataFrame, pad_token: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with `tokens` padded to `capacity`, the unpadded `n_tokens` and piece `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "tokens")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    tokens = aggregate("pieces.tokens", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        tokens,
        lit(capacity * TOKEN_TYPE.itemsize),
        lit(np.array(pad_token, TOKEN_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("tokens"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared counts of partially filled sequences per fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.level_counts = np.zeros(capacity + 1, np.int64)
        self._sequences_at: dict[int, list[int]] = {}
        self._n_sequences = 0
        self._wide_gaps = np.arange(capacity, int(capacity * MIN_GAP_SHARE), -1)

    def best_level(self, size: int) -> int:
        """Return the best fill level for an item, or 0 for a new sequence. Ties go to the highest level."""
        counts = self.level_counts
        max_level = self.capacity - size
        levels = np.append(np.flatnonzero(counts[: max_level + 1])[::-1], 0)
        source_delta = np.where(levels > 0, 1 - 2 * counts[levels], 0)
        target_delta = np.where(levels < max_level, 1 + 2 * counts[levels + size], 0)
        return int(levels[np.argmin(source_delta + target_delta)])

    def place(self, size: int, level: int) -> tuple[int, int, int]:
        """Append an item to a sequence at the given fill level and return (size, sequence id, offset)."""
        if level:
            sequence_id = self._sequences_at[level].pop()
            self.level_counts[level] -= 1
        else:
            sequence_id, self._n_sequences = self._n_sequences, self._n_sequences + 1
        if level + size < self.capacity:
            self._sequences_at.setdefault(level + size, []).append(sequence_id)
            self.level_counts[level + size] += 1
        return size, sequence_id, level

    def add(
        self, size: int, remaining_tokens: int | None
    ) -> Iterator[tuple[int, int, int]]:
        """Place a document and yield its pieces. Once all remaining tokens fit in large gaps, split it to fill them."""
        counts = self.level_counts[: len(self._wide_gaps)]
        while size:
            if (
                remaining_tokens is not None
                and counts @ self._wide_gaps >= size + remaining_tokens
            ):
                level = int(np.flatnonzero(counts)[0])
            else:
                level = self.best_level(min(size, self.capacity))
            length = min(size, self.capacity - level)
            yield self.place(length, level)
            size -= length


def _pack_shards(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack each shard as a stream, with a lookahead buffer just large enough to detect its end in advance."""
    by_shard = (
        batch[rows]
        for batch in batches
        for rows in find_runs(batch["shard"].to_numpy())
    )
    parts = (part[rows] for part in by_shard for rows in slice_by_bytes(part["tokens"]))
    lookahead = 128 * capacity
    for _, shard in groupby(parts, lambda part: part["shard"][0].as_py()):
        packer = SumOfSquaresPacker(capacity)
        buffer = deque()
        n_buffered = 0
        while (part := next(shard, None)) is not None or buffer:
            if part is not None:
                buffer.append((part, len(unpack(part["tokens"], TOKEN_TYPE)[0])))
                n_buffered += buffer[-1][1]
            if part is None or n_buffered - buffer[0][1] > lookahead:
                head, n_tokens = buffer.popleft()
                yield _pack_slice(packer, head, n_buffered, lookahead)
                n_buffered -= n_tokens


def _pack_slice(
    packer: SumOfSquaresPacker, part: pa.RecordBatch, n_buffered: int, lookahead: int
) -> pa.RecordBatch:
    token_ids, bounds = unpack(part["tokens"], TOKEN_TYPE)
    sizes = np.diff(bounds)
    remaining_counts = n_buffered - bounds[1:]
    placements = [
        (row, *piece)
        for row, (size, n_remaining) in enumerate(
            zip(sizes.tolist(), remaining_counts.tolist())
        )
        for piece in packer.add(size, n_remaining if n_remaining <= lookahead else None)
    ]
    rows, lengths, sequence_ids, offsets = (
        np.array(placements, np.int64).reshape(-1, 4).T
    )
    piece_bounds = lengths_to_bounds(lengths)
    return pa.record_batch(
        {
            "doc_id": part["doc_id"].take(rows),
            "start": piece_bounds[:-1] - bounds[rows],
            "length": lengths,
            "doc_tokens": sizes[rows],
            "sequence_id": (part["shard"][0].as_py() << 32) + sequence_ids,
            "offset": offsets,
            "tokens": pack(token_ids, piece_bounds).cast(pa.binary()),
        }
    )
