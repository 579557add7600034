"""Batch tokenization that encodes each distinct chunk (a word plus its leading whitespace) only once.

The result is exact for tokenizers that never merge across the end of a word, which is typical of BPE.
"""

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyframe.llm.ragged import lengths_to_bounds, pack, concat_ranges, unpack
from tallyframe.llm.words import is_space

TOKEN_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 48 << 20
CHUNKS_PER_CALL = 2_048

# Non-ASCII Unicode whitespace code points.
MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in MULTIBYTE_SPACES
]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition. `folder` defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _find_chunk_bounds(content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return chunk boundaries. Commas and periods after a lowercase letter are split off to increase cache hits."""
    space_mask = is_space(content)
    is_punctuation = (content[1:] == ord(",")) | (content[1:] == ord("."))
    after_lowercase = (content[:-1] >= ord("a")) & (content[:-1] <= ord("z"))
    split_points = (
        np.flatnonzero(
            space_mask[1:] & ~space_mask[:-1] | is_punctuation & after_lowercase
        )
        + 1
    )
    suffixes = (
        content[split_points - 2].astype(np.uint16) << 8 | content[split_points - 1]
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[split_points[~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = True
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder:
    """Encoder that tokenizes texts chunk by chunk and caches the results up to a fixed size in bytes.

    New cache entries are appended as separate arrays to avoid copying the cache for every slice of texts.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode_chunks = encode_chunks
        self._chunks = pa.chunked_array([], pa.large_binary())
        self._tokens = pa.chunked_array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed into one binary value as little-endian uint32."""
        content, text_bounds = unpack(texts)
        chunk_bounds = _find_chunk_bounds(content, text_bounds)
        chunks = pack(content, chunk_bounds).dictionary_encode()
        ids, id_bounds = unpack(self._tokens_of(chunks.dictionary), TOKEN_TYPE)
        codes = chunks.indices.to_numpy()
        lengths = np.diff(id_bounds)[codes]
        return pack(
            ids[concat_ranges(id_bounds[codes], lengths)],
            lengths_to_bounds(lengths)[np.searchsorted(chunk_bounds, text_bounds)],
        )

    def _tokens_of(self, unique_chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._tokens.nbytes > REMEMBERED_BYTES:
            self._forget_rare_chunks()
        # Build the hash table on the requested chunks to keep it small, and probe it with the much larger cache.
        request_indices = (
            pc.index_in(self._chunks, unique_chunks).fill_null(-1).to_numpy()
        )
        is_hit = request_indices >= 0
        self._uses += is_hit
        cached_tokens = self._tokens.filter(is_hit)
        take_indices = np.full(len(unique_chunks), -1)
        take_indices[request_indices[is_hit]] = np.arange(len(cached_tokens))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(cached_tokens) + np.arange(len(misses))
        return pa.concat_arrays(
            [*cached_tokens.chunks, self._learn(unique_chunks.take(misses))]
        ).take(take_indices)

    def _learn(self, chunks: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.large_binary())]
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            texts = chunks.slice(start, CHUNKS_PER_CALL).cast(pa.large_string())
            encoded = self._encode_chunks(texts.to_numpy(zero_copy_only=False).tolist())
            parts.append(
                pack(
                    np.fromiter(chain.from_iterable(encoded), TOKEN_TYPE),
                    lengths_to_bounds([*map(len, encoded)]),
                )
            )
        tokens = pa.concat_arrays(parts)
        self._chunks = pa.chunked_array([*self._chunks.chunks, chunks])
        self._tokens = pa.chunked_array([*self._tokens.chunks, tokens])
        self._uses = np.pad(self._uses, (0, len(chunks)))
        return tokens

    def _forget_rare_chunks(self) -> None:
        keep_mask = self._uses > 0
        self._chunks, self._tokens = self._chunks.filter(
            keep_mask
        ), self._tokens.filter(keep_mask)
        self._uses = self._uses[keep_mask] // 2
