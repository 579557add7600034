"""Byte-level byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence matches standard BPE output if and only if every adjacent pair is compatible, meaning that encoding
the pair's concatenated text yields the same two tokens. At each position, the encoder tries the longest Aho-Corasick
match, falls back to shorter tokens until one is compatible with the previous token, and backtracks if none is.
Failed positions are never revisited, so the running time is linear in the text length. See Berglund and van
der Merwe, "Formalizing BPE tokenization" (2023).
"""

import json
import math
import re
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from tallyframe.functions.columns import ColumnOrName
from tallyframe.llm.batches import WorkerSingleton, map_slices, sanitize_text
from tallyframe.llm.chunks import TOKEN_TYPE, ChunkEncoder
from tallyframe.llm.ragged import lengths_to_bounds, pack, concat_ranges, unpack

MAX_CACHED_PAIRS = 600_000
NO_TOKEN = -1

# In the vocabulary, printable bytes map to themselves and all other bytes map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)) - set(_PRINTABLE))
_CHAR_TO_BYTE = {0x100 + index: byte for index, byte in enumerate(_UNPRINTABLE)}


class BytePairCodec:
    """Column functions for a byte-level BPE tokenizer defined in the `tokenizers` JSON format.

    Each text's token ids are packed into one binary value as little-endian uint32. Encoding and decoding both treat
    null as empty. Texts are processed independently and in full, so duplicate rows get identical results, no shuffle
    is needed, and other columns are ignored.
    """

    def __init__(self, spark: SparkSession, tokenizer_json: str):
        _check_supported(json.loads(tokenizer_json))
        self._encoder = WorkerSingleton(
            spark, lambda: ChunkEncoder(BacktrackingEncoder(tokenizer_json).encode_all)
        )
        self._decoder = WorkerSingleton(spark, partial(OffsetDecoder, tokenizer_json))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids. No special tokens are added, but any in the text are mapped to their ids."""
        encoder = self._encoder
        return map_slices(
            lambda texts: encoder.get().encode(texts), "binary", sanitize_text(text)
        )

    def decode(self, tokens: ColumnOrName) -> Column:
        """Decode token ids to text, including special tokens. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        decoder = self._decoder
        decoded_bytes = map_slices(
            lambda batch: decoder.get().decode(batch.fill_null(b"")), "binary", tokens
        )
        return make_valid_utf8(decoded_bytes.cast("string"))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


class PairCompatibilityCache(dict):
    """Lazily populated cache of token pair compatibility, keyed by `left << 32 | right`."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str] | str]):
        self._merge_ranks = {}
        self._origins = [(-1, NO_TOKEN, NO_TOKEN)] * (max(vocabulary.values()) + 1)
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token = vocabulary[left + right]
            if self._origins[token][0] >= 0:
                raise ValueError(
                    f"The token {left + right!r} comes from more than one merge."
                )
            self._merge_ranks[vocabulary[left] << 32 | vocabulary[right]] = rank
            self._origins[token] = (rank, vocabulary[left], vocabulary[right])

    def reachable_tokens(self) -> set[int]:
        """Return the single-byte tokens and every merged token whose text encodes back to that token."""
        reachable = set()
        for token, (rank, left, right) in sorted(
            enumerate(self._origins), key=lambda entry: entry[1]
        ):
            if rank < 0 or (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(token)
        return reachable

    def __missing__(self, pair: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        compatible = self[pair] = self._stay_apart(
            pair >> 32, pair & 0xFFFFFFFF, math.inf
        )
        return compatible

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        while self._merge_ranks.get(left << 32 | right, rank_limit) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so the cross-boundary merge wins the tie.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


class BacktrackingEncoder:
    """BPE encoder that uses `tokenizers` only for pre-tokenization, which depends on that library's Unicode tables."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._compatible = PairCompatibilityCache(
            config["model"]["vocab"], config["model"]["merges"]
        )
        merged = {
            "".join(merge).replace(" ", "") for merge in config["model"]["merges"]
        }
        reachable = self._compatible.reachable_tokens()
        tokens = {
            text: token
            for text, token in config["model"]["vocab"].items()
            if token in reachable and (len(text) == 1 or text in merged)
        }
        self._automaton = ahocorasick.Automaton()
        self._lengths = [0] * (max(tokens.values()) + 1)
        self._next_shorter = [NO_TOKEN] * len(self._lengths)
        for text, token in tokens.items():
            self._automaton.add_word(text, token)
            prefixes = (text[:stop] for stop in range(len(text) - 1, 0, -1))
            self._next_shorter[token] = next(
                (tokens[prefix] for prefix in prefixes if prefix in tokens), NO_TOKEN
            )
            self._lengths[token] = len(text)
        self._automaton.make_automaton()
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._split_special = re.compile(f"({special_pattern or '(?!)'})").split

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        return [self.encode(text) for text in texts]

    def encode(self, text: str) -> list[int]:
        ids = []
        for part in self._split_special(text):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word, _ in self._split_words(part):
                    ids += self._encode_word(word)
        return ids

    def _encode_word(self, word: str) -> list[int]:
        lengths = self._lengths
        compatible = self._compatible
        word_length = len(word)
        longest_match = [NO_TOKEN] * (word_length + 1)
        for end_index, token in self._automaton.iter(word):
            longest_match[end_index + 1 - lengths[token]] = token

        ids, dead_ends = [], set()
        position, token = 0, longest_match[0]
        while position < word_length:
            if token == NO_TOKEN:
                dead_ends.add(position)
                token = ids.pop()
                position -= lengths[token]
            elif (stop := position + lengths[token]) in dead_ends or (
                ids and not compatible[ids[-1] << 32 | token]
            ):
                token = self._next_shorter[token]
            else:
                ids.append(token)
                position, token = stop, longest_match[stop]
        return ids


class OffsetDecoder:
    """Decoder backed by a single buffer of all token bytes and a table of start offsets indexed by token id."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_bytes = special_tokens | {
            token: text.translate(_CHAR_TO_BYTE).encode("latin-1")
            for text, token in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._unknown = max(id_to_bytes) + 1
        self._content, self._offsets = unpack(
            pa.array([id_to_bytes.get(i, b"") for i in range(self._unknown + 1)])
        )

    def decode(self, tokens: pa.Array) -> pa.Array:
        ids, bounds = unpack(tokens, TOKEN_TYPE)
        ids = np.minimum(ids, self._unknown)
        lengths = np.diff(self._offsets)[ids]
        return pack(
            self._content[concat_ranges(self._offsets[ids], lengths)],
            lengths_to_bounds(lengths)[bounds],
        )
