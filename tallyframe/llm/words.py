"""Whitespace tokenisation and word n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyframe.llm.ragged import lengths_to_bounds, concat_ranges

# The odd number nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_space(byte_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` consists of `vocabulary[codes[bounds[i]:bounds[i + 1]]]`.

    Values that depend only on the word are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if is_word.all() else tokens.filter(is_word)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_bounds(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.codes]

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each span of words into a space-separated string."""
        words = self.vocabulary.cast(pa.string()).take(
            self.codes[concat_ranges(starts, lengths)]
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_bounds(lengths), words), " "
        )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of `window_size` consecutive values."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        combined += hashes[offset : offset + n_windows]
        combined *= HASH_MULTIPLIER
    combined ^= combined >> np.uint64(32)
    return combined * HASH_MULTIPLIER
