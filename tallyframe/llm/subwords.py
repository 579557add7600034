"""Convert words to Unicode code points and hashed character n-grams."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyframe.llm.ragged import lengths_to_bounds, concat_ranges, unpack
from tallyframe.llm.words import HASH_MULTIPLIER

BOUNDARY = 0


def in_unicode_categories(code_points: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the code points in any of the given major Unicode categories, such as L for letters."""
    lookup = np.bincount(code_points) > 0
    present = np.flatnonzero(lookup)
    lookup[present] = [
        unicodedata.category(chr(code_point))[0] in categories
        for code_point in present.tolist()
    ]
    return lookup[code_points]


@dataclass(frozen=True)
class Spellings:
    """The lowercase code points of each word, with `BOUNDARY` at both ends and in place of punctuation."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, categories: str) -> "Spellings":
        lowered = pc.utf8_lower(words)
        lengths = pc.utf8_length(lowered).to_numpy()
        code_points = np.frombuffer(
            unpack(lowered)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        bounds = lengths_to_bounds(lengths + 2)
        padded = np.full(bounds[-1], BOUNDARY, np.uint32)
        padded[concat_ranges(bounds[:-1] + 1, lengths)] = np.where(
            in_unicode_categories(code_points, categories), code_points, BOUNDARY
        )
        return cls(padded, bounds)

    def ngrams(
        self, orders: Sequence[int], hash_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's hash bucket and the per-word offsets. `BOUNDARY` can only start or end an n-gram."""
        size = len(self.points)
        padded = np.pad(self.points, (0, max(orders)))
        is_character = padded != BOUNDARY
        hashes = np.ones(size, np.uint64)
        no_inner_boundary = np.ones(size, bool)
        buckets, is_valid = [], []
        for offset in range(max(orders)):
            hashes = (hashes + padded[offset : offset + size]) * HASH_MULTIPLIER
            if offset + 1 in orders:
                buckets.append((hashes >> np.uint64(64 - hash_bits)).astype(np.int32))
                is_valid.append(
                    no_inner_boundary
                    if offset > 1
                    else is_character[:size] | is_character[offset : offset + size]
                )
            if offset:
                no_inner_boundary = (
                    no_inner_boundary & is_character[offset : offset + size]
                )
        bounds = lengths_to_bounds(np.sum(is_valid, axis=0, dtype=np.int8))[self.bounds]
        return (
            np.column_stack(buckets).compress(np.column_stack(is_valid).ravel()),
            bounds,
        )
