"""Shingling, MinHash signatures, and near-duplicate clustering of a bounded number of documents within one task.

See Broder, "On the resemblance and containment of documents" (1997). The hash family is the multiply-add-shift
scheme of Dietzfelbinger, "Universal hashing and k-wise independent random variables" (1996).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyframe.llm.ragged import (
    lengths_to_bounds,
    concat_ranges,
    row_indices,
    row_sums,
)
from tallyframe.llm.words import HASH_MULTIPLIER, Words, rolling_hashes

# False negative rate of signature verification for a pair exactly at the similarity threshold.
VERIFICATION_ERROR_RATE = 1e-7


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, stored as sorted 64-bit hashes."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        words = Words.of(pc.ascii_lower(texts))
        # Zero-pad each text so that the single shingle of a short text needs no special handling.
        padded_bounds = lengths_to_bounds(words.lengths + shingle_words)
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[concat_ranges(padded_bounds[:-1], words.lengths)] = words.hashes()
        counts = np.maximum(words.lengths - shingle_words + 1, np.sign(words.lengths))
        hashes = rolling_hashes(padded, shingle_words)[
            concat_ranges(padded_bounds[:-1], counts)
        ]
        bounds = lengths_to_bounds(counts)
        for shingles in np.split(hashes, bounds[1:-1]):
            shingles.sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[bounds[:-1][counts > 0]] = True
        return cls(
            hashes[is_first_occurrence], lengths_to_bounds(is_first_occurrence)[bounds]
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, rows: slice) -> "ShingleSets":
        bounds = self.bounds[rows.start : rows.stop + 1]
        return ShingleSets(self.hashes[bounds[0] : bounds[-1]], bounds - bounds[0])

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Identical sets have the same digest."""
        return [
            xxhash.xxh3_128_digest(shingles)
            for shingles in np.split(self.hashes, self.bounds[1:-1])
        ]


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection with MinHash locality-sensitive hashing (LSH).

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`
    percent. A pair is a candidate if its signatures are equal in any of `n_bands` bands of `band_size` hashes. With
    the defaults, the false negative rate is 5e-6 at 75% similarity and 5e-8 at 80%.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 32
    band_size: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.n_bands, self.band_size) < 1
        ):
            raise ValueError(
                f"Sizes must be positive, and the percentage at most 100: {self}"
            )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_size

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching signature values a pair needs to qualify for an exact comparison."""
        n = self.n_hashes
        threshold = self.min_percent / 100
        cdf = accumulate(
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n + 1)
        )
        return sum(probability <= VERIFICATION_ERROR_RATE for probability in cdf)

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return each set's minimum value under each hash function. Empty sets get all-zero signatures."""
        factors, addends = np.random.PCG64(self.seed).random_raw((2, self.n_hashes))
        keys = sets.hashes >> np.uint64(32)
        is_nonempty = sets.sizes > 0
        starts = sets.bounds[:-1][is_nonempty]
        values = np.empty_like(keys)
        minima = np.zeros((len(is_nonempty), self.n_hashes), np.uint64)
        for hash_index in range(self.n_hashes):
            np.multiply(keys, factors[hash_index], out=values)
            values += addends[hash_index]
            minima[is_nonempty, hash_index] = np.minimum.reduceat(values, starts)
        return (minima >> np.uint64(32)).astype(np.uint32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's LSH buckets by hashing each band together with its index."""
        buckets = np.tile(
            np.arange(self.n_bands, dtype=np.uint64), (len(signatures), 1)
        )
        for offset in range(self.band_size):
            buckets = (
                buckets * HASH_MULTIPLIER + signatures[:, offset :: self.band_size]
            )
        return buckets.view(np.int64)

    def reaches_threshold(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.min_percent * (
            total_size - intersection_size
        )

    def merge_groups(
        self, sets: ShingleSets, signatures: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Merge the groups of near-duplicate sets and return the smallest label in each set's merged group.

        A pair must share a band, pass signature verification and then meet the threshold on exact Jaccard similarity.
        Pairs already in the same group are skipped, so a cluster of near duplicates takes about one comparison per set.
        """
        groups = groups.copy()
        sizes = sets.sizes
        buckets = self.buckets(signatures)
        # Only shingles found in at least two sets matter. Their count is also an upper bound on intersection size.
        _, shingles, doc_freqs = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingles] > 1
        n_shared = np.bincount(row_indices(sizes)[is_shared], minlength=len(sizes))
        shingles = shingles[is_shared]
        bounds = lengths_to_bounds(n_shared)
        last_seen_row = np.full(len(doc_freqs), -1, np.int32)

        for row in np.flatnonzero(n_shared)[1:]:
            can_match = self.reaches_threshold(
                np.minimum(n_shared[:row], n_shared[row]), sizes[:row] + sizes[row]
            )
            candidates = np.flatnonzero(can_match & (groups[:row] != groups[row]))
            candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
            agreement = (signatures[candidates] == signatures[row]).sum(axis=1)
            candidates = candidates[
                np.argsort(-agreement)[
                    : np.count_nonzero(agreement >= self.min_agreement)
                ]
            ]
            last_seen_row[shingles[bounds[row] : bounds[row + 1]]] = row
            batch_size = 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                in_intersection = (
                    last_seen_row[
                        shingles[concat_ranges(bounds[batch], n_shared[batch])]
                    ]
                    == row
                )
                intersection_size = row_sums(
                    in_intersection.astype(np.int64), lengths_to_bounds(n_shared[batch])
                )
                is_match = self.reaches_threshold(
                    intersection_size, sizes[batch] + sizes[row]
                )
                matched_groups = np.append(groups[batch[is_match]], groups[row])
                for group in set(matched_groups.tolist()):
                    groups[groups == group] = matched_groups.min()
                candidates = candidates[groups[candidates] != groups[row]]
                batch_size = batch_size * 4
        return groups
