"""Split texts into overlapping passages so that identical word windows can be shuffled to the same shard.

A window's anchor (minimizer) is the smallest hash among its n-grams of half the window length, so it depends only on
the window's words. Adjacent windows usually share an anchor and are shuffled together as one passage. See Schleimer,
Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003).
"""

from dataclasses import dataclass

import numpy as np

from tallyframe.llm.ragged import concat_ranges, row_indices
from tallyframe.llm.words import Words, rolling_hashes

# Maximum windows per passage. Only repetitive text has longer runs of the same anchor.
MAX_WINDOWS = 32


@dataclass(frozen=True)
class Passages:
    """Word spans given by text index (`rows`), `starts` and `lengths`. Every window belongs to exactly one passage."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, words: Words, window: int) -> "Passages":
        anchor_words = max(window // 2, 1)
        hashes = rolling_hashes(words.hashes(), anchor_words)
        min_hashes = hashes.copy()
        for offset in range(1, window - anchor_words + 1):
            np.minimum(min_hashes[:-offset], hashes[offset:], out=min_hashes[:-offset])

        n_windows = np.maximum(words.lengths - window + 1, 0)
        rows = row_indices(n_windows)
        starts = concat_ranges(0, n_windows)
        anchors = min_hashes[words.bounds[rows] + starts].view(np.int64)
        run_starts = np.flatnonzero((starts == 0) | (anchors != np.roll(anchors, 1)))
        first_windows = np.flatnonzero(
            concat_ranges(0, np.diff(run_starts, append=len(anchors))) % MAX_WINDOWS
            == 0
        )
        return cls(
            rows[first_windows],
            starts[first_windows],
            np.diff(first_windows, append=len(anchors)) + window - 1,
            anchors[first_windows],
        )
