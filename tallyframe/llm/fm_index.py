"""A compressed full-text index (FM-index) of word sequences, with vectorized multi-pattern search.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000), and Claude, Navarro and
Ordóñez, "The wavelet matrix" (2015).
"""

import numpy as np

ONE = np.uint64(1)


class BitVector:
    """A bit vector packed into 64-bit blocks, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._blocks = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._blocks)
        self._ones_before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block = positions >> 6
        mask = (ONE << (positions & 63).view(np.uint64)) - ONE
        return self._ones_before[block] + np.bitwise_count(self._blocks[block] & mask)


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit position, in the pointer-free wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position.

        Levels partition by the least significant bit first, as in a radix sort, so the traversal ends at this index.
        """
        for level, bits in enumerate(self._levels):
            ones = bits.rank(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> level & 1) * (bits.n_zeros + ones - zeros)
        return positions


class RangeMinimumTree:
    """A segment tree for range minimum queries. Each level holds the pairwise minima of the level below."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range `[low, high)` contains a value below its limit."""
        found = np.zeros(len(low), bool)
        active = np.arange(len(low))
        for minima in self._levels:
            pending = np.flatnonzero((low < high) & ~found[active])
            if not len(pending):
                break
            active = active[pending]
            low = low[pending]
            high = high[pending]
            found[active] = np.minimum(minima[low], minima[high - 1]) < limits[active]
            low, high = (low + 1) >> 1, high >> 1
        return found


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of zero-terminated sequences by prefix doubling. Earlier terminators sort first."""
    is_terminator = symbols == 0
    keys = np.where(
        is_terminator, np.cumsum(is_terminator) - 1, symbols + is_terminator.sum()
    )
    order = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    slots, prefix_length = order.copy(), 1
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = order[slots][key_order]
        keys = keys[key_order]
        order[slots] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * len(symbols) + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class FMIndex:
    """An FM-index over sequences of word codes, each with an owner. Neither the words nor the suffix array are stored.

    Sequence `i` is `codes[bounds[i]:bounds[i + 1]]`, and its owner is the non-negative rank `owners[i]`.
    """

    def __init__(self, codes: np.ndarray, bounds: np.ndarray, owners: np.ndarray):
        symbols = np.insert(codes + 1, bounds[1:], 0)
        suffixes = suffix_array(symbols)
        owners = owners.astype(np.min_scalar_type(owners.max(initial=0)))
        self._size = len(symbols)
        self._last_symbol = symbols.max(initial=0)
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._owners = RangeMinimumTree(
            np.repeat(owners, np.diff(bounds) + 1)[suffixes]
        )

    def matching_statistics(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        before: np.ndarray,
    ) -> np.ndarray:
        """Return the length in words of the longest matching suffix of each pattern `codes[start:stop]`.

        Only sequences with an owner below `before` can match. Backward search extends all patterns by one word per
        iteration, and each pattern stops at its first mismatch.
        """
        lengths = np.zeros(len(starts), np.int64)
        active = np.flatnonzero(stops > starts)
        suffix_range = np.repeat([[0], [self._size]], len(active), axis=1)
        length = 0
        while len(active):
            length += 1
            symbols = codes[stops[active] - length] + 1
            suffix_range = self._transform.sorted_rank(symbols, suffix_range)
            matched = self._owners.any_below(*suffix_range, before[active]) & (
                symbols <= self._last_symbol
            )
            lengths[active[matched]] = length
            can_extend = matched & (stops[active] - length > starts[active])
            active = active[can_extend]
            suffix_range = suffix_range.compress(can_extend, axis=1)
        return lengths
