"""An FM-index (Ferragina and Manzini, 2000) for vectorized phrase search over one shard's words."""

import numpy as np

from lapsewatch.llm.arrays import sizes_to_offsets

_SUFFIX_SAMPLE_INTERVAL = 8


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before_word = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before_word[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before_word[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree in wavelet matrix layout, with one bit vector per level.

    Levels partition on the least significant bit first, so the leaves are in symbol order. Traversing from a
    position to its leaf gives the number of smaller symbols plus the rank, i.e. the last-to-first (LF) mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def leaf_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the number of smaller symbols plus the given symbol's occurrences before each position.

        If ``symbols`` is omitted, use the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            goes_right = bits.at(positions) if symbols is None else symbols >> level & 1
            ranks = bits.rank(positions)
            positions = np.where(goes_right, bits.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """An index over a sequence of positive integers that stores neither the sequence nor its full suffix array."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        is_sampled = suffixes % _SUFFIX_SAMPLE_INTERVAL == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each ``symbols[start:start + length]``; return its first row and row count."""
        row_ranges = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched)
                & (row_ranges[0, active] < row_ranges[1, active])
            ]
            prev_symbols = symbols[starts[active] + lengths[active] - num_matched - 1]
            row_ranges[:, active] = self._preceding.leaf_rank(
                row_ranges[:, active], prev_symbols
            )
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.leaf_rank(rows[~is_sampled])
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. The input must end with a unique 0 sentinel."""
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + size]

    sorted_suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    suffixes = positions = np.arange(size)
    while len(suffixes):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        sorted_suffixes[positions] = suffixes
        ranks[suffixes] = np.maximum.accumulate(positions * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        suffixes = suffixes[tied]
        positions = positions[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return sorted_suffixes
