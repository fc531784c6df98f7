"""A wavelet tree over an integer array, with vectorised range queries."""

import numpy as np

from tillwise.llm.tasks import lengths_to_offsets

NO_SUCCESSOR = 2**62


class WaveletTree:
    """Stores one bit vector per bit of the values, most significant first, using about two bits per value per level.

    Uses the wavelet matrix layout: each level holds all left children before all right children, so two rank queries
    map a range to a child and no explicit nodes are stored.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._n_bits = int(values.max(initial=0)).bit_length()
        self._levels: list[_RankBitVector] = []
        for bit in reversed(range(self._n_bits)):
            goes_right = (values >> bit & 1).astype(bool)
            self._levels.append(_RankBitVector(goes_right))
            values = np.concatenate(
                [values.compress(~goes_right), values.compress(goes_right)]
            )

    def successor(
        self, start: np.ndarray, end: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= ``bound`` in ``values[start:end]`` for each query, or ``NO_SUCCESSOR``."""
        ranges = np.stack([start, end])
        n_below = self._count_below(ranges, bound)
        has_successor = (n_below < end - start) & (bound >> self._n_bits == 0)
        successors = np.full(len(bound), NO_SUCCESSOR)
        successors[has_successor] = self._nth_least(
            ranges[:, has_successor], n_below[has_successor]
        )
        return successors

    def _count_below(self, ranges: np.ndarray, bound: np.ndarray) -> np.ndarray:
        count = np.zeros(len(bound), np.int64)
        for bit, level in zip(reversed(range(self._n_bits)), self._levels, strict=True):
            left, right = level.children(ranges)
            goes_right = bound >> bit & 1
            count += goes_right * (left[1] - left[0])
            ranges = np.where(goes_right, right, left)
        return count

    def _nth_least(self, ranges: np.ndarray, rank: np.ndarray) -> np.ndarray:
        value = np.zeros(len(rank), np.int64)
        for level in self._levels:
            left, right = level.children(ranges)
            n_left = left[1] - left[0]
            goes_right = rank >= n_left
            value = 2 * value + goes_right
            rank = rank - goes_right * n_left
            ranges = np.where(goes_right, right, left)
        return value


class _RankBitVector:
    """A bit vector that supports rank queries by storing the cumulative popcount before each 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._n_zeros = len(bits) - self._ones_before[-1]

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in this level to their left-child and right-child positions in the next level."""
        word_idx = positions >> 6
        low_mask = ~(-1 << (positions & 63)).view(np.uint64)
        n_ones = self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )
        return positions - n_ones, self._n_zeros + n_ones
