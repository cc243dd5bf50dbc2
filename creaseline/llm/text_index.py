"""Suffix array and wavelet tree with vectorised NumPy queries."""

from typing import NamedTuple

import numpy as np


class RepeatedBlocks(NamedTuple):
    """Start positions and suffix array intervals of dyadic blocks that occur more than once."""

    starts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class SuffixArray:
    """Suffix array of `symbols`, built by prefix doubling and stored in `order`.

    The first and last symbols must each occur only once. Round k ranks substrings of length 2^k
    and sorts only the suffixes that are still tied. `blocks[k]` holds the remaining ties that start
    at a multiple of 2^k.
    """

    def __init__(self, symbols: np.ndarray):
        self.order = np.arange(len(symbols), dtype=np.int32)
        self.blocks: list[RepeatedBlocks] = []
        self._names: list[np.ndarray] = []
        ranks = self.order
        tied = self.order.copy()
        order_idx = self.order.copy()
        keys = symbols
        while len(tied):
            width = 1 << len(self._names)
            sort_idx = np.argsort(keys)
            tied, keys = tied[sort_idx], keys[sort_idx]
            boundaries = np.flatnonzero(
                np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            )
            sizes = np.diff(boundaries)
            lows = np.repeat(order_idx[boundaries[:-1]], sizes)
            tie_counts = np.repeat(sizes, sizes)
            ranks = ranks.copy()
            ranks[tied], self.order[order_idx] = lows, tied
            self._names.append(ranks)

            still_tied = np.flatnonzero(tie_counts > 1)
            dyadic = still_tied[tied[still_tied] & width - 1 == 0]
            self.blocks.append(
                RepeatedBlocks(
                    tied[dyadic], lows[dyadic], lows[dyadic] + tie_counts[dyadic]
                )
            )
            tied = tied[still_tied]
            order_idx = order_idx[still_tied]
            keys = ranks[tied].astype(np.int64) << 32 | ranks[tied + width]

    def common_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length at each pair of distinct positions."""
        length = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._names))):
            length += (ranks[left + length] == ranks[right + length]) * (1 << level)
        return length

    def common_before(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix preceding each pair of positions."""
        length = np.zeros(len(earlier), np.int64)
        for level, ranks in reversed(list(enumerate(self._names))):
            start = np.maximum(earlier - length - (1 << level), 0)
            length += (ranks[start] == ranks[start + later - earlier]) * (1 << level)
        return length


class WaveletTree:
    """Wavelet tree for range successor queries over a permutation, taking one step per value bit.

    Each level stores its nodes in a single bit vector, with left children before right children.
    """

    def __init__(self, values: np.ndarray):
        self.size, self._levels = len(values), []
        for bit in reversed(range(self.size.bit_length())):
            goes_right = values & (1 << bit) != 0
            packed = np.packbits(goes_right, bitorder="little")
            words = np.concatenate(
                [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
            ).view("<u8")
            popcounts = np.bitwise_count(words).astype(np.int64)
            left = np.compress(~goes_right, values)
            right = np.compress(goes_right, values)
            self._levels.append(
                (bit, words, np.cumsum(popcounts) - popcounts, len(left))
            )
            values = np.concatenate([left, right])

    def successor(
        self, lows: np.ndarray, highs: np.ndarray, min_values: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= `min_values` in each `values[low:high]`, or else `size`."""
        spans = np.stack([lows, highs]).astype(np.int64)
        successors = np.full(len(lows), self.size)
        if len(lows):
            ranks = self._count_below(spans, np.minimum(min_values, self.size))
            has_successor = ranks < highs - lows
            successors[has_successor] = self._select(
                spans[:, has_successor], ranks[has_successor]
            )
        return successors

    def _count_below(self, spans: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        count = np.zeros(len(bounds), np.int64)
        for bit, *level in self._levels:
            left, right = _get_child_spans(spans, *level)
            goes_right = bounds & (1 << bit) != 0
            count += goes_right * (left[1] - left[0])
            spans = np.where(goes_right, right, left)
        return count

    def _select(self, spans: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        values = np.zeros(len(ranks), np.int64)
        for bit, *level in self._levels:
            left, right = _get_child_spans(spans, *level)
            goes_right = ranks >= left[1] - left[0]
            ranks = ranks - goes_right * (left[1] - left[0])
            values += goes_right * (1 << bit)
            spans = np.where(goes_right, right, left)
        return values


def _get_child_spans(
    spans: np.ndarray, words: np.ndarray, prefix_popcounts: np.ndarray, n_zeros: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each span to the corresponding spans in the left and right child."""
    word_idx = spans >> 6
    low_mask = (np.uint64(1) << (spans & 63).astype(np.uint64)) - np.uint64(1)
    n_ones = prefix_popcounts[word_idx] + np.bitwise_count(words[word_idx] & low_mask)
    return spans - n_ones, n_zeros + n_ones
