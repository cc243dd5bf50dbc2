"""SimHash fingerprints (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012)."""

from itertools import pairwise

import numpy as np

from creaseline.llm.arrays import lengths_to_offsets, concat_ranges

FINGERPRINT_BITS = 64


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window of hashes by a weighted majority vote on each bit.

    `starts` and `ends` must both be sorted ascending. Window sums are differences of prefix sums,
    which are computed only over positions covered by at least one window.
    """
    disjoint_starts = np.maximum(starts, np.append(0, ends[:-1]))
    covered = concat_ranges(disjoint_starts, ends - disjoint_starts)
    end_offsets = lengths_to_offsets(ends - disjoint_starts)[1:]
    hash_bytes = hashes[covered].view(np.uint8).reshape(-1, 8)
    weights = weights[covered, None]
    prefix_sums = np.zeros((len(covered) + 1, 8), np.int64)
    result = np.empty((len(starts), 8), np.uint8)
    for byte_idx in range(8):
        signs = 2 * np.unpackbits(hash_bytes[:, [byte_idx]], axis=1).astype(np.int8) - 1
        np.cumsum(signs * weights, axis=0, out=prefix_sums[1:])
        result[:, [byte_idx]] = np.packbits(
            prefix_sums[end_offsets] > prefix_sums[end_offsets - (ends - starts)],
            axis=1,
        )
    return result.view(np.uint64).ravel()


class HammingIndex:
    """Index for finding all stored fingerprints within Hamming distance `radius` of a query.

    Fingerprints are split into `blocks` blocks. If two differ in at most `radius` bits, at least
    one block differs in at most `radius // blocks` bits, so probing those variants of each block
    gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int = 6):
        self._stored = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(
            FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)
        ):
            values = np.arange(1 << high - low)
            flip_masks = values[np.bitwise_count(values) <= radius // blocks]
            keys = fingerprints.view(np.int64) >> low & values[-1]
            order = np.argsort(keys)
            self._tables.append((low, values[-1], flip_masks, keys[order], order))

    def within_radius(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, stored index and distance of each pair within the radius."""
        pairs = []
        for low, mask, flip_masks, keys, order in self._tables:
            probes = (
                (queries.view(np.int64) >> low & mask)[:, None] ^ flip_masks
            ).ravel()
            bucket_starts = np.searchsorted(keys, probes)
            counts = np.searchsorted(keys, probes, "right") - bucket_starts
            query_idx = np.repeat(np.arange(len(probes)) // len(flip_masks), counts)
            stored_idx = order[concat_ranges(bucket_starts, counts)]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._stored[stored_idx])
                <= self._radius
            )
            pairs.append(query_idx[is_match] * len(self._stored) + stored_idx[is_match])
        query_idx, stored_idx = np.divmod(
            np.unique(np.concatenate(pairs)), len(self._stored)
        )
        return (
            query_idx,
            stored_idx,
            np.bitwise_count(queries[query_idx] ^ self._stored[stored_idx]),
        )
