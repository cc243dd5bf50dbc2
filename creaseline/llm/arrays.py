"""NumPy helpers for ragged arrays: many short lists stored as one flat array plus offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the prefix sums of `lengths` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list `lengths`."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list lengths of an Arrow list column that has no nulls."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy().astype(
        np.int64
    )


class HashIndex:
    """Sorted index of distinct 64-bit hashes. A bitmap filters out most misses before searching."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        bits = len(self.hashes).bit_length() + 4
        self._mask = (1 << bits) - 1
        self._present = np.zeros(1 << bits, bool)
        self._present[self.hashes.view(np.int64) & self._mask] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions of the matching `hashes` and their indices in `self.hashes`."""
        positions = np.flatnonzero(self._present[hashes.view(np.int64) & self._mask])
        indices = np.minimum(
            np.searchsorted(self.hashes, hashes[positions]), len(self) - 1
        )
        is_match = self.hashes[indices] == hashes[positions]
        return positions[is_match], indices[is_match]
