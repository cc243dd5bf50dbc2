"""Exact Jaccard similarity join within a tile, pruned using set relations (Wang et al., 2017).

A tile is a table with one row per set: `set_id`, its `size`, its document count (`copies`), the
`shingles` it shares with other sets (rarest first), the `leaders` of the groups it is routed to,
its `block` in this group, and its `clique`, within which links are already known.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa

from creaseline.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)

LINKED_SETS_SCHEMA = "set_id long, root long, links long"

_UNKNOWN = -1


def min_overlap(size: int | np.ndarray, threshold_pct: int) -> int | np.ndarray:
    """Return the minimum overlap a set of `size` needs to meet the similarity threshold."""
    return (size * threshold_pct + 99) // 100


class TileSets:
    """The sets of a tile, smallest first, with shingles encoded as 0-based token ids."""

    def __init__(self, tile: pa.Table, threshold_pct: int):
        shingles, self.lengths = flatten_lists(tile["shingles"])
        vocabulary, self.tokens = np.unique(shingles, return_inverse=True)
        self.token_count = len(vocabulary)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.sizes = tile["size"].to_numpy()
        self.prefixes = self.lengths - min_overlap(self.sizes, threshold_pct) + 1
        self._percent = threshold_pct

    def tokens_of(self, set_idx: int) -> np.ndarray:
        return self.tokens[self.starts[set_idx] :][: self.lengths[set_idx]]

    def needed_overlap(self, set_idx: int, other_sizes: np.ndarray) -> np.ndarray:
        combined_sizes = self.sizes[set_idx] + other_sizes
        return -(-combined_sizes * self._percent // (100 + self._percent))


class SkippingIndex:
    """Inverted index of prefix tokens, with postings blocked by set size and sorted by position.

    Two sets can match only if both have enough tokens after their first common token. The required
    overlap is constant within a block, so the scan stops at the first entry that fails this filter.
    """

    def __init__(self, sets: TileSets):
        self._sets = sets
        self._stride = int(sets.sizes.max()) + 1
        set_indices = get_parent_indices(sets.prefixes)
        positions = concat_ranges(0, sets.prefixes)
        tokens = sets.tokens[sets.starts[set_indices] + positions]
        sizes = sets.sizes[set_indices]
        self._blocks, block = np.unique(
            tokens * self._stride + sizes, return_inverse=True
        )
        # Offset positions by the shingles unique to a set, which sort first but are not in the tile.
        entries = block * self._stride + sizes - sets.lengths[set_indices] + positions
        order = np.argsort(entries)
        self._entries = entries[order]
        self._members = set_indices[order]

    def candidates(self, set_idx: int) -> np.ndarray:
        """Return sets that pass the prefix and position filters for `set_idx`, with duplicates."""
        sets, stride = self._sets, self._stride
        probes = sets.tokens_of(set_idx)[: sets.prefixes[set_idx]] * stride
        first_blocks = np.searchsorted(self._blocks, probes + sets.sizes[set_idx])
        counts = np.searchsorted(self._blocks, probes + stride) - first_blocks
        blocks = concat_ranges(first_blocks, counts)
        sizes = self._blocks[blocks] % stride
        required_overlap = sets.needed_overlap(set_idx, sizes)
        is_feasible = (
            sets.lengths[set_idx] - get_parent_indices(counts) >= required_overlap
        )
        blocks = blocks[is_feasible] * stride
        last_position = (sizes - required_overlap)[is_feasible]
        starts = np.searchsorted(self._entries, blocks)
        ends = np.searchsorted(self._entries, blocks + last_position, "right")
        return self._members[concat_ranges(starts, ends - starts)]


class OverlapCalculator:
    """Compute exact overlaps, incrementally from the most similar earlier set when that is cheaper.

    If two sets differ by a few tokens, their overlaps with any third set differ only by which of
    those tokens the third set contains.
    """

    def __init__(self, sets: TileSets):
        self._sets, num_sets = sets, len(sets.sizes)
        self._holders = get_parent_indices(sets.lengths)[
            np.argsort(sets.tokens, kind="stable")
        ]
        self._holder_counts = np.bincount(sets.tokens)
        self._holder_starts = lengths_to_offsets(self._holder_counts)
        self._marked = np.zeros(sets.token_count, bool)
        self._computed: dict[int, np.ndarray] = {}
        self._nearest = np.full(num_sets, _UNKNOWN)
        self._difference = np.full(num_sets, np.iinfo(np.int64).max)
        self.derived = 0

    def overlaps(self, set_idx: int, candidates: np.ndarray) -> np.ndarray:
        lengths = self._sets.lengths
        overlaps = self._derive(set_idx, budget=lengths[candidates].sum())
        missing = candidates[overlaps[candidates] == _UNKNOWN]
        if len(missing):
            tokens = self._sets.tokens[
                concat_ranges(self._sets.starts[missing], lengths[missing])
            ]
            starts = lengths_to_offsets(lengths[missing])[:-1]
            overlaps[missing] = np.add.reduceat(
                self._held(set_idx, tokens), starts, dtype=np.int32
            )
        self.derived += len(candidates) - len(missing)
        self._computed[set_idx] = overlaps

        difference = lengths[set_idx] + lengths[candidates] - 2 * overlaps[candidates]
        closer = difference <= self._difference[candidates]
        self._nearest[candidates[closer]], self._difference[candidates[closer]] = (
            set_idx,
            difference[closer],
        )
        return overlaps[candidates]

    def _derive(self, set_idx: int, budget: int) -> np.ndarray:
        """Derive overlaps from the nearest cached set if that reads fewer than `budget` postings."""
        if (nearest := self._nearest[set_idx]) != _UNKNOWN:
            added = self._only_in(set_idx, nearest)
            removed = self._only_in(nearest, set_idx)
            if (
                self._holder_counts[added].sum() + self._holder_counts[removed].sum()
                < budget
            ):
                cached = self._computed[nearest]
                updated = cached + self._count_held(added) - self._count_held(removed)
                return np.where(cached == _UNKNOWN, _UNKNOWN, updated).astype(np.int32)
        return np.full(len(self._nearest), _UNKNOWN, np.int32)

    def _only_in(self, set_idx: int, other_idx: int) -> np.ndarray:
        tokens = self._sets.tokens_of(set_idx)
        return tokens[~self._held(other_idx, tokens)]

    def _held(self, set_idx: int, tokens: np.ndarray) -> np.ndarray:
        set_tokens = self._sets.tokens_of(set_idx)
        self._marked[set_tokens] = True
        in_set = self._marked[tokens]
        self._marked[set_tokens] = False
        return in_set

    def _count_held(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of `tokens` each set contains."""
        entries = concat_ranges(
            self._holder_starts[tokens], self._holder_counts[tokens]
        )
        return np.bincount(self._holders[entries], minlength=len(self._nearest))


def join_tile(
    tile: pa.Table, leader: int, across_blocks: bool, threshold_pct: int
) -> pa.Table:
    """Return each matched set with its local component's smallest id and its linked document count.

    Pairs are never materialized. To avoid double counting, each pair is handled by the smallest
    leader that both sets share. Pairs within a clique are skipped, as are pairs within one block
    when `across_blocks` is true.
    """
    tile = tile.sort_by([("size", "ascending"), ("set_id", "ascending")])
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("set_id", "copies", "block")
    )
    sets = TileSets(tile, threshold_pct)
    cliques = tile["clique"].to_numpy()
    index = SkippingIndex(sets)
    calculator = OverlapCalculator(sets)
    roots = ids.copy()
    links = np.zeros(len(ids), np.int64)

    for set_idx, earlier_groups in enumerate(
        _get_earlier_group_members(tile, leader)[:-1]
    ):
        is_eligible = np.zeros(len(ids), bool)
        is_eligible[set_idx + 1 :] = (
            blocks[set_idx + 1 :] != blocks[set_idx] if across_blocks else True
        )
        is_eligible &= cliques != cliques[set_idx]
        for group in earlier_groups:
            is_eligible[group] = False
        if not is_eligible.any():
            continue
        is_candidate = np.zeros(len(ids), bool)
        is_candidate[index.candidates(set_idx)] = True
        candidates = np.flatnonzero(is_eligible & is_candidate)
        if not len(candidates):
            continue
        required_overlap = sets.needed_overlap(set_idx, sets.sizes[candidates])
        matches = candidates[
            calculator.overlaps(set_idx, candidates) >= required_overlap
        ]
        links[set_idx] += copies[matches].sum()
        links[matches] += copies[set_idx]
        roots_to_merge = np.append(
            roots[matches][roots[matches] != roots[set_idx]], roots[set_idx]
        )
        if len(roots_to_merge) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"set_id": ids, "root": roots, "links": links}).filter(links > 0)


def _get_earlier_group_members(tile: pa.Table, leader: int) -> list[list[np.ndarray]]:
    """For each set, return the tile's row indices for each of its groups with a smaller leader."""
    earlier_leaders = [
        [other for other in row if other < leader]
        for row in tile["leaders"].to_pylist()
    ]
    members_by_leader = defaultdict(list)
    for set_idx, leaders in enumerate(earlier_leaders):
        for other in leaders:
            members_by_leader[other].append(set_idx)
    groups = {other: np.array(group) for other, group in members_by_leader.items()}
    return [[groups[other] for other in leaders] for leaders in earlier_leaders]
