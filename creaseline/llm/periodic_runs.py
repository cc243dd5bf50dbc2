"""Detect and collapse periodic runs in degenerate text using internal pattern matching.

A run is long enough to contain a dyadic block of words and its copy one period later. For each
block, a range successor query on the suffix array's wavelet tree finds its next occurrence in a
neighbouring window. Occurrences in a window no wider than the block form an arithmetic progression,
which yields at most four candidate periods regardless of its length. Each candidate is verified by
extending it in both directions. A text of n words takes O(n log n) such steps for any input.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    get_parent_indices,
)
from creaseline.llm.batches import map_texts
from creaseline.llm.packing import pack_row, unpack_rows
from creaseline.llm.text_index import RepeatedBlocks, SuffixArray, WaveletTree

_RUNS_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


@dataclass(frozen=True)
class RunThresholds:
    """A run must have at least `min_words` words and at least `min_repeats` full periods."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("min_repeats must be at least 3")

    def shortest_run(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)

    def first_period(self, block_size: int) -> int:
        """Return the minimum period that ensures a run contains a dyadic block and its next copy."""
        if 2 * block_size <= min(self.min_words, 2 * self.min_repeats - 1):
            return 1
        return -((1 - 2 * block_size) // (self.min_repeats - 1))


def find_periodic_runs(
    docs: DataFrame, rule: RunThresholds = RunThresholds()
) -> DataFrame:
    """Add all periodic `runs` in each full `text`, and a `collapsed` text with repeats removed.

    Words are split on whitespace, compared exactly and indexed from 0. A run is a span of words
    whose smallest `period` does not extend to either adjacent word. Runs may overlap or nest, and
    are sorted by `start`, then `period`. The collapsed text drops every word past the first period
    of any run and joins the rest with single spaces.

    Null and empty texts have no runs and collapse to an empty string. Rows are processed
    independently, with no deduplication or shuffle; a task needs about 200 bytes per word of its
    longest text. All columns pass through, except that `runs` and `collapsed` are replaced.
    """
    result = map_texts(
        F.col("text"), partial(_find_and_collapse_runs, rule), _RUNS_RESULT_SCHEMA
    ).alias("found")
    packed = docs.select(pack_row(), result)
    return unpack_rows(
        packed, runs=F.col("found.runs"), collapsed=F.col("found.collapsed")
    )


def _find_and_collapse_runs(rule: RunThresholds, texts: list[bytes]) -> pa.StructArray:
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word)
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    text_indices = get_parent_indices(np.diff(offsets))
    # Give each text a disjoint alphabet so all can share one index without runs crossing texts.
    symbols = text_indices << 32 | words.dictionary_encode().indices.to_numpy()
    starts, ends, periods = find_maximal_runs(symbols, rule)

    repeat_start_counts = np.bincount(starts + periods, minlength=len(words) + 1)
    keep_mask = (
        np.cumsum(repeat_start_counts - np.bincount(ends, minlength=len(words) + 1))[
            :-1
        ]
        == 0
    )
    retained_words = build_list_array(
        lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    runs = pa.StructArray.from_arrays(
        [starts - offsets[text_indices[starts]], ends - starts, periods],
        ["start", "length", "period"],
    )
    columns = [
        build_list_array(np.searchsorted(starts, offsets), runs),
        pc.binary_join(retained_words, " "),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def find_maximal_runs(symbols: np.ndarray, rule: RunThresholds) -> np.ndarray:
    """Return the runs in non-negative `symbols` as three rows: starts, ends and periods."""
    index = SuffixArray(np.concatenate([[-1], symbols, [-2]]))
    occurrences = WaveletTree(index.order)
    candidates = [np.empty((2, 0), np.int64)]
    for level, blocks in enumerate(index.blocks):
        width = 1 << level
        periods = range(rule.first_period(width), rule.first_period(2 * width))
        for offset in range(0, len(periods), width):
            candidates += _iter_candidate_periods(
                index, occurrences, blocks, periods[offset:][:width]
            )

    positions, periods = np.concatenate(candidates, axis=1)
    starts, ends = _find_periodic_spans(index, positions, periods)
    runs = np.stack([starts - 1, ends - 1, periods])[
        :, ends - starts >= rule.shortest_run(periods)
    ]
    # Deduplicate by span, since multiples of a run's period give the same span. If two runs share
    # a start, the one with the longer period is longer.
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]


def _iter_candidate_periods(
    index: SuffixArray, occurrences: WaveletTree, blocks: RepeatedBlocks, window: range
) -> Iterator[np.ndarray]:
    """Yield two-row arrays of block starts and their candidate run periods for `window`."""
    starts, lows, highs = blocks
    first = occurrences.successor(lows, highs, starts + window.start)
    in_window = first < np.minimum(starts + window.stop, occurrences.size)
    starts = starts[in_window]
    first = first[in_window]
    yield np.stack([starts, first - starts])

    second = occurrences.successor(lows[in_window], highs[in_window], first + 1)
    in_window = second < np.minimum(starts + window.stop, occurrences.size)
    if not in_window.any():
        return
    starts = starts[in_window]
    first = first[in_window]
    second = second[in_window]
    yield np.stack([starts, second - starts])

    # The progression's step is a shorter period of the block. A longer period must align a boundary
    # of that periodic span around the block with the matching boundary around the progression.
    step = second - first
    block_span = _find_periodic_spans(index, starts, step)
    copies_span = _find_periodic_spans(index, first, step)
    for block_boundary, copies_boundary in zip(block_span, copies_span, strict=True):
        period = copies_boundary - block_boundary
        in_bounds = (period >= window.start) & (starts + period < occurrences.size)
        yield np.stack([starts, period])[:, in_bounds]


def _find_periodic_spans(
    index: SuffixArray, positions: np.ndarray, periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the maximal periodic span for each position and period."""
    shifted = positions + periods
    before = index.common_before(positions, shifted)
    after = index.common_after(positions, shifted)
    return positions - before, shifted + after
