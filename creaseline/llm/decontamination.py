"""Detect exact and near-duplicate copies of benchmark items in training documents.

Documents are scanned with a sliding window for each item length. Each window's SimHash is looked up
among the fingerprints of the items of that length, and each candidate pair is verified by the
weighted Jaccard similarity of its shingles. A shingle's weight is the byte length of its words,
which down-weights runs of short, common words. Windows with too few benchmark shingles to pass
verification are pruned before hashing, which does not affect the results.

The documents are never shuffled. The benchmark is sent to the executors in bounded-size blocks, and
each block requires one scan. With multiple blocks, the corpus is therefore prefiltered once with a
Bloom filter of all benchmark shingles, and the per-block scans read only the candidate documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from creaseline.llm.batches import map_texts
from creaseline.llm.packing import pack_row, unpack_rows
from creaseline.llm.simhash import HammingIndex, compute_fingerprints
from creaseline.llm.words import PUNCTUATION_SPLIT_TABLE, hash_ngrams, split_words
from creaseline.runtime import checkpoint, scratch_table

LEAKS_SCHEMA = "array<struct<item_id: long, similarity: double, distance: int, start: long, end: long>>"

BLOCK_BYTES = 4 << 20

# Unicode ranges for Latin-1 symbols and for general, CJK and full-width punctuation.
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
# Scripts written without spaces. Each character is tokenised as a separate word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_MAX_BLOOM_FILTER_BYTES = 64 << 20
_SHINGLE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class LeakRule:
    """Match thresholds: the maximum Hamming distance (`radius`) and the minimum `similarity`.

    Exact copies have distance 0. With the defaults, a window with similarity 0.75 falls within the
    radius 98% of the time, and overlapping windows improve recall further.
    """

    shingle_words: int = 3
    radius: int = 17
    similarity: float = 0.6


class Shingles:
    """Weighted shingles for a batch of texts, ignoring case and punctuation."""

    def __init__(self, texts: list[bytes], shingle_words: int):
        lowercased = pc.utf8_lower(pa.array(texts, pa.large_string()))
        normalized = pc.replace_substring_regex(
            lowercased, _UNICODE_PUNCTUATION_PATTERN, " "
        )
        segmented = pc.replace_substring_regex(
            normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 "
        ).cast(pa.large_binary())
        words = split_words(segmented.to_pylist(), PUNCTUATION_SPLIT_TABLE)
        self.counts = np.maximum(words.counts - shingle_words + 1, 0)
        self.offsets = lengths_to_offsets(self.counts)
        starts = concat_ranges(words.offsets[:-1], self.counts)
        cumulative_weights = lengths_to_offsets(words.lengths)
        self.hashes = hash_ngrams(words.hashes, shingle_words)[starts]
        self.weights = (
            cumulative_weights[starts + shingle_words] - cumulative_weights[starts]
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


class ItemSizeBucket:
    """An index of the items with `size` shingles, matched against windows of the same size."""

    def __init__(
        self, item_ids: np.ndarray, item_shingles: Shingles, size: int, rule: LeakRule
    ):
        item_idx = np.flatnonzero(item_shingles.counts == size)
        starts = item_shingles.offsets[item_idx]
        shingle_idx = concat_ranges(starts, item_shingles.counts[item_idx])
        self._ids = item_ids[item_idx]
        self._size = size
        self._rule = rule
        self._weights = item_shingles.weights[shingle_idx].reshape(-1, size).sum(axis=1)
        self._terms = HashIndex(item_shingles.hashes[shingle_idx])
        positions, term_idx = self._terms.find(item_shingles.hashes[shingle_idx])
        keys = positions // size * len(self._terms) + term_idx
        self._item_terms, self._repeats = np.unique(keys, return_counts=True)
        fingerprints = compute_fingerprints(
            item_shingles.hashes, item_shingles.weights, starts, starts + size
        )
        self._index = HammingIndex(fingerprints, rule.radius)

    def leaks(self, shingles: Shingles, vocab_hits: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, item id, similarity, distance, start, end) matches in text order."""
        all_starts, all_ends = self._windows(
            shingles, vocab_hits[self._terms.find(shingles.hashes[vocab_hits])[0]]
        )
        batch_size = _SHINGLE_BATCH_SIZE // max(self._size, len(self._ids), 64) + 1
        for i in range(0, len(all_starts), batch_size):
            starts = all_starts[i : i + batch_size]
            ends = all_ends[i : i + batch_size]
            fingerprints = compute_fingerprints(
                shingles.hashes, shingles.weights, starts, ends
            )
            candidates = self._index.within_radius(fingerprints)
            for j in range(0, len(candidates[0]), batch_size):
                window_idx, item_idx, distance = (
                    column[j : j + batch_size] for column in candidates
                )
                similarity = self._similarity(
                    shingles, starts[window_idx], ends[window_idx], item_idx
                )
                text_idx = shingles.text_of(starts[window_idx])
                start = starts[window_idx] - shingles.offsets[text_idx]
                end = (
                    ends[window_idx]
                    - shingles.offsets[text_idx]
                    + self._rule.shingle_words
                    - 1
                )
                is_match = similarity >= self._rule.similarity
                columns = (
                    text_idx,
                    self._ids[item_idx],
                    similarity,
                    distance,
                    start,
                    end,
                )
                yield from zip(
                    *(column[is_match].tolist() for column in columns), strict=True
                )

    def _windows(
        self, shingles: Shingles, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of windows with enough hit weight to match the lowest-weight item.

        `hits` are the positions of shingles that occur in this bucket's items. Each window is
        generated from its first hit. A text shorter than the items is treated as a single window.
        """
        cumulative_weights = lengths_to_offsets(shingles.weights[hits])
        min_weight = np.floor(self._rule.similarity * self._weights.min())

        def meets_min_weight(first_hit: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return (
                cumulative_weights[np.searchsorted(hits, ends)]
                - cumulative_weights[first_hit]
                >= min_weight
            )

        first_hit_idx = np.flatnonzero(
            meets_min_weight(np.arange(len(hits)), hits + self._size)
        )
        if not len(first_hit_idx):
            return first_hit_idx, first_hit_idx
        text_idx = shingles.text_of(hits[first_hit_idx])
        after_previous_hit = np.append(0, hits + 1)[first_hit_idx]
        min_starts = np.maximum.reduce(
            [
                hits[first_hit_idx] - self._size + 1,
                after_previous_hit,
                shingles.offsets[text_idx],
            ]
        )
        window_counts = hits[first_hit_idx] - min_starts + 1
        starts = concat_ranges(min_starts, window_counts)
        text_idx = np.repeat(text_idx, window_counts)
        ends = np.minimum(starts + self._size, shingles.offsets[text_idx + 1])
        is_full_length = ends - starts == np.minimum(
            self._size, shingles.counts[text_idx]
        )
        is_candidate = is_full_length & meets_min_weight(
            np.repeat(first_hit_idx, window_counts), ends
        )
        return starts[is_candidate], ends[is_candidate]

    def _similarity(
        self,
        shingles: Shingles,
        starts: np.ndarray,
        ends: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted multiset Jaccard similarity of each window-item pair."""
        positions = concat_ranges(starts, ends - starts)
        parent_idx = get_parent_indices(ends - starts)
        weights = shingles.weights[positions]
        hits, term_idx = self._terms.find(shingles.hashes[positions])
        keys, first_idx, term_counts = np.unique(
            parent_idx[hits] * len(self._terms) + term_idx,
            return_index=True,
            return_counts=True,
        )
        pair_idx, term_idx = np.divmod(keys, len(self._terms))
        lookup_keys = item_idx[pair_idx] * len(self._terms) + term_idx
        lookup_idx = np.minimum(
            np.searchsorted(self._item_terms, lookup_keys), len(self._item_terms) - 1
        )
        shared_counts = np.minimum(term_counts, self._repeats[lookup_idx]) * (
            self._item_terms[lookup_idx] == lookup_keys
        )
        intersection = np.bincount(
            pair_idx, shared_counts * weights[hits[first_idx]], len(item_idx)
        )
        return intersection / (
            np.bincount(parent_idx, weights) + self._weights[item_idx] - intersection
        )


class BenchmarkBlock:
    """A block of benchmark items, bucketed by shingle count."""

    def __init__(self, item_ids: list[int | None], texts: list[bytes], rule: LeakRule):
        item_shingles = Shingles(texts, rule.shingle_words)
        ids = np.array(item_ids, object)
        self._rule = rule
        self._vocabulary = HashIndex(item_shingles.hashes)
        sizes = np.unique(item_shingles.counts[item_shingles.counts > 0]).tolist()
        self._by_size = [
            ItemSizeBucket(ids, item_shingles, size, rule) for size in sizes
        ]

    def search(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return the most similar matching window per text and item, keeping the first on ties."""
        shingles = Shingles(texts, self._rule.shingle_words)
        vocab_hits, _ = self._vocabulary.find(shingles.hashes)
        best_matches = [{} for _ in texts]
        for bucket in self._by_size:
            for text_idx, item_id, similarity, *details in bucket.leaks(
                shingles, vocab_hits
            ):
                if (
                    item_id not in best_matches[text_idx]
                    or similarity > best_matches[text_idx][item_id][1]
                ):
                    best_matches[text_idx][item_id] = (item_id, similarity, *details)
        return [list(matches.values()) for matches in best_matches]


class ShingleBloomFilter:
    """A Bloom filter of all item shingles that rules out most texts, with no false negatives."""

    def __init__(self, blocks: Iterable[list[bytes]], size: int, rule: LeakRule):
        self._bits = np.zeros(size, np.uint8)
        self._rule = rule
        self._fewest = np.inf
        for shingles in (Shingles(texts, rule.shingle_words) for texts in blocks):
            np.bitwise_or.at(self._bits, *self._probes(shingles.hashes))
            self._fewest = min(
                [self._fewest, *shingles.counts[shingles.counts > 0].tolist()]
            )

    def suspects(self, texts: list[bytes]) -> list[bool]:
        """Flag texts with enough hit weight in any span at least as long as the shortest item."""
        shingles = Shingles(texts, self._rule.shingle_words)
        byte_idx, masks = self._probes(shingles.hashes)
        scores = shingles.weights * (
            (self._bits[byte_idx] & masks == masks) - self._rule.similarity
        )
        return list(map(self._breaks_even, np.split(scores, shingles.offsets[1:-1])))

    def _breaks_even(self, scores: np.ndarray) -> bool:
        prefix_sums = np.append(0, scores.cumsum())
        min_length = min(self._fewest, len(scores))
        running_min = np.minimum.accumulate(prefix_sums)
        return bool(
            min_length
            and (prefix_sums[min_length:] - running_min[:-min_length]).max() > -0.01
        )

    def _probes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's byte index in the filter and the mask of its two bits in that byte."""
        masks = 1 << (hashes >> 61) | 1 << (hashes >> 58 & 7)
        return hashes % len(self._bits), masks.astype(np.uint8)


class Benchmark:
    """Deduplicated benchmark items, collected in `blocks` of about `block_bytes`, one at a time."""

    def __init__(self, items_df: DataFrame, rule: LeakRule, block_bytes: int):
        items_df = items_df.select(
            F.col("item_id").cast("long"),
            _utf8_text_column().cast("binary").alias("text"),
        )
        self._items = checkpoint(items_df.filter("text IS NOT NULL").distinct())
        self._rule = rule
        self._bytes = self._items.agg(F.sum(F.length("text"))).first()[0] or 0
        self.blocks = self._bytes // block_bytes + 1

    def searches(self) -> Iterator[Column]:
        """Yield one expression per block that finds its leaks in the `text` column."""
        for ids, texts in self._fetch():
            yield map_texts(
                _utf8_text_column(),
                BenchmarkBlock(ids, texts, self._rule).search,
                LEAKS_SCHEMA,
            )

    def suspicion(self) -> Column:
        """Return a Bloom filter predicate that is true where `text` needs a full search."""
        filter_bytes = min(self._bytes, _MAX_BLOOM_FILTER_BYTES)
        bloom_filter = ShingleBloomFilter(
            (texts for _, texts in self._fetch()), filter_bytes, self._rule
        )
        return map_texts(_utf8_text_column(), bloom_filter.suspects, "boolean")

    def _fetch(self) -> Iterator[tuple[list, list]]:
        block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(self.blocks))
        for block_idx in range(self.blocks):
            block_items = self._items.filter(block_col == block_idx).toArrow()
            yield block_items["item_id"].to_pylist(), block_items["text"].to_pylist()


def _utf8_text_column() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per `doc_id` and `item_id` where the item matches anywhere in `text`.

    Each row describes the best window: its `similarity`, its Hamming `distance`, and its `start`
    and exclusive `end` as zero-based word offsets. On either side, texts that are null or shorter
    than one shingle never match. Null ids are preserved, duplicate rows are reported once, and
    other columns are ignored. The result is empty if either input is empty.
    """
    benchmark = Benchmark(benchmark_df, rule, block_bytes)
    leaks_df = None
    if benchmark.blocks > 1:
        docs_df = scratch_table(
            docs_df.select("doc_id", "text").filter(benchmark.suspicion()), "suspects"
        )
    for leaks_col in benchmark.searches():
        block_leaks_df = docs_df.select("doc_id", leaks_col.alias("leaks")).select(
            "doc_id", F.inline("leaks")
        )
        leaks_df = (
            block_leaks_df
            if leaks_df is None
            else checkpoint(leaks_df).union(block_leaks_df)
        )
    match_struct = F.struct("similarity", "distance", "start", "end")
    sort_key = F.struct(-F.col("similarity"), "start", "end", "distance")
    best_matches_df = leaks_df.groupBy("doc_id", "item_id").agg(
        F.min_by(match_struct, sort_key).alias("window")
    )
    return best_matches_df.select("doc_id", "item_id", "window.*")


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows whose own `text` contains a leak as defined by `find_leaks`. Keeps all columns."""
    benchmark = Benchmark(benchmark_df, rule, block_bytes)
    clean_df = docs_df.limit(0)
    if benchmark.blocks > 1:
        flagged_df = scratch_table(
            docs_df.select(pack_row(), benchmark.suspicion().alias("suspect")), "marked"
        )
        docs_df = unpack_rows(flagged_df.filter("suspect"))
        clean_df = unpack_rows(flagged_df.filter("NOT suspect"))
    for block_idx, leaks_col in enumerate(benchmark.searches()):
        docs_df = (scratch_table(docs_df, "suspects") if block_idx else docs_df).filter(
            F.size(leaks_col) == 0
        )
    return docs_df.union(clean_df)
