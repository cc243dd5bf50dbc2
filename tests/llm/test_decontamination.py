import random
from collections import Counter
from itertools import compress

import numpy as np
import pytest

from creaseline.llm.decontamination import (
    BenchmarkBlock,
    LeakRule,
    ShingleBloomFilter,
    Shingles,
    decontaminate,
    find_leaks,
)
from creaseline.llm.queries import benchmark_leaks
from creaseline.llm.simhash import HammingIndex
from creaseline.runtime import create_local_df
from tests.llm import corpus
from tests.support import read_input_records, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


def simhash(words: list[str]) -> np.ndarray:
    shingles = Shingles([" ".join(words).encode()], 3)
    bits = shingles.hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return 2 * shingles.weights @ bits.astype(int) > shingles.weights.sum()


def similarity(left: list[str], right: list[str]) -> float:
    def sum_weights(shingles: Counter) -> int:
        return sum(
            len(word.encode()) for shingle in shingles.elements() for word in shingle
        )

    a, b = (
        Counter(zip(words, words[1:], words[2:], strict=False))
        for words in (left, right)
    )
    return sum_weights(a & b) / sum_weights(a | b)


def brute_force_leaks(
    words: list[str], items: list[list[str]], rule: LeakRule
) -> list[tuple]:
    leaks = []
    for item_id, item in enumerate(items):
        matches = []
        for start in range(max(len(words) - len(item), 0) + 1):
            window = words[start : start + len(item)]
            if (score := similarity(window, item)) >= rule.similarity:
                distance = int((simhash(window) != simhash(item)).sum())
                if distance <= rule.radius:
                    matches.append(
                        (item_id, score, distance, start, start + len(window))
                    )
        leaks += sorted(matches, key=lambda leak: -leak[1])[:1]
    return leaks


@pytest.mark.parametrize("radius", [0, 5, 17, 22])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + n % 2))
        for n in range(400)
    ]
    queries = [rng.choice(fingerprints) ^ mask for mask in flip_masks]
    index = HammingIndex(np.array(fingerprints, np.uint64), radius)
    actual = np.column_stack(index.within_radius(np.array(queries, np.uint64))).tolist()
    assert actual == [
        [query_idx, fingerprint_idx, distance]
        for query_idx, query in enumerate(queries)
        for fingerprint_idx, fingerprint in enumerate(fingerprints)
        if (distance := (query ^ fingerprint).bit_count()) <= radius
    ]


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(radius=11, similarity=0.4)])
def test_window_pruning_and_bloom_filter_have_no_false_negatives(rule):
    rng = random.Random(1)
    items = [corpus.random_words(rng, size) for size in (3, 9, 20, 20, 20, 41)] + [
        ["la", "le"] * 6
    ]
    items.append(items[2][:14] + corpus.random_words(rng, 6))
    docs = [
        corpus.random_words(rng, rng.choice([0, 0, 15]))
        + corpus.apply_random_edits(rng, rng.choice(items), rng.randint(0, 3))
        * rng.randint(0, 2)
        + corpus.random_words(rng, rng.choice([0, 15]))
        for _ in range(120)
    ]
    block = BenchmarkBlock(
        list(range(len(items))), [" ".join(i).encode() for i in items], rule
    )
    actual = block.search([" ".join(words).encode() for words in docs])
    expected = [brute_force_leaks(words, items, rule) for words in docs]
    assert list(map(sorted, actual)) == expected and sum(map(bool, expected)) > 40

    bloom_filter = ShingleBloomFilter(
        ([" ".join(item).encode()] for item in items), 4096, rule
    )
    candidate_mask = bloom_filter.suspects([" ".join(words).encode() for words in docs])
    assert all(compress(candidate_mask, expected)) and candidate_mask.count(False) > 25


def test_finds_items_in_scripts_without_spaces():
    # Both sentences are synthetic test data.
    items = ["这条河流经哪座古城，桥是哪一年建成的？", "แม่น้ำสายใดไหลผ่านเมืองเก่า"]
    docs = [
        items[0],
        f"请回答：{items[0].replace('，', ', ')}谢谢",
        f"ถาม{items[1]}",
        "这条河很长。",
    ]
    block = BenchmarkBlock([0, 1], [item.encode() for item in items], LeakRule())
    actual = block.search([text.encode() for text in docs])
    assert [[leak[:2] for leak in leaks] for leaks in actual] == [
        [(0, 1)],
        [(0, 1)],
        [(1, 1)],
        [],
    ]


def test_flags_exactly_the_sample_documents_quoting_benchmark_items(spark, data_dir):
    expected = [
        (doc["doc_id"], item["item_id"])
        for item in read_input_records(data_dir, "benchmark")
        for doc in read_input_records(data_dir, "documents")
        if item["text"] in doc["text"]
    ]
    actual = collect_sorted_tuples(
        benchmark_leaks(spark, data_dir), "doc_id", "item_id"
    )
    assert expected and actual == sorted(expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_handles_edge_case_rows(spark, block_bytes):
    # Both questions are synthetic test data.
    first = (
        "Which river runs through the old town, and in what year was its bridge built?"
    )
    second = "Émile has three apples and gives two away; how many are left?"
    items = [(1, first), (1, first), (None, second), (3, None), (4, "the old"), (5, "")]
    benchmark = corpus.with_edge_case_columns(
        create_local_df(spark, items, BENCHMARK_SCHEMA), "doc_id"
    )
    clean = [
        (None, "the old town"),
        (1, None),
        (2, ""),
        (3, first[:30]),
        (3, first[:30]),
    ]
    contaminated = [
        (4, "word " * 300_000 + first),
        (5, f"{first} {first}"),
        (5, f"{first} {first}"),
    ]
    contaminated += [(None, f"“{second.upper()}”".replace(" ", " \n"))]
    docs = corpus.with_edge_case_columns(
        corpus.texts(spark, clean + contaminated), "leaks", "item_id"
    )

    assert collect_sorted_tuples(
        find_leaks(docs, benchmark, block_bytes=block_bytes)
    ) == [
        (None, None, 1.0, 0, 0, 12),
        (4, 1, 1.0, 0, 300_000, 300_015),
        (5, 1, 1.0, 0, 0, 15),
    ]
    decontaminated = decontaminate(docs, benchmark, block_bytes=block_bytes)
    assert (
        decontaminated.columns == docs.columns
        and collect_sorted_tuples(decontaminated, "doc_id", "text") == clean
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    docs = corpus.texts(spark, [(1, "a b c")])
    items = create_local_df(spark, [(1, "a b c")], BENCHMARK_SCHEMA)
    assert collect_sorted_tuples(find_leaks(docs.limit(0), items)) == []
    assert collect_sorted_tuples(decontaminate(docs, items.limit(0))) == [(1, "a b c")]
