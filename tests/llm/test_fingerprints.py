import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from creaseline.llm.fingerprints import (
    SAMPLE_BITS,
    NUM_SAMPLES,
    fingerprint_documents,
    estimate_jaccard_similarity,
    signature_to_hex,
    compute_weighted_signatures,
)
from creaseline.runtime import create_local_df
from tests.llm.corpus import (
    unsigned_xxhash64,
    random_words,
    texts,
    with_edge_case_columns,
)
from tests.support import physical_plan, collect_sorted_tuples


def reference_signature(text: str | None) -> list[int]:
    """Run consistent weighted sampling as published, scoring every term for every sample."""

    def score_term(word: str, weight: int, sample: int) -> tuple[float, int]:
        term_hash = unsigned_xxhash64(
            0, 4, seed=unsigned_xxhash64(xxhash.xxh64_intdigest(word.encode(), 42))
        )
        bits = unsigned_xxhash64(term_hash ^ sample)
        u1, u2, u3 = (
            ((n >> 12) + 0.5) / 2**52
            for n in (bits, unsigned_xxhash64(bits), unsigned_xxhash64(~bits))
        )
        c = -math.log(u1 * u2)
        r = -math.log(u3 * -math.log(u1) / c)
        b = -math.log(u3) / r
        t = math.floor(math.log(weight) / r + b)
        return c / math.exp(r * (t - b + 1)), (term_hash ^ t) % (1 << SAMPLE_BITS)

    counts = Counter((text or "").lower().split()).items()
    return [
        min(score_term(*count, sample) for count in counts)[1]
        for sample in range(NUM_SAMPLES)
        if counts
    ]


def test_signatures_match_reference_implementation(spark):
    rng = random.Random(1)
    doc_texts = [
        " ".join(random_words(rng, num_words)) for num_words in (1, 2, 9, 60, 400, 3000)
    ]
    doc_texts += [
        "la " * 50_000 + "end",
        "La\tla\nLA  end ",
        None,
        "",
        " \n",
        doc_texts[3],
    ]
    rows = [
        *enumerate(doc_texts),
        (3, doc_texts[3]),
        (3, "another text"),
        (None, "no id"),
    ]
    docs = with_edge_case_columns(
        texts(spark, rows), "words", "terms", "sample", "signature", "key_0"
    )
    signatures = fingerprint_documents(docs)
    plan = physical_plan(signatures)
    assert "Python" not in plan and plan.count(") Exchange") == 1
    expected = {(doc_id, tuple(reference_signature(text))) for doc_id, text in rows}
    assert Counter(
        (doc_id, tuple(signature))
        for doc_id, signature in collect_sorted_tuples(signatures)
    ) == Counter(expected)


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    weight_pairs = [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([5, 1, 2, 40], [1, 1, 7, 25]),
        ([1e-9, 3e-9, 0, 2e-9], [2e-9, 3e-9, 1e-9, 1e-9]),
        ([0.3, 1, 1.5, 0.9], [1, 0.8, 1, 0.9]),
        ([3] * 200, [1] * 200),
    ]
    rows = [
        (
            case,
            trial,
            side,
            [(f"{trial}/{n}", float(weight)) for n, weight in enumerate(weights)],
        )
        for case, pair in enumerate(weight_pairs)
        for trial in range(150)
        for side, weights in enumerate(pair)
    ]
    rows += [(-1, 0, 0, None), (-1, 0, 1, [("a", None), ("b", -1.0), (None, math.nan)])]
    schema = "sample int, trial int, side int, terms array<struct<term: string, weight: double>>"
    signatures = compute_weighted_signatures(
        create_local_df(spark, rows, schema), ["sample", "trial", "side"]
    )
    pairs = signatures.groupBy("sample", "trial").agg(
        F.collect_list("signature").alias("pair")
    )
    rates = pairs.groupBy("sample").agg(
        F.avg(estimate_jaccard_similarity(F.col("pair")[0], F.col("pair")[1]))
    )
    similarities = [
        sum(map(min, *pair)) / sum(map(max, *pair)) for pair in weight_pairs
    ]
    assert [rate for _, rate in collect_sorted_tuples(rates)] == pytest.approx(
        [1, *similarities], abs=0.02
    )


def test_signature_similarity_and_hex_encoding(spark):
    rows = [([1, 255], [1, 2]), ([], [3]), ([], [])]
    pairs = create_local_df(spark, rows, "a array<int>, b array<int>")
    a = F.col("a")
    actual = collect_sorted_tuples(
        pairs.select(signature_to_hex(a), estimate_jaccard_similarity(a, F.col("b")))
    )
    assert actual == [("", 0.0), ("", 1.0), ("0000010000ff", 0.5)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(fingerprint_documents(texts(spark, []), samples=2)) == []
    )
