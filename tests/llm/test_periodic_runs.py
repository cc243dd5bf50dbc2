import random

import numpy as np
import pytest

from creaseline.llm.periodic_runs import (
    RunThresholds,
    find_periodic_runs,
    find_maximal_runs,
)
from creaseline.llm.text_index import SuffixArray, WaveletTree
from tests.llm.corpus import random_words, texts, with_edge_case_columns
from tests.support import physical_plan, records


def reference_runs(
    words: list, rule: RunThresholds = RunThresholds()
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by brute force over all periods and positions."""
    periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(rule.min_words, rule.min_repeats * period):
                    periods.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def reference_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def random_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate randomly truncated nested repeats whose units are usually periodic themselves."""
    if not depth:
        return [rng.randrange(3)]
    unit = [
        symbol
        for _ in range(rng.randint(1, 3))
        for symbol in random_nested_repeats(rng, depth - 1)
    ]
    unit = unit[: rng.randint(1, 70)]
    return (unit * 30)[rng.randrange(len(unit)) :][: rng.randint(1, 6 * len(unit) + 12)]


@pytest.mark.parametrize(
    "rule",
    [RunThresholds(), RunThresholds(3, 1), RunThresholds(3, 9), RunThresholds(7, 20)],
)
def test_maximal_runs_match_brute_force(rule):
    rng = random.Random(rule.min_words)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    cases = [[], fibonacci[-1], *(random_nested_repeats(rng, 3) for _ in range(300))]
    cases += [
        [2] * offset + ([0] * n + [1]) * 4
        for n in range(1, 45)
        for offset in (0, 3, 11)
    ]
    for symbols in cases:
        runs = find_maximal_runs(np.array(symbols, np.int64), rule).T.tolist()
        assert [
            (start, end - start, period) for start, end, period in runs
        ] == reference_runs(symbols, rule), symbols


def test_text_index_sorts_suffixes_and_finds_range_successors():
    rng = np.random.default_rng(0)
    symbols = np.concatenate([[-1], rng.integers(0, 2, 254), [-2]])
    order = SuffixArray(symbols).order
    assert order.tolist() == sorted(
        range(256), key=lambda start: symbols[start:].tolist()
    )
    (lows, highs), min_values = np.sort(
        rng.integers(0, 257, (2, 500)), 0
    ), rng.integers(0, 300, 500)
    expected = [
        min((value for value in order[low:high] if value >= min_value), default=256)
        for low, high, min_value in zip(lows, highs, min_values, strict=True)
    ]
    assert WaveletTree(order).successor(lows, highs, min_values).tolist() == expected


def test_adds_runs_and_collapsed_text_to_documents(spark):
    rng = random.Random(2)
    doc_texts = [
        None,
        "",
        " \t",
        "a a a",
        "a a a",
        "\na\ta  a\ra\va\fa ",
        "a A " * 4,
        "é\xa0x " * 6,
    ]
    doc_texts += [
        " ".join(random_words(rng, 9) + random_words(rng, n) * 5 + random_words(rng, 3))
        for n in range(1, 40)
    ]
    doc_texts += [" ".join(map(str, random_nested_repeats(rng, 3))) for _ in range(40)]
    docs = with_edge_case_columns(
        texts(spark, ((None, text) for text in doc_texts)), "runs", "found"
    )
    result_df = find_periodic_runs(docs)
    assert "Exchange" not in physical_plan(result_df)
    rows = records(result_df)
    assert [row["text"] for row in rows] == doc_texts and rows[0]["found"] == "mine"
    for row in rows:
        words = [word.decode() for word in (row["text"] or "").encode().split()]
        assert [tuple(run.values()) for run in row["runs"]] == reference_runs(words)
        assert row["collapsed"] == reference_collapse(words, reference_runs(words))
    assert records(find_periodic_runs(docs.limit(0))) == []


def test_long_period_repeat_is_detected_as_single_run(spark):
    unit = " ".join(map(str, range(50_000)))
    (row,) = records(
        find_periodic_runs(texts(spark, [(1, f"go {f'{unit} ' * 6}stop")]))
    )
    assert row["runs"] == [{"start": 1, "length": 300_000, "period": 50_000}]
    assert row["collapsed"] == f"go {unit} stop"
