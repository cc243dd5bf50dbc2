"""Detect license phrases and edited license texts in documents, in one pass without a shuffle."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.arrays import HashIndex
from creaseline.llm.batches import map_texts
from creaseline.llm.license_templates import TEMPLATES, LicenseTemplate
from creaseline.llm.suffix_automaton import SuffixAutomaton
from creaseline.llm.words import PUNCTUATION_SPLIT_TABLE, split_words

SCAN_RESULT_SCHEMA = """struct<
    n_words: long,
    spans: array<struct<start: long, end: long, template: int, label: string, coverage: double>>
>"""

# Limit on the total word count of all templates, because the automaton is serialized to every task.
MAX_TEMPLATE_WORDS = 200_000


class LicenseSpan(NamedTuple):
    start: int
    end: int
    template: int
    label: str
    coverage: float


class TemplateMatch(NamedTuple):
    """A word sequence shared by a text and a template, located by its end offset in each."""

    end: int
    template_end: int
    length: int


def chain_matches(
    matches: Sequence[TemplateMatch], max_gap: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the best chain ending at each match, as (covered words, start, end) in the text.

    A chain advances in both text and template and skips at most `max_gap` words of the text at a
    time. `matches` must be sorted by end offset.
    """
    best_chains: list[tuple[int, int]] = []
    for index, match in enumerate(matches):
        chain = match.length, match.end - match.length
        for prev_index in reversed(range(index)):
            advance = match.end - matches[prev_index].end
            if advance - match.length > max_gap:
                break
            gain = min(
                match.length,
                advance,
                match.template_end - matches[prev_index].template_end,
            )
            if gain > 0:
                chain = max(
                    chain,
                    (best_chains[prev_index][0] + gain, best_chains[prev_index][1]),
                )
        best_chains.append(chain)
        yield *chain, match.end


class LicenseScanner:
    """Match texts against a suffix automaton of all templates and convert the matches to spans."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        words = split_words(
            [template.text.encode() for template in templates], PUNCTUATION_SPLIT_TABLE
        )
        if not words.counts.all() or len(words.hashes) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"templates need a word each, and at most {MAX_TEMPLATE_WORDS} in all"
            )
        self._templates = templates
        self._sizes = words.counts.tolist()
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._shortest = min([min_match, *self._sizes])
        self._vocabulary = HashIndex(words.hashes)
        tokens = self._vocabulary.find(words.hashes)[1].tolist()
        self._automaton = SuffixAutomaton(
            [tokens[start:end] for start, end in pairwise(words.offsets)]
        )

    def scan(self, texts: list[bytes]) -> list[tuple[int, list[LicenseSpan]]]:
        """Return the word count and license spans of each text.

        An out-of-vocabulary word resets the automaton, so it is only run on sequences of known
        words that are long enough to contain a match.
        """
        words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
        positions, tokens = self._vocabulary.find(words.hashes)
        text_ids = words.text_of(positions)
        run_bounds = np.flatnonzero(
            np.diff(positions + text_ids, prepend=-2, append=-2) != 1
        )
        long_runs = np.flatnonzero(np.diff(run_bounds) >= self._shortest)
        starts = run_bounds[long_runs]
        ends = run_bounds[long_runs + 1]
        word_offsets = positions[starts] - words.offsets[text_ids[starts]]
        runs = [[] for _ in texts]
        for text_id, offset, start, end in np.column_stack(
            [text_ids[starts], word_offsets, starts, ends]
        ).tolist():
            runs[text_id].append((offset, tokens[start:end].tolist()))
        return list(zip(words.counts.tolist(), map(self._spans, runs), strict=True))

    def _spans(self, runs: list[tuple[int, list[int]]]) -> list[LicenseSpan]:
        phrase_spans, matches = [], defaultdict(list)
        for start, tokens in runs:
            statistics = [*self._automaton.matching_statistics(tokens), (0, 0)]
            for end, ((state, length), next_match) in enumerate(
                pairwise(statistics), start + 1
            ):
                if length < self._shortest:
                    continue
                for template_id in self._automaton.wholes[state]:
                    template = self._templates[template_id]
                    size = self._sizes[template_id]
                    if template.is_phrase and size <= length:
                        phrase_spans.append(
                            LicenseSpan(
                                end - size, end, template_id, template.label, 1.0
                            )
                        )
                if length >= max(self._min_match, next_match[1]):
                    for template_id, template_end in self._automaton.ends[state]:
                        if not self._templates[template_id].is_phrase:
                            matches[template_id].append(
                                TemplateMatch(end, template_end, length)
                            )
        return sorted([*phrase_spans, *self._covered_templates(matches)])

    def _covered_templates(
        self, matches: dict[int, list[TemplateMatch]]
    ) -> Iterator[LicenseSpan]:
        """Yield spans for the match chains that reach the minimum template coverage.

        Among overlapping chains, keep the one covering the most words; ties go to the shorter template.
        """
        candidates = [
            (
                covered_words,
                LicenseSpan(
                    start,
                    end,
                    template_id,
                    self._templates[template_id].label,
                    coverage,
                ),
            )
            for template_id, template_matches in matches.items()
            for covered_words, start, end in chain_matches(
                template_matches, self._max_gap
            )
            if (coverage := covered_words / max(self._sizes[template_id], end - start))
            >= self._min_coverage
        ]
        used_positions: set[int] = set()
        candidates.sort(key=lambda chain: (-chain[1].coverage, chain[1]))
        for _, span in sorted(
            candidates, key=lambda chain: (-chain[0], self._sizes[chain[1].template])
        ):
            if used_positions.isdisjoint(range(span.start, span.end)):
                used_positions.update(range(span.start, span.end))
                yield span


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add a `licenses` struct with the `n_words` of the full `text` and the `spans` matching templates.

    Text is split on non-alphanumeric ASCII characters, with A-Z lowercased. Each span has zero-based
    word offsets `start` and `end` (exclusive), the `template` index into `templates`, its `label`,
    and the matched fraction of the template as `coverage`. Every occurrence of a phrase is a span.
    For other templates, matches of at least `min_match` words are chained across gaps of up to
    `max_gap` words and must reach `min_coverage`. Inserted words that make a span longer than its
    template also lower the coverage.

    Null and empty texts have no words and no spans. Rows are scanned independently, including
    duplicates. Columns are preserved, but an existing `licenses` is replaced.
    """
    scanner = LicenseScanner(templates, min_match, max_gap, min_coverage)
    return docs.withColumn(
        "licenses", map_texts(F.col("text"), scanner.scan, SCAN_RESULT_SCHEMA)
    )
