import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creaseline.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from creaseline.llm.licenses import LicenseScanner, scan_licenses
from creaseline.llm.queries import license_report
from creaseline.llm.suffix_automaton import SuffixAutomaton
from tests.llm import corpus
from tests.support import assert_same_records, read_input_records, records

PHRASES = {
    "mit": b"under the mit license".split(),
    "apache-2": b"apache license version 2".split(),
    "cc-by-nc": b"cc by nc".split(),
}
NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}
TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=12)


def scan_license_spans(text: str, templates=TEMPLATES) -> list:
    return LicenseScanner(templates, 4, 12, 0.6).scan([text.encode()])[0][1]


def reference_phrase_search(doc_id: int, text: str | None) -> dict:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


@settings(deadline=None, database=None)
@given(st.lists(TOKENS, min_size=1, max_size=4), TOKENS)
def test_matching_statistics_match_brute_force(sequences, text):
    def find_end_positions(pattern: list[int]) -> list[tuple[int, int]]:
        return [
            (sequence_idx, end)
            for sequence_idx, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
            if pattern and sequence[end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), start=1):
        assert length == max(
            (n for n in range(end + 1) if find_end_positions(text[end - n : end])),
            default=0,
        )
        assert automaton.ends[state] == find_end_positions(text[end - length : end])


def test_base_phrases_match_reference_search(spark, data_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "under the",
        "MIT",
        "license",
        "apache license",
        "version 2.0",
        "CC BY",
        "-nc",
        "é",
    ]
    texts = [row["text"] for row in read_input_records(data_dir, "documents")]
    texts += [" ".join(rng.choices(fragments, k=30)) for _ in range(200)]
    texts += [None, "", "cc by", "nc", "cc_by_nc", "cc by ncé", "a cc by nc " * 50_000]
    rows = [*enumerate(texts), (None, NOTICE_TEXT_BY_LABEL["apache-2"]), (0, texts[0])]
    docs = corpus.with_edge_case_columns(
        corpus.texts(spark, rows), "licenses", "labels", "score"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report = records(license_report(spark, str(tmp_path)))
    assert {"gpl-3", "all-rights-reserved"} < {row["labels"] for row in report}
    for row in report:
        labels = row.pop("labels")
        score = row.pop("score")
        assert set(row["base_labels"].split(",")) <= {"", *labels.split(",")}
        assert 0.6 <= score <= 1 if labels else score == 0
    assert_same_records(report, [reference_phrase_search(*row) for row in rows])


@pytest.mark.parametrize("label", NOTICE_TEXT_BY_LABEL)
def test_distinguishes_notice_from_similar_licenses(label):
    spans = scan_license_spans(
        f"/* Some preface.\n{NOTICE_TEXT_BY_LABEL[label]} */ int main"
    )
    assert {(span.label, span.coverage) for span in spans} == {(label, 1.0)}


def test_inserted_word_lowers_coverage():
    (span,) = scan_license_spans(
        NOTICE_TEXT_BY_LABEL["gpl-3"].replace("GNU", "GNU Lavish")
    )
    assert span.label == "gpl-3" and 0.9 < span.coverage < 1


def test_chains_matches_across_small_edits_but_not_large_gaps():
    words = re.findall(r"\w+", NOTICE_TEXT_BY_LABEL["mit"])
    edited = [
        "first",
        *words[:15],
        "kindly",
        "and",
        "gladly",
        *words[15:30],
        *words[33:],
        "last",
    ]
    (span,) = scan_license_spans(" ".join(edited))
    assert (span.label, span.start, span.end) == ("mit", 1, len(edited) - 1)
    assert span.coverage == (len(words) - 3) / len(words)
    assert len(scan_license_spans(" ".join(words * 3))) == 3
    assert not scan_license_spans(
        " ".join([*words[:25], *["filler"] * 13, *words[25:]])
    )
    assert not scan_license_spans(" ".join([*words[25:], *words[:25]]))


def test_custom_phrases_may_overlap_and_be_single_words():
    templates = [
        LicenseTemplate("echo", "la la", is_phrase=True),
        LicenseTemplate("one", "la", is_phrase=True),
    ]
    actual = [
        (span.label, span.start)
        for span in scan_license_spans("la la la x la", templates)
    ]
    assert sorted(actual) == [
        ("echo", 0),
        ("echo", 1),
        *(("one", n) for n in (0, 1, 2, 4)),
    ]
    with pytest.raises(ValueError, match="a word each"):
        scan_license_spans("", [LicenseTemplate("blank", "...")])


def test_empty_input_returns_no_rows(spark):
    assert records(scan_licenses(corpus.texts(spark, []))) == []
