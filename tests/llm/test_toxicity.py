import random
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creaseline.llm import toxicity
from creaseline.llm.queries import is_held_out, read_corpus_table, toxicity_scores
from creaseline.llm.toxicity import ToxicityModel
from creaseline.llm.toxicity_features import (
    FEATURES,
    INSULTS,
    SECOND_PERSON,
    Lexicon,
    TokenizedTexts,
)
from creaseline.runtime import create_local_df
from tests.llm import corpus
from tests.support import assert_same_records, records, collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, toxic int"
# These insults, obfuscated variants and learned terms are synthetic test data.
WORDS = "You du idiot MORON st*pid l0ser a calm sooo grolch meh ! ?, 1".split()
EVIDENCE = {"grolch": 0.8, "meh": 0.4}


def reference_features(text: str) -> dict[str, float]:
    leet_pattern = re.compile(r"(?<=[a-zA-Z])[013457@$!*](?=[a-zA-Z])")
    normalized = leet_pattern.sub(
        lambda match: match[0].translate(str.maketrans("@$!*", "asiu")), text
    )
    words = re.findall(
        "[a-z0-9]+", normalized.lower().translate(str.maketrans("013457", "oieast"))
    )
    evidence = [EVIDENCE.get(word, 0) for word in words]
    insult_positions = {
        pos for pos, word in enumerate(words) if word in INSULTS.split()
    }
    pronoun_positions = {
        pos for pos, word in enumerate(words) if word in SECOND_PERSON.split()
    }
    strong_positions = {pos for pos, weight in enumerate(evidence) if weight >= 0.55}
    proximities = [
        1 / abs(i - j)
        for i in insult_positions | strong_positions
        for j in pronoun_positions
    ]
    n_words = max(len(words), 1)
    n_chars = max(len(text), 1)
    return {
        "insults": len(insult_positions),
        "insult_density": len(insult_positions) / n_words,
        "strong_terms": len(strong_positions),
        "strong_term_density": len(strong_positions) / n_words,
        "evidence_density": sum(weight**4 for weight in evidence) / n_words,
        "top_evidence": max(evidence, default=0),
        "flagged": len(insult_positions | strong_positions),
        "flagged_density": len(insult_positions | strong_positions) / n_words,
        "second_person_density": len(pronoun_positions) / n_words,
        "second_person_proximity": max(proximities, default=0),
        "capital_rate": sum(map(str.isupper, text)) / n_chars,
        "punctuation_rate": sum(char in string.punctuation for char in text) / n_chars,
        "exclamation_rate": sum(char in "!?" for char in text) / n_chars,
        "lookalike_rate": len(leet_pattern.findall(text)) / n_words,
        "stretch_rate": len(re.findall(r"(?=([a-zA-Z])\1\1)", text)) / n_words,
        "single_letter_rate": sum(len(word) == 1 for word in words) / n_words,
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join), min_size=1)
)
def test_features_match_reference_implementation(texts):
    hashes = TokenizedTexts([" ".join(EVIDENCE).encode()]).words.hashes
    lexicon = Lexicon(hashes, np.array(list(EVIDENCE.values())))
    for text, row in zip(
        texts, lexicon.features([text.encode() for text in texts]), strict=True
    ):
        assert dict(zip(FEATURES, row, strict=True)) == pytest.approx(
            reference_features(text)
        )


def test_features_detect_obfuscated_insults_and_respect_text_boundaries():
    # These insults are synthetic test data.
    texts = [b"YOU utter id1ot, sooo st*pid!", b"you", b"moron", b""]
    feature_matrix = Lexicon(np.empty(0, np.uint64), np.empty(0)).features(texts)
    toxic, pronoun_only, insult_only, empty = (
        dict(zip(FEATURES, row, strict=True)) for row in feature_matrix
    )
    expected = {
        "insults": 2,
        "insult_density": 2 / 5,
        "second_person_proximity": 1 / 2,
        "capital_rate": 3 / 29,
        "punctuation_rate": 3 / 29,
        "lookalike_rate": 2 / 5,
        "stretch_rate": 1 / 5,
    }
    assert {name: toxic[name] for name in expected} == expected
    assert (
        pronoun_only["second_person_density"] == 1
        and insult_only["second_person_proximity"] == 0
    )
    assert not any(empty.values())


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    labels_df = read_corpus_table(spark, input_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, input_dir).filter("held_out").join(labels_df, "doc_id")
    )
    score, predicted, toxic = np.array(
        collect_sorted_tuples(held_out_df, "score", "predicted", "toxic")
    ).T
    assert (
        np.array_equal(predicted, score >= 0.5) and 0 <= score.min() < score.max() <= 1
    )
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.01
    assert abs(score.mean() - toxic.mean()) < 0.01


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, data_dir, tmp_path
):
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_corpus_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_records(
        *(records(toxicity_scores(spark, str(path))) for path in (data_dir, tmp_path))
    )


def test_model_learns_unknown_slur_despite_edge_case_rows(spark):
    rng = random.Random(1)

    def make_text(is_toxic: bool) -> str:
        slurs = [f"grolch{suffix}" for suffix in corpus.random_words(rng, 3 * is_toxic)]
        return " ".join(slurs + corpus.random_words(rng, 40))

    rows = [(n, make_text(n % 4 == 0)) for n in range(160)]
    rows += [
        rows[0],
        (None, make_text(True)),
        (200, None),
        (201, ""),
        (202, "calm " * 400_000),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (200, 0),
    ]
    docs = corpus.with_edge_case_columns(
        corpus.texts(spark, rows), "label", "features", "score", "toxicity"
    )
    model = ToxicityModel.fit(
        docs,
        corpus.with_edge_case_columns(
            create_local_df(spark, labels, LABEL_SCHEMA), "text"
        ),
    )
    scores = dict(collect_sorted_tuples(model.score(docs), "doc_id", "toxicity"))
    assert {n for n, score in scores.items() if score >= 0.5} == {
        None,
        *range(0, 160, 4),
    }
    assert scores[200] == scores[201]
    non_toxic_df = model.drop_toxic(docs)
    assert non_toxic_df.dtypes == docs.dtypes and non_toxic_df.count() == len(rows) - 42
    assert records(model.score(docs.limit(0))) == []


def test_texts_with_shared_footer_are_all_retained_in_balanced_folds(spark):
    rng = random.Random(3)
    footer = corpus.random_words(rng, 2000)
    docs = corpus.texts(
        spark, [(n, " ".join(corpus.random_words(rng, 9) + footer)) for n in range(400)]
    )
    labels_df = create_local_df(spark, [(n, n % 2) for n in range(400)], LABEL_SCHEMA)
    examples_df = toxicity._build_training_examples(docs, labels_df, 400)
    sizes = [
        size
        for *_, size in collect_sorted_tuples(
            examples_df.groupBy("fold", "label").count()
        )
    ]
    assert sum(sizes) == 400 and len(sizes) == 8 and min(sizes) > 30
    with pytest.raises(ValueError, match="telling terms"):
        toxicity._fit_lexicons(examples_df, 10)


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)]])
def test_scores_are_zero_with_fewer_than_two_label_classes(spark, marks):
    docs = corpus.texts(spark, [(1, "one text"), (2, None)])
    model = ToxicityModel.fit(docs, create_local_df(spark, marks, LABEL_SCHEMA))
    assert collect_sorted_tuples(model.score(docs), "doc_id", "toxicity") == [
        (1, 0.0),
        (2, 0.0),
    ]


def pool_adjacent_violators(pairs: list[tuple[float, int]]) -> dict[float, float]:
    """Return the isotonic (non-decreasing least-squares) regression of labels on scores."""
    blocks = []
    for score in sorted({score for score, _ in pairs}):
        blocks.append(
            ([score], [label for pair_score, label in pairs if pair_score == score])
        )
        while len(blocks) > 1 and np.mean(blocks[-2][1]) > np.mean(blocks[-1][1]):
            scores, labels = blocks.pop()
            blocks[-1] = blocks[-1][0] + scores, blocks[-1][1] + labels
    return {score: np.mean(labels) for scores, labels in blocks for score in scores}


def test_calibration_matches_reference_isotonic_fit_on_out_of_fold_scores(
    spark, monkeypatch
):
    def fit_spy(estimator, scored_df):
        fit_inputs.append(scored_df)
        return original_fit(estimator, scored_df)

    rng = random.Random(5)
    fit_inputs = []
    original_fit = toxicity.IsotonicRegression.fit
    texts = [" ".join(rng.choices(WORDS, k=9)) for _ in range(300)]
    noisy_labels = [int(("idiot" in text) != (rng.random() < 0.2)) for text in texts]
    docs = create_local_df(spark, enumerate(texts), "doc_id long, text string")
    monkeypatch.setattr(toxicity.IsotonicRegression, "fit", fit_spy)
    model = ToxicityModel.fit(
        docs, create_local_df(spark, enumerate(noisy_labels), LABEL_SCHEMA)
    )

    actual = collect_sorted_tuples(
        model.calibration.transform(*fit_inputs), "raw", "label", "calibrated"
    )
    expected = pool_adjacent_violators([(raw, label) for raw, label, _ in actual])
    assert len(actual) == 300 and 2 < len(set(expected.values())) < len(expected)
    assert {raw: calibrated for raw, _, calibrated in actual} == pytest.approx(expected)
