"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The fixed insult list only covers English, so a lexicon of words and stems is also learned from the
labels. Examples are split into folds, keeping duplicates and most near-duplicates together. To
avoid label leakage, each fold's features use the lexicon fitted on the other folds, and the
calibration is fitted on out-of-fold predictions. Inference uses the lexicon fitted on all examples
and averages the per-fold ensembles.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.llm.arrays import flatten_lists, build_list_array
from creaseline.llm.batches import ddl_to_arrow_type, map_texts
from creaseline.llm.boosting import RegressionTree, fit_boosted_trees, predict_proba
from creaseline.llm.packing import pack_row, unpack_rows
from creaseline.llm.toxicity_features import FEATURES, Lexicon, extract_distinct_terms
from creaseline.llm.words import build_shingle_sets
from creaseline.operators.keyed import latest_per_key
from creaseline.runtime import checkpoint

log = logging.getLogger(__name__)

MAX_EXAMPLES = 20_000
MAX_LEXICON_TERMS = 1_000_000
FOLDS = 4
THRESHOLD = 0.5

_MIN_TOXIC_TEXTS = 2
_MIN_EVIDENCE = 0.3
# A term's evidence is the toxic fraction of the texts containing it, smoothed by this pseudocount
# of non-toxic texts.
_EVIDENCE_SMOOTHING = 2
# Weight of the raw score in the final score, to break ties within a calibration step.
_TIE_BREAK = 0.001

_TREES_SCHEMA = "array<struct<columns: array<long>, thresholds: array<double>, leaves: array<double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. With empty `ensembles`, it is untrained and scores every text as 0."""

    lexicon: Lexicon | None = None
    ensembles: Sequence[list[RegressionTree]] = ()
    calibration: IsotonicRegressionModel | None = None

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_lexicon_terms: int = MAX_LEXICON_TERMS,
        n_trees: int = 15,
    ) -> "ToxicityModel":
        """Train on the `text` of the `docs` whose `doc_id` has `toxic` 0 or 1 in `labels`.

        At most `max_examples` ids are sampled by hash, and all of them are used for training. The
        lexicon is serialised with each task, so exceeding about `max_lexicon_terms` informative
        terms raises an error; it is never truncated. An id with conflicting labels is treated as
        toxic, other label values and null ids are ignored, and duplicate rows count once. If fewer
        than two folds contain both classes, the returned model scores every text as 0.
        """
        examples = _build_training_examples(docs, labels, max_examples)
        folds = examples.groupBy("fold").agg(F.min("label") < F.max("label")).collect()
        if sum(has_both_classes for _, has_both_classes in folds) < 2:
            log.warning(
                "too few labelled texts to learn toxicity from: all scores will be 0"
            )
            return ToxicityModel()

        *fold_lexicons, lexicon = _fit_lexicons(examples, max_lexicon_terms)
        fold_dfs = (
            examples.filter(F.col("fold") == fold).withColumn(
                "features", _extract_features(fold_lexicon)
            )
            for fold, fold_lexicon in enumerate(fold_lexicons)
        )
        features_df = checkpoint(
            reduce(DataFrame.union, fold_dfs).drop("text").repartition("fold")
        )
        ensembles = _fit_fold_ensembles(features_df, n_trees)
        scored_df = checkpoint(
            features_df.select("label", _predict_out_of_fold(ensembles).alias("raw"))
        )
        calibration = IsotonicRegression(
            featuresCol="raw", predictionCol="calibrated"
        ).fit(scored_df)
        return ToxicityModel(lexicon, ensembles, calibration)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `toxicity`, the probability that the whole `text` is toxic, based on that text alone.

        Null text is scored as empty text. All rows and columns pass through without a shuffle,
        except that an existing `toxicity` column is replaced.
        """
        return unpack_rows(self._scored(docs), toxicity=F.col("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        return unpack_rows(self._scored(docs).filter(F.col("score") < threshold))

    def _scored(self, docs: DataFrame) -> DataFrame:
        if not self.ensembles:
            return docs.select(pack_row(), F.lit(0.0).alias("score"))
        raw_scores_df = docs.select(
            pack_row(),
            _predict_mean_probability(self.lexicon, self.ensembles).alias("raw"),
        )
        score = (1 - _TIE_BREAK) * F.col("calibrated") + _TIE_BREAK * F.col("raw")
        return self.calibration.transform(raw_scores_df).withColumn("score", score)


def _extract_features(lexicon: Lexicon) -> Column:
    def extract_batch(texts: list[bytes]) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(FEATURES)
        return build_list_array(offsets, lexicon.features(texts).ravel())

    return map_texts(F.col("text"), extract_batch, "array<double>")


def _to_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(features)[0].reshape(-1, len(FEATURES))


def _fit_fold_ensembles(
    features_df: DataFrame, n_trees: int
) -> list[list[RegressionTree]]:
    """Fit one ensemble per held-out fold. Rows are sorted for reproducibility across clusters."""
    trees_type = ddl_to_arrow_type(_TREES_SCHEMA)

    def fit_ensemble(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("doc_id")
        trees = fit_boosted_trees(
            _to_matrix(examples["features"]), examples["label"].to_numpy(), n_trees
        )
        ensemble = pa.array([list(map(vars, trees))], trees_type)
        return pa.table({"without": examples["without"][:1], "trees": ensemble})

    other_folds = F.array_remove(F.sequence(F.lit(0), F.lit(FOLDS - 1)), F.col("fold"))
    training_sets = features_df.withColumn("without", F.explode(other_folds)).groupBy(
        "without"
    )
    trees_by_fold = dict(
        training_sets.applyInArrow(
            fit_ensemble, f"without int, trees {_TREES_SCHEMA}"
        ).collect()
    )
    return [
        [RegressionTree(*map(np.array, tree)) for tree in trees_by_fold[fold]]
        for fold in range(FOLDS)
    ]


def _predict_out_of_fold(ensembles: Sequence[list[RegressionTree]]) -> Column:
    """Return each example's uncalibrated score from the ensemble that held out its fold."""

    @F.arrow_udf("double")
    def predict_udf(features: pa.Array, folds: pa.Array) -> pa.Array:
        scores_by_fold = [
            predict_proba(trees, _to_matrix(features)) for trees in ensembles
        ]
        return pa.array(np.choose(folds.to_numpy(), scores_by_fold))

    return predict_udf("features", "fold")


def _predict_mean_probability(
    lexicon: Lexicon, ensembles: Sequence[list[RegressionTree]]
) -> Column:
    def predict_batch(texts: list[bytes]) -> pa.Array:
        features = lexicon.features(texts)
        return pa.array(
            sum(predict_proba(trees, features) for trees in ensembles) / len(ensembles)
        )

    return map_texts(F.col("text"), predict_batch, "double")


def _compute_min_hashes(texts: list[bytes]) -> list[int]:
    """Return each text's MinHash (smallest shingle hash), which near-duplicates tend to share."""
    return [
        int(shingles[0]) if len(shingles) else 0
        for shingles in build_shingle_sets(texts, 5)
    ]


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the `text`, `label` and `fold` of at most `max_examples` labelled ids.

    Texts with the same MinHash (`family`) share a fold, unless the group exceeds half a fold. A
    group that large comes from boilerplate such as a common footer rather than from duplicates, so
    its folds are assigned by text hash instead.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").try_cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    min_hash = map_texts(F.col("text"), _compute_min_hashes, "long")
    examples = checkpoint(
        latest_per_key(examples, ["doc_id"], ["text"]).withColumn("family", min_hash)
    )
    large_groups = (
        examples.groupBy("family")
        .count()
        .filter(F.col("count") > examples.count() / (2 * FOLDS))
    )
    is_large = F.col("family").isin([row.family for row in large_groups.collect()])
    fold = F.pmod(
        F.when(is_large, F.xxhash64("text")).otherwise(F.col("family")), F.lit(FOLDS)
    )
    return examples.select("doc_id", "label", "text", fold.cast("int").alias("fold"))


def _fit_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all examples."""
    term_lists = map_texts(F.col("text"), extract_distinct_terms, "array<long>")
    terms_df = examples.select("fold", "label", term_lists.alias("terms")).select(
        "fold", "label", F.explode("terms").alias("term")
    )
    count_exprs = [
        F.struct(
            F.count_if((F.col("fold") != fold) & (F.col("label") == 1)).alias("toxic"),
            F.count_if(F.col("fold") != fold).alias("texts"),
        )
        for fold in range(FOLDS + 1)
    ]
    max_rows = max_terms * len(count_exprs)
    evidence_table = (
        terms_df.groupBy("term")
        .agg(F.array(count_exprs).alias("tallies"))
        .filter(F.col("tallies")[FOLDS]["toxic"] >= _MIN_TOXIC_TEXTS)
        .select("term", F.posexplode("tallies").alias("without", "tally"))
        .withColumn(
            "evidence",
            F.col("tally.toxic") / (F.col("tally.texts") + _EVIDENCE_SMOOTHING),
        )
        .filter(
            (F.col("tally.toxic") >= _MIN_TOXIC_TEXTS)
            & (F.col("evidence") >= _MIN_EVIDENCE)
        )
        .select("without", "term", "evidence")
        .limit(max_rows + 1)
        .toArrow()
    )
    if len(evidence_table) > max_rows:
        raise ValueError(f"more than {max_terms} telling terms; fit on fewer examples")
    held_out_fold, term, evidence = (
        column.to_numpy() for column in evidence_table.columns
    )
    return [
        Lexicon(
            term[held_out_fold == fold].view(np.uint64), evidence[held_out_fold == fold]
        )
        for fold in range(FOLDS + 1)
    ]
