"""Training jobs that read the training table and write metrics to the run log."""

import itertools
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.evaluation.metrics import (
    compute_classification_metrics,
    build_leaderboard,
    usable_scores,
)
from creaseline.evaluation.run_log import log_runs
from creaseline.features.definitions import FEATURE_NAMES
from creaseline.models.baselines import PriorModel
from creaseline.models.boosted import PRODUCTION_SETTINGS, Boosted, fit_boosted
from creaseline.models.bundle import (
    PRODUCTION_BUNDLE,
    Bundle,
    load_model,
    save_metrics,
    save_model,
)
from creaseline.models.calibrated import (
    CalibratedClassifier,
    CalibratedModel,
    TrainingSet,
)
from creaseline.models.encoding import CATEGORICAL_FEATURES, filter_split, labelled
from creaseline.models.folds import FOLDS
from creaseline.models.logistic import Logistic, Solver
from creaseline.runtime import checkpoint
from creaseline.sources.lake import Lake

log = logging.getLogger(__name__)

BEST_CANDIDATES = "runs.best_candidates"
HOLDOUT_PREDICTIONS = "models.holdout_predictions"

# Grid search hyperparameters and their candidate values.
TUNED_HYPERPARAMETERS = ("n_trees", "max_depth", "learning_rate", "min_child_weight")
SEARCH_GRID = tuple(
    itertools.starmap(
        Boosted, itertools.product((50, 100, 200), (3, 5), (0.05, 0.1), (1, 5))
    )
)

_CALIBRATION = {"calibration": "sigmoid", "folds": FOLDS}


@dataclass(frozen=True)
class TrainingRun:
    """Parameters and metrics logged under `run_id`, with the `scores` of all labelled matches."""

    run_id: str
    parameters: Mapping[str, object]
    scores: DataFrame
    metrics: DataFrame


def prepare_examples(match_set: DataFrame) -> DataFrame:
    """Select and checkpoint the labelled rows and the model input columns.

    Stored matches tend to be in date order. Hash partitioning spreads each split across all tasks.
    """
    columns = ["match_id", "match_date", "season", "split", "label"]
    examples = labelled(match_set).select(
        *columns, *CATEGORICAL_FEATURES, *FEATURE_NAMES
    )
    return checkpoint(examples.repartition("match_id"))


def _evaluate_and_log(
    lake: Lake,
    name: str,
    model: PriorModel | CalibratedModel,
    examples: DataFrame,
    parameters: Mapping[str, object],
) -> TrainingRun:
    scored = model.transform(examples).select(
        "match_id", "split", "label", "probability"
    )
    scores = checkpoint(scored)
    metrics = checkpoint(compute_classification_metrics(scores, ["split"]))
    run_id = log_runs(
        lake, metrics.withColumn("run_name", F.lit(name)), {name: parameters}
    )
    log.info("logged run %s of the %s model", run_id, name)
    return TrainingRun(run_id, parameters, scores, metrics)


def log_metrics_with_baseline(
    lake: Lake,
    name: str,
    scores: DataFrame,
    train: DataFrame,
    parameters: Mapping[str, object],
) -> TrainingRun:
    """Log metrics per `split` for `scores` and for a baseline predicting `train`'s mean label."""
    baseline = PriorModel.fit(train)
    baseline_name = f"{name}/baseline"
    all_scores = scores.withColumn("run_name", F.lit(name)).union(
        baseline.transform(scores).withColumn("run_name", F.lit(baseline_name))
    )
    metrics = checkpoint(
        compute_classification_metrics(all_scores, ["run_name", "split"])
    )
    run_id = log_runs(
        lake, metrics, {name: parameters, baseline_name: asdict(baseline)}
    )
    log.info("logged run %s of the %s model", run_id, name)
    return TrainingRun(run_id, parameters, scores, metrics)


def train_baseline(lake: Lake, match_set: DataFrame) -> TrainingRun:
    """Evaluate a baseline that always predicts the training split's win rate."""
    examples = labelled(match_set)
    model = PriorModel.fit(filter_split(examples, "train"))
    return _evaluate_and_log(lake, "baseline", model, examples, asdict(model))


def train_logistic(
    lake: Lake, match_set: DataFrame, solver: Solver = "newton"
) -> TrainingRun:
    """Fit and evaluate the calibrated logistic model."""
    examples = prepare_examples(match_set)
    train = TrainingSet.of(filter_split(examples, "train"))
    model = CalibratedModel.fit(Logistic(solver=solver), train)
    parameters = {
        "imputation": "mean",
        "scaling": "standard",
        "solver": solver,
        **_CALIBRATION,
    }
    return _evaluate_and_log(lake, "logistic", model, examples, parameters)


def search_grid(
    train: TrainingSet, val: DataFrame, grid: Sequence[Boosted]
) -> DataFrame:
    """Return the ten candidates with the lowest uncalibrated Brier score on `val`, best first.

    Ties are broken in favour of smaller hyperparameter values.
    """
    if val.isEmpty():
        raise ValueError("a grid search needs validation rows")
    scored = train.encoder.transform(val)
    candidates = []
    for index, (settings, scorer) in enumerate(fit_boosted(train.rows, grid).items()):
        scored = scorer.with_score(scored, f"_score_{index}")
        param_cols = (
            F.lit(value).alias(name) for name, value in asdict(settings).items()
        )
        candidates.append(
            F.struct(*param_cols, F.col(f"_score_{index}").alias("probability"))
        )
    scores = scored.select("label", F.inline(F.array(*candidates)))
    return build_leaderboard(scores, [field.name for field in fields(Boosted)])


def train_boosted(
    lake: Lake, match_set: DataFrame, grid: Sequence[Boosted] = SEARCH_GRID
) -> TrainingRun:
    """Run a grid search on the validation split, then calibrate and evaluate the best candidate.

    Holdout rows are never used for fitting or model selection.
    """
    examples = prepare_examples(match_set)
    train = TrainingSet.of(filter_split(examples, "train"))
    leaderboard = checkpoint(search_grid(train, filter_split(examples, "val"), grid))
    best_row = leaderboard.filter("position = 1").first()
    best_settings = Boosted(*(best_row[field.name] for field in fields(Boosted)))
    model = CalibratedModel.fit(best_settings, train)
    parameters = {**asdict(best_settings), "grid_size": len(grid), **_CALIBRATION}
    with lake.transaction() as txn:
        run = _evaluate_and_log(txn, "boosted", model, examples, parameters)
        txn.append(BEST_CANDIDATES, leaderboard.withColumn("run_id", F.lit(run.run_id)))
    return run


def publish_model(
    lake: Lake, match_set: DataFrame, settings: Boosted = PRODUCTION_SETTINGS
) -> Bundle:
    """Fit the production model on the training split and publish it as the lake's current bundle.

    The holdout predictions are published in the same transaction. They come from the reloaded
    model, which verifies that the saved bundle works before any consumer depends on it.
    """
    spark = lake.spark
    folder = lake.new_folder("bundle")
    examples = prepare_examples(match_set)
    classifier = CalibratedClassifier.boosting(settings)
    save_model(spark, folder, classifier.fit(filter_split(examples, "train")))
    model = load_model(spark, folder)
    predictions = model.transform(filter_split(examples, "holdout")).select(
        "match_id",
        "match_date",
        *CATEGORICAL_FEATURES,
        F.col("probability").alias("predicted_probability"),
        F.col("label").alias("actual_outcome"),
    )
    with lake.transaction() as txn:
        scores = usable_scores(txn.replace(HOLDOUT_PREDICTIONS, predictions))
        metrics = compute_classification_metrics(scores, []).first().asDict()
        save_metrics(spark, folder, metrics)
        txn.set_mark(PRODUCTION_BUNDLE, folder)
    log.info("published the bundle %s", folder)
    return Bundle(model, metrics)
