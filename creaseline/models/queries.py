"""Model jobs that read input tables from a directory and write to a scratch lake."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.features.history import ScoringHistory
from creaseline.features.queries import match_set
from creaseline.features.requests import REQUEST_COLUMNS
from creaseline.features.tables import DEFAULT_SPLIT
from creaseline.ingest.queries import current_venues
from creaseline.ingest.venues import build_alias_rows
from creaseline.models import (
    chases,
    encoding,
    ground_model,
    grounds,
    outlook,
    scaling,
    scoring,
    strength,
    training,
)
from creaseline.models.folds import with_folds
from creaseline.runtime import run_concurrently
from creaseline.sources.lake import Lake
from creaseline.sources.tables import read_table
from creaseline.warehouse.queries import dim_teams, fact_matches, upcoming_fixtures

OUTLOOK_CUTOFF = date(2024, 1, 1)


def _labelled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled matches with their split, for jobs that don't need the ten numeric features."""
    facts = fact_matches(spark, data_dir)
    return encoding.labelled(facts.withColumn("split", DEFAULT_SPLIT.split()))


def _train_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.filter_split(_labelled_facts(spark, data_dir), "train")


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-hot vocabulary for home team, away team and venue from the training split."""
    return encoding.build_vocabulary(_train_facts(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the warehouse's teams and venues are in the model's vocabulary."""
    return encoding.coverage(
        _train_facts(spark, data_dir),
        dim_teams(spark, data_dir),
        fact_matches(spark, data_dir),
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten numeric features and active indicator positions for all three splits."""
    examples = training.prepare_examples(match_set(spark, data_dir))
    return encoding.write_feature_matrix(Lake.scratch(spark), examples).drop("features")


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's training centre and scale, and its scaled mean on the holdout split."""
    examples = training.prepare_examples(match_set(spark, data_dir))
    return scaling.scale_inputs(Lake.scratch(spark), examples)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to three stratified folds in chronological order."""
    train = _train_facts(spark, data_dir).select("match_id", "match_date", "label")
    return with_folds(train).drop("match_date")


def baseline_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-split metrics for a baseline that always predicts the training win rate."""
    run = training.train_baseline(Lake.scratch(spark), _labelled_facts(spark, data_dir))
    prior = F.lit(run.parameters["prior"]).cast("double").alias("prior")
    return run.metrics.select("split", prior, *run.metrics.drop("split").columns)


def logistic_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the calibrated logistic model and score every labelled match."""
    return training.train_logistic(
        Lake.scratch(spark), match_set(spark, data_dir)
    ).scores


def boosted_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and calibrate the boosted-tree model, then score every labelled match."""
    run = training.train_boosted(Lake.scratch(spark), match_set(spark, data_dir))
    return run.scores.withColumns(
        {name: F.lit(run.parameters[name]) for name in training.TUNED_HYPERPARAMETERS}
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the production model, and return its holdout predictions with match details."""
    lake = Lake.scratch(spark)
    training.publish_model(lake, match_set(spark, data_dir))
    return lake.read(training.HOLDOUT_PREDICTIONS)


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the production model and score the hypothetical matches with it."""
    lake = Lake.scratch(spark)
    bundle = training.publish_model(lake, match_set(spark, data_dir))
    requests = read_table(spark, data_dir, "prediction_requests")
    history = ScoringHistory.of(fact_matches(spark, data_dir))
    scored = scoring.predict_requests(lake, requests, history, bundle)
    return scored.select(*REQUEST_COLUMNS, *scoring.PREDICTION_COLUMNS)


def upcoming_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the production model and predict the league's unfinished fixtures with it."""
    lake = Lake.scratch(spark)
    bundle = training.publish_model(lake, match_set(spark, data_dir))
    return scoring.predict_fixtures(
        lake,
        upcoming_fixtures(spark, data_dir),
        read_table(spark, data_dir, "team_aliases"),
        ScoringHistory.of(fact_matches(spark, data_dir)),
        bundle,
    )


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team ratings per season, adjusted for opponent strength."""
    return strength.team_strength(fact_matches(spark, data_dir))


def venue_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every raw venue name to a cluster of similar grounds, even if unseen in training."""
    return grounds.cluster_venues(
        read_table(spark, data_dir, "silver_matches"),
        read_table(spark, data_dir, "silver_deliveries"),
        build_alias_rows(read_table(spark, data_dir, "venue_aliases")),
        current_venues(spark, data_dir),
    )


def venue_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout matches with a model that uses venue clusters in place of venues."""
    examples, clusters = run_concurrently(
        spark,
        (partial(query, spark, data_dir) for query in (match_set, venue_clusters)),
    )
    return ground_model.train_on_clusters(
        Lake.scratch(spark), examples, clusters
    ).scores


def chase_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chasing team's calibrated win probability before every ball of a chase."""
    deliveries = read_table(spark, data_dir, "silver_deliveries")
    matches = read_table(spark, data_dir, "silver_matches")
    return chases.train_chase_model(Lake.scratch(spark), deliveries, matches).scores


def season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's final rank probabilities per logged model, as of 1 January 2024."""
    logged_predictions = encoding.filter_split(
        read_table(spark, data_dir, "prediction_log"), "holdout"
    )
    scores = logged_predictions.withColumnRenamed(
        "predicted_probability", "probability"
    )
    return outlook.season_outlook(fact_matches(spark, data_dir), scores, OUTLOOK_CUTOFF)
