"""Match model that replaces venues with ground clusters, so it generalises to unseen venues."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.models.boosted import Boosted
from creaseline.models.calibrated import CalibratedModel, TrainingSet
from creaseline.models.encoding import filter_split
from creaseline.models.training import (
    PRODUCTION_SETTINGS,
    TrainingRun,
    prepare_examples,
    log_metrics_with_baseline,
)
from creaseline.runtime import broadcast_if_small, checkpoint
from creaseline.sources.lake import Lake


def train_on_clusters(
    lake: Lake,
    match_set: DataFrame,
    clusters: DataFrame,
    settings: Boosted = PRODUCTION_SETTINGS,
) -> TrainingRun:
    """Fit the calibrated boosted model with `cluster` in place of `venue`, and score the holdout.

    Metrics are logged separately for `holdout_unseen` (venues absent from training) and
    `holdout_rest`. A match without a cluster is still scored, with all cluster indicators zero.
    """
    examples = prepare_examples(match_set)
    train_venues = (
        filter_split(examples, "train")
        .select("venue", F.lit(True).alias("seen"))
        .distinct()
    )
    venue_lookup = checkpoint(
        clusters.select("venue", "cluster").join(train_venues, "venue", "full")
    )
    enriched = examples.join(
        broadcast_if_small(venue_lookup), "venue", "left"
    ).selectExpr(
        "*",
        "string(cluster) AS ground",
        "venue IS NOT NULL AND seen IS NULL AS unseen_venue",
    )
    train = TrainingSet.of(
        filter_split(enriched, "train"), ("team_home", "team_away", "ground")
    )
    scored = CalibratedModel.fit(settings, train).transform(
        filter_split(enriched, "holdout")
    )
    scores = checkpoint(
        scored.select(
            "match_id", "venue", "cluster", "unseen_venue", "label", "probability"
        )
    )
    split = F.when(F.col("unseen_venue"), "holdout_unseen").otherwise("holdout_rest")
    scores_with_split = scores.withColumn("split", split)
    run = log_metrics_with_baseline(
        lake, "venue_clusters", scores_with_split, train.rows, asdict(settings)
    )
    return replace(run, scores=scores)
