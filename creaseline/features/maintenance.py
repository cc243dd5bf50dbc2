"""Training table refresh and drift monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.features import requests, tables
from creaseline.features.definitions import FEATURE_NAMES, differs
from creaseline.features.history import ScoringHistory
from creaseline.features.incremental import refresh_features
from creaseline.features.tables import MATCH_SET
from creaseline.runtime import checkpoint
from creaseline.sources.lake import Lake
from creaseline.warehouse.gold import FACT_MATCHES

MONITORED_PERCENTILES = (5, 25, 50, 75, 95)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def classify_row_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Classify each match in either training table as 'added', 'removed', 'changed' or 'same'."""
    row_values = F.struct(*FEATURE_NAMES, "batting_first_won", "split")
    joined = old_df.select("match_id", row_values.alias("old")).join(
        new_df.select("match_id", row_values.alias("new")), "match_id", "full"
    )
    old_row, new_row = F.col("old"), F.col("new")
    has_changed = F.greatest(
        *(differs(old_row[name], new_row[name]) for name in FEATURE_NAMES),
        *(
            ~old_row[name].eqNullSafe(new_row[name])
            for name in ("batting_first_won", "split")
        ),
    )
    change_type = (
        F.when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .when(has_changed, "changed")
        .otherwise("same")
    )
    return joined.select("match_id", change_type.alias("change_type"), "new.*")


def refresh_match_set(lake: Lake, facts: DataFrame) -> DataFrame:
    """Overwrite the fact table, refresh features and return the training table's row-level diff."""
    previous_match_set = lake.read(MATCH_SET)
    with lake.transaction() as txn:
        txn.replace(FACT_MATCHES, facts, ["match_id"])
        refresh_features(txn)
    return classify_row_changes(previous_match_set, lake.read(MATCH_SET))


def detect_serving_skew(facts: DataFrame) -> DataFrame:
    """Replay past matches as requests and return feature values that differ from training."""
    training_df = tables.match_set(facts).filter(
        F.col("team_home") != F.col("team_away")
    )
    replay_requests = training_df.select(
        "match_id",
        F.col("match_date").alias("target_date"),
        "team_home",
        "team_away",
        "venue",
        F.struct(*FEATURE_NAMES).alias("training"),
    )
    serving_df = requests.with_features(
        checkpoint(replay_requests), ScoringHistory.of(facts)
    )
    value_pairs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.col("training")[name].cast("double").alias("training_value"),
            F.col(name).cast("double").alias("serving_value"),
        )
        for name in FEATURE_NAMES
    )
    comparisons = serving_df.select("match_id", F.inline(F.array(*value_pairs)))
    return comparisons.filter(differs(F.col("training_value"), F.col("serving_value")))


def compute_feature_quantiles(
    match_set: DataFrame, percentiles: Sequence[int] = MONITORED_PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles per feature and season in one pass with mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n_values"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("at"),
        )
        for name in FEATURE_NAMES
    )
    per_season = match_set.groupBy("season").agg(F.array(*summaries).alias("summaries"))
    per_feature = per_season.select("season", F.inline("summaries"))
    return per_feature.select("*", F.posexplode("at").alias("index", "value")).select(
        "season",
        "feature",
        F.get(F.lit(list(percentiles)), "index").alias("percent"),
        "n_values",
        "value",
    )
