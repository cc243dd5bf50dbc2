"""Cluster similar grounds so that venues unseen in training still have a usable feature.

A ground's profile consists of its scoring rate per innings, its wicket rate and its location.
Holdout matches are excluded from the profile, so the clusters can be evaluated on them. K-means is
fitted on the grounds in the training split, so each cluster has training matches. Every other
ground is assigned to the nearest cluster and inherits its win rate.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.features.tables import DEFAULT_SPLIT, SplitRule
from creaseline.runtime import checkpoint
from creaseline.warehouse.gold import batting_first

DEFAULT_CLUSTERS = 5
SEED = 42

# Rate name -> (numerator column, ball count column, weight in the distance metric).
RATES = {
    "first_innings_rate": ("first_runs", "first_balls", 1.0),
    "second_innings_rate": ("second_runs", "second_balls", 1.0),
    "wicket_rate": ("wickets", "balls", 0.5),
}
POSITION_WEIGHT = 0.5

# Smooth each rate towards the global mean with a prior of this many balls (about two innings), so
# that one unusual match does not make a new ground an outlier.
PRIOR_BALLS = 240


def cluster_venues(
    matches: DataFrame,
    deliveries: DataFrame,
    venue_aliases: DataFrame,
    venues: DataFrame,
    clusters: int = DEFAULT_CLUSTERS,
    split_rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Return one row per raw venue name with its ground, ground profile and 1-based `cluster`.

    `cluster_bat_first_win_rate` is computed from the training split only.
    """
    venue_totals = checkpoint(
        _with_ground(
            _aggregate_venue_totals(matches, deliveries, split_rule), venue_aliases
        )
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in venue_totals.drop("venue", "ground").columns
    )
    locations = venues.select(
        F.col("page_title").alias("ground"), "latitude", "longitude"
    )
    grounds = (
        venue_totals.groupBy("ground").agg(*sum_exprs).join(locations, "ground", "left")
    )
    profiles = _with_profile(
        checkpoint(grounds.repartition("ground").sortWithinPartitions("ground"))
    )

    train_profiles = profiles.filter("train_matches > 0")
    clusters = min(clusters, train_profiles.select("features").distinct().count())
    if clusters < 2:
        assigned = profiles.withColumn("prediction", F.lit(0))
    else:
        assigned = KMeans(k=clusters, seed=SEED).fit(train_profiles).transform(profiles)
    win_rate = F.try_divide(F.sum("train_wins"), F.sum("train_matches"))
    cluster_win_rates = assigned.groupBy("prediction").agg(
        win_rate.alias("cluster_bat_first_win_rate")
    )
    clustered = venue_totals.select("venue", "ground").join(assigned, "ground")
    return clustered.join(cluster_win_rates, "prediction").select(
        "venue",
        "ground",
        (F.col("prediction") + 1).alias("cluster"),
        (F.col("train_matches") > 0).alias("seen_in_training"),
        "cluster_bat_first_win_rate",
        "balls",
        *RATES,
        "latitude",
        "longitude",
    )


def _aggregate_venue_totals(
    matches: DataFrame, deliveries: DataFrame, split_rule: SplitRule
) -> DataFrame:
    """Aggregate training match and win counts and non-holdout delivery totals per raw venue name."""
    is_first_innings = F.col("innings") == 1
    is_second_innings = F.col("innings") == 2
    runs = F.col("runs_total")
    per_match = deliveries.groupBy("match_id").agg(
        F.count("*").alias("balls"),
        F.count("wicket_kind").alias("wickets"),
        F.count_if(is_first_innings).alias("first_balls"),
        F.sum(F.when(is_first_innings, runs)).alias("first_runs"),
        F.count_if(is_second_innings).alias("second_balls"),
        F.sum(F.when(is_second_innings, runs)).alias("second_runs"),
    )
    split = split_rule.split()
    train_label = F.when(split == "train", batting_first() == F.col("winner"))
    non_holdout_sums = (
        F.sum(F.when(split != "holdout", F.col(n))).alias(n)
        for n in per_match.columns[1:]
    )
    return (
        matches.filter("venue IS NOT NULL")
        .join(per_match, "match_id", "left")
        .groupBy("venue")
        .agg(
            F.count(train_label).alias("train_matches"),
            F.count_if(train_label).alias("train_wins"),
            *non_holdout_sums,
        )
        .fillna(0)
    )


def _with_ground(venue_totals: DataFrame, venue_aliases: DataFrame) -> DataFrame:
    """Add `ground`: the page title of an exact or normalised alias match, else the normalised name."""

    def normalise_name(column: str) -> Column:
        return F.lower(F.trim(F.regexp_replace(column, r"(?U)\s+", " "))).alias(
            "tidied"
        )

    exact_aliases = venue_aliases.select(
        F.col("venue_alias").alias("venue"), "page_title"
    )
    normalised_aliases = venue_aliases.groupBy(normalise_name("venue_alias")).agg(
        F.min("page_title").alias("loose")
    )
    return (
        venue_totals.select("*", normalise_name("venue"))
        .join(exact_aliases, "venue", "left")
        .join(normalised_aliases, "tidied", "left")
        .select(
            *venue_totals.columns,
            F.coalesce("page_title", "loose", "tidied").alias("ground"),
        )
    )


def _with_profile(grounds: DataFrame) -> DataFrame:
    """Add smoothed rates and a `features` vector of standardised rates and unit-sphere coordinates.

    Missing values are imputed with the mean.
    """
    pooled_rates = (
        F.try_divide(F.sum(total), F.sum(balls)) for total, balls, _ in RATES.values()
    )
    global_rates = dict(zip(RATES, grounds.agg(*pooled_rates).first(), strict=True))
    with_rates = grounds.withColumns(
        {
            name: (F.col(total) + PRIOR_BALLS * (global_rates[name] or 0))
            / (F.col(balls) + PRIOR_BALLS)
            for name, (total, balls, _) in RATES.items()
        }
    )
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    unit_vector = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    features = [
        *map(F.col, RATES),
        *(F.nanvl(component, F.lit(None)) for component in unit_vector),
    ]
    scale_exprs = [
        F.try_divide(F.lit(weight), F.stddev_pop(n))
        for n, (*_, weight) in RATES.items()
    ]
    scale_exprs += [F.lit(POSITION_WEIGHT)] * len(unit_vector)
    means, scale_factors = with_rates.agg(
        F.array(*map(F.avg, features)), F.array(*scale_exprs)
    ).first()
    scaled_features = (
        F.coalesce((feature - F.lit(mean)) * F.lit(factor), F.lit(0.0))
        for feature, mean, factor in zip(features, means, scale_factors, strict=True)
    )
    return with_rates.withColumn("features", array_to_vector(F.array(*scaled_features)))
