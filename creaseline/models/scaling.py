"""Mean imputation and standard scaling of the model features, fitted on the training split.

Centring would make every indicator dense. The features are therefore kept in long format, with
rows only for numeric features and active indicators, and the implicit zeros are derived from row
counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.features.definitions import FEATURE_NAMES
from creaseline.models.encoding import (
    CATEGORICAL_FEATURES,
    filter_split,
    build_vocabulary,
)
from creaseline.runtime import broadcast_if_small, create_local_df
from creaseline.sources.lake import Lake

SCALING_TABLE = "models.scaling"
SCALED_INPUTS_TABLE = "models.scaled_inputs"


def imputation_value(name: str) -> Column:
    """Return the mean of the non-null values, or 0 if there are none. Exact for a constant column."""
    return F.expr(
        f"coalesce(IF(min({name}) = max({name}), min({name}), avg({name})), 0D)"
    )


def sum_squared_deviations(name: str) -> Column:
    """Sum the squared deviations from the mean, ignoring nulls. Exactly 0 for a constant column."""
    return F.expr(f"IF(min({name}) < max({name}), var_pop({name}) * count({name}), 0D)")


def _entries(examples: DataFrame) -> DataFrame:
    def build_entry(name: Column, value: Column) -> Column:
        return F.struct(name.alias("feature_name"), value.cast("double").alias("value"))

    numeric_entries = (build_entry(F.lit(name), F.col(name)) for name in FEATURE_NAMES)
    indicator_entries = (
        build_entry(F.concat(F.lit(f"{n}_"), n), F.lit(1)) for n in CATEGORICAL_FEATURES
    )
    return examples.select(
        "match_id", "split", F.inline(F.array(*numeric_entries, *indicator_entries))
    )


def fit_scaling(train: DataFrame) -> DataFrame:
    """Compute `missing_count`, `center` and `scale` for each feature.

    The scale is the population standard deviation after imputation, or 1 for a constant feature.
    """
    numeric_features = create_local_df(
        train.sparkSession,
        enumerate(FEATURE_NAMES),
        "position int, feature_name string",
    )
    features = numeric_features.unionByName(
        build_vocabulary(train).select(*numeric_features.columns)
    )
    value = F.col("value")
    row_count = max(train.count(), 1)
    feature_stats = (
        _entries(train)
        .groupBy("feature_name")
        .agg(
            F.count_if(value.isNull()).alias("missing_count"),
            (F.count(value) / row_count).alias("share"),
            imputation_value("value").alias("mean"),
            (sum_squared_deviations("value") / row_count).alias("variance"),
        )
    )
    is_indicator = F.col("position") >= len(FEATURE_NAMES)
    frequency = F.col("share")
    variance = F.when(is_indicator, frequency * (1 - frequency)).otherwise(
        F.col("variance")
    )
    return (
        features.join(feature_stats, "feature_name", "left")
        .fillna(0)
        .select(
            "position",
            "feature_name",
            "missing_count",
            F.when(is_indicator, frequency).otherwise(F.col("mean")).alias("center"),
            F.when(variance > 0, F.sqrt(variance)).otherwise(1.0).alias("scale"),
        )
    )


def _standardise(value: Column) -> Column:
    return F.coalesce((value - F.col("center")) / F.col("scale"), F.lit(0.0))


def compute_scaled_entries(examples: DataFrame, scaling: DataFrame) -> DataFrame:
    """Return the `scaled` value of each numeric feature and active indicator for every example.

    Inactive indicators have no row; their scaled value is `-center / scale`.
    """
    matched = _entries(examples).join(broadcast_if_small(scaling), "feature_name")
    scaled = _standardise(F.col("value")).alias("scaled")
    return matched.select("match_id", "split", "position", scaled)


def scale_inputs(lake: Lake, examples: DataFrame) -> DataFrame:
    """Write the scaling parameters fitted on train, and the scaled features for every split.

    Returns the parameters with each feature's mean over the scaled holdout rows. A mean far from 0
    indicates feature drift since training.
    """
    with lake.transaction() as txn:
        scaling = txn.replace(
            SCALING_TABLE, fit_scaling(filter_split(examples, "train"))
        )
        scaled = txn.replace(
            SCALED_INPUTS_TABLE, compute_scaled_entries(examples, scaling)
        )
    holdout_count = filter_split(examples, "holdout").count()
    holdout_totals = (
        filter_split(scaled, "holdout")
        .groupBy("position")
        .agg(F.sum("scaled").alias("total"), F.count("*").alias("entries"))
    )
    total = F.col("total") + (holdout_count - F.col("entries")) * _standardise(F.lit(0))
    return (
        scaling.join(holdout_totals, "position", "left")
        .fillna(0)
        .select(
            *scaling.columns,
            F.try_divide(total, F.lit(holdout_count)).alias("holdout_mean"),
        )
    )
