"""Encode the training table as ten numeric features followed by one-hot team and venue indicators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.features.definitions import FEATURE_NAMES
from creaseline.operators.ordered import with_position
from creaseline.runtime import collect_bounded, create_local_df
from creaseline.sources.lake import Lake

FEATURE_MATRIX = "models.feature_matrix"
INPUT_NAMES = "models.input_names"

CATEGORICAL_FEATURES = ("team_home", "team_away", "venue")

# Bounds the model size: it has one parameter per indicator and is sent to every executor.
MAX_INDICATORS = 1_000_000


def labelled(match_set: DataFrame) -> DataFrame:
    """Return the rows with a known outcome, with `label` 1 if the team batting first won."""
    with_outcome = match_set.filter("batting_first_won IS NOT NULL")
    return with_outcome.withColumn("label", F.col("batting_first_won").cast("int"))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split") == split)


def categories(
    train: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return each categorical feature's distinct non-null values, with its index as `place`."""
    values = train.select(F.posexplode(F.array(*features)).alias("place", "category"))
    feature = F.get(F.lit(list(features)), "place")
    return (
        values.dropna().distinct().select("place", feature.alias("feature"), "category")
    )


def build_vocabulary(train: DataFrame) -> DataFrame:
    """Return one row per indicator, with its name and its `position` in the feature vector."""
    return with_position(categories(train), [], ["place", "category"]).select(
        "feature",
        "category",
        (F.col("position") - 1 + len(FEATURE_NAMES)).cast("int").alias("position"),
        F.concat_ws("_", "feature", "category").alias("feature_name"),
    )


def coverage(train: DataFrame, teams: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the distinct home teams and venues in training, alongside the warehouse totals."""

    def build_coverage_row(
        kind: str, feature: str, reference_df: DataFrame, column: str
    ) -> DataFrame:
        return train.agg(
            F.lit(kind).alias("kind"),
            F.countDistinct(feature).alias("known_count"),
            reference_df.agg(F.countDistinct(column)).scalar().alias("total_count"),
        )

    return build_coverage_row("team", "team_home", teams, "team_canonical").union(
        build_coverage_row("venue", "venue", facts, "venue")
    )


@dataclass(frozen=True)
class Encoder:
    """One-hot encoder over the (feature, category) pairs seen in training, stored in vector order.

    Null and unseen values are encoded as all zeros.
    """

    indicators: tuple[tuple[str, str], ...] = ()

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str] = CATEGORICAL_FEATURES,
        max_indicators: int = MAX_INDICATORS,
    ) -> "Encoder":
        """Fit the vocabulary. Raises instead of truncating if it exceeds `max_indicators`."""
        category_rows = collect_bounded(
            categories(train, features), max_indicators, "categories"
        )
        return cls(
            tuple((feature, category) for _, feature, category in sorted(category_rows))
        )

    @property
    def indicator_names(self) -> list[str]:
        return [f"{feature}_{category}" for feature, category in self.indicators]

    @property
    def input_names(self) -> list[str]:
        return [*FEATURE_NAMES, *self.indicator_names]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector column `indicators`, unless the vocabulary is empty."""
        if not self.indicators:
            return df
        features = dict.fromkeys(feature for feature, _ in self.indicators)
        names = F.array(
            *(F.concat(F.lit(f"{feature}_"), feature) for feature in features)
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            self.indicator_names, "_names", "indicators"
        )
        return vectorizer.transform(df.withColumn("_names", names)).drop("_names")

    def position(self, feature: str) -> Column:
        """Return the feature vector index of an encoded row's indicator for `feature`, or null."""
        indices = [
            index for index, (name, _) in enumerate(self.indicators) if name == feature
        ]
        if not indices:
            return F.lit(None).cast("int")
        in_range = F.filter(
            active_indicator_indices(),
            lambda index: index.between(indices[0], indices[-1]),
        )
        return F.get(in_range, 0) + len(FEATURE_NAMES)


def active_indicator_indices() -> Column:
    """Return the indices of an encoded row's non-zero indicators."""
    return F.unwrap_udt(F.col("indicators"))["indices"]


def assemble_features(
    encoded: DataFrame,
    fill_values: Sequence[float],
    output_col: str = "features",
    numbers: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Add the full feature vector, imputing nulls in the `numbers` columns from `fill_values`."""
    imputed = {
        f"_{feature}": F.coalesce(F.col(feature).cast("double"), F.lit(value))
        for feature, value in zip(numbers, fill_values, strict=True)
    }
    input_cols = [*imputed, *({"indicators"} & set(encoded.columns))]
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol=output_col, handleInvalid="keep"
    )
    return assembler.transform(encoded.withColumns(imputed)).drop(*imputed)


def write_feature_matrix(lake: Lake, examples: DataFrame) -> DataFrame:
    """Write each example's feature vector, with NaN for missing values, and the input names."""
    encoder = Encoder.fit(filter_split(examples, "train"))
    matrix = assemble_features(
        encoder.transform(examples), [float("nan")] * len(FEATURE_NAMES)
    ).select(
        "match_id",
        "split",
        "label",
        *(F.col(name).cast("double") for name in FEATURE_NAMES),
        encoder.position("team_home").alias("home_position"),
        encoder.position("team_away").alias("away_position"),
        encoder.position("venue").alias("venue_position"),
        F.lit(len(encoder.input_names)).alias("width"),
        "features",
    )
    names = create_local_df(
        lake.spark, enumerate(encoder.input_names), "position int, name string"
    )
    lake.replace_together({FEATURE_MATRIX: matrix, INPUT_NAMES: names.coalesce(1)})
    return lake.read(FEATURE_MATRIX)
