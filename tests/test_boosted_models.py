"""Test boosted trees via holdout scoring and model reloading, as they have no closed form."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from creaseline.features.definitions import FEATURE_NAMES
from creaseline.features.history import ScoringHistory
from creaseline.features.queries import match_set
from creaseline.features.tables import MATCH_SET
from creaseline.models import scoring, training
from creaseline.models.bundle import Bundle, production_bundle
from creaseline.models.encoding import Encoder, filter_split
from creaseline.runtime import checkpoint
from creaseline.sources.tables import read_table
from creaseline.warehouse.queries import fact_matches, upcoming_fixtures
from tests.support import records, collect_sorted_tuples


@pytest.fixture(scope="module")
def planted(spark, odd_data_dir):
    """Return training data labelled true when the venue is X or the head-to-head rate is null."""
    label = F.col("venue").eqNullSafe("X") | F.isnull("team_home_h2h_win_rate")
    return checkpoint(
        match_set(spark, odd_data_dir).withColumn("batting_first_won", label)
    )


def test_search_grid_has_24_candidates():
    assert len(set(training.SEARCH_GRID)) == 24
    assert min(training.SEARCH_GRID) == training.PRODUCTION_SETTINGS


def test_missing_or_outdated_bundle_raises(spark, lake, published, tmp_path):
    with pytest.raises(FileNotFoundError):
        production_bundle(lake)
    with pytest.raises(FileNotFoundError):
        Bundle.load(spark, str(tmp_path))
    metadata = json.loads(
        (Path(production_bundle(published)) / "model.json").read_text()
    )
    metadata["input_names"].reverse()
    (tmp_path / "model.json").write_text(json.dumps(metadata))
    with pytest.raises(ValueError, match="other features"):
        Bundle.load(spark, str(tmp_path))


def test_rescoring_reproduces_holdout_probabilities(spark, published, bundle, data_dir):
    features_df = published.read(MATCH_SET).select(
        "match_id", F.struct(*FEATURE_NAMES).alias("then")
    )
    holdout_df = published.read(training.HOLDOUT_PREDICTIONS).join(
        features_df, "match_id"
    )
    history = ScoringHistory.of(fact_matches(spark, data_dir))
    rescored_df = scoring.with_predictions(
        holdout_df.withColumnRenamed("match_date", "target_date"), history, bundle
    ).filter(F.col("then") == F.struct(*FEATURE_NAMES))
    pairs = collect_sorted_tuples(
        rescored_df, "predicted_probability", "probability_batting_first_wins"
    )
    assert len(pairs) > 100 and all(
        original == rescored for original, rescored in pairs
    )


def test_every_upcoming_fixture_is_scored_or_reported(
    spark, lake, bundle, odd_data_dir
):
    upcoming_df = upcoming_fixtures(spark, odd_data_dir)
    aliases_df = read_table(spark, odd_data_dir, "team_aliases")
    history = ScoringHistory.of(fact_matches(spark, odd_data_dir))
    scored = records(
        scoring.predict_fixtures(lake, upcoming_df, aliases_df, history, bundle)
    )
    unscored = records(lake.read(scoring.UNSCORED_FIXTURES))
    assert scored and unscored
    processed_ids = sorted((row["fixture_id"],) for row in scored + unscored)
    assert processed_ids == collect_sorted_tuples(upcoming_df, "fixture_id")
    for row in scored:
        assert (
            row["target_date"]
            and len({row["team_home"], row["team_away"]} - {None}) == 2
        )


@pytest.fixture(scope="module")
def noisy(spark):
    """Return three encoded folds with noisy labels based on numeric features, nulls and venue."""

    def hash_bucket_or_null(name: str, num_buckets: int) -> Column:
        return F.nullif(
            F.pmod(F.xxhash64("id", F.lit(name)), F.lit(num_buckets)), F.lit(3)
        )

    numeric_cols = {
        name: hash_bucket_or_null(name, 5 + 2**i) / 7
        for i, name in enumerate(FEATURE_NAMES)
    }
    categorical_cols = {
        name: hash_bucket_or_null(name, 9).cast("string")
        for name in ("venue", "team_home")
    }
    df = spark.range(6_000).selectExpr(
        "id", "string(id) AS match_id", "id % 3 + 1 AS fold"
    )
    signal_expr = "nvl(sin(team_home_h2h_wins), 1) + nvl(team_home_form_5, -1) + nvl(venue % 3, 0)"
    label = (F.expr(signal_expr) > F.pmod(F.xxhash64("id"), F.lit(600)) / 100 - 2).cast(
        "int"
    )
    df = df.withColumns(numeric_cols | categorical_cols).withColumn("label", label)
    return checkpoint(Encoder.fit(df, list(categorical_cols)).transform(df))


def scores_by_id(scorers, df) -> np.ndarray:
    scored_dfs = (scorer.with_score(df, "score") for scorer in scorers)
    return np.array(
        [collect_sorted_tuples(scored_df, "id", "score") for scored_df in scored_dfs]
    )[:, :, 1]
