"""Atomically publish a release: the serving tables, the production model and its verdict."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row

from creaseline.evaluation.metrics import compute_classification_metrics
from creaseline.features.tables import MATCH_SET
from creaseline.models.baselines import rules_of_thumb, toss_venue_probabilities
from creaseline.models.boosted import PRODUCTION_SETTINGS, Boosted
from creaseline.models.encoding import filter_split, labelled
from creaseline.models.training import HOLDOUT_PREDICTIONS, publish_model
from creaseline.runtime import run_concurrently, create_local_df
from creaseline.sources.lake import Lake
from creaseline.warehouse.gold import FACT_MATCHES
from creaseline.warehouse.serving import export_tables

log = logging.getLogger(__name__)

RELEASE_VERDICT = "models.release_verdict"

_METRIC_COLUMNS = ("n_samples", "accuracy", "log_loss", "brier_score")
_VERDICT_SCHEMA = """
    model string, n_samples bigint, accuracy double, log_loss double, brier_score double,
    ships boolean, released_rows bigint
"""


class ReleaseRejectedError(RuntimeError):
    """Raised in strict mode for a model that does not beat the baselines."""


def beats_baselines(metrics: Mapping[str, Mapping[str, float | None]]) -> bool:
    """Return whether `production` beats every baseline on accuracy and, if reported, log loss."""
    production = metrics["production"]
    baselines = [row for name, row in metrics.items() if name != "production"]
    return bool(production["n_samples"]) and all(
        production["accuracy"] > baseline["accuracy"]
        and (
            baseline.get("log_loss") is None
            or production["log_loss"] < baseline["log_loss"]
        )
        for baseline in baselines
    )


def build_release(
    tables: Mapping[str, DataFrame],
    release: Lake,
    *,
    strict: bool = False,
    settings: Boosted = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Replace all of `release` with the serving `tables` and a model fitted on their exported copy.

    Stores and returns the verdict: holdout metrics for the production model, the toss and venue
    model and the two heuristic baselines, whether the production model passes (`ships`), and
    `released_rows`. In `strict` mode a failing model raises `ReleaseRejectedError`, leaving the
    previous release in place.
    """
    with release.transaction() as txn:
        export_tables(tables, txn)
        match_set = txn.read(MATCH_SET)
        facts = txn.read(FACT_MATCHES)
        bundle, toss_venue, heuristics = run_concurrently(
            release.spark,
            [
                lambda: publish_model(txn, match_set, settings),
                lambda: _evaluate_toss_venue_baseline(labelled(match_set)),
                lambda: rules_of_thumb(
                    filter_split(labelled(match_set), "holdout"), facts
                ).collect(),
            ],
        )
        metrics = {
            "production": bundle.holdout_metrics,
            "toss_venue": toss_venue.asDict(),
        }
        metrics |= {row.baseline: row.asDict() for row in heuristics}
        passed = beats_baselines(metrics)
        if strict and not passed:
            raise ReleaseRejectedError(
                f"the model does not beat the baselines: {metrics}"
            )
        row_count = sum(
            txn.read(name).count() for name in (*tables, HOLDOUT_PREDICTIONS)
        )
        rows = [
            (name, *map(values.get, _METRIC_COLUMNS), passed, row_count)
            for name, values in metrics.items()
        ]
        txn.replace(
            RELEASE_VERDICT,
            create_local_df(release.spark, rows, _VERDICT_SCHEMA).coalesce(1),
        )
    log.info("released %d rows; the model beats the baselines: %s", row_count, passed)
    return release.read(RELEASE_VERDICT)


def _evaluate_toss_venue_baseline(examples: DataFrame) -> Row:
    scores = filter_split(toss_venue_probabilities(examples), "holdout")
    return compute_classification_metrics(scores, []).first()
