"""Streaming jobs that score prediction requests and monitor the quality of logged predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creaseline.evaluation.metrics import is_correct, squared_error, usable_scores
from creaseline.features.history import ScoringHistory
from creaseline.functions.times import week_start
from creaseline.models.bundle import Bundle
from creaseline.models.scoring import predict_requests
from creaseline.operators.keyed import filter_by_batch_keys
from creaseline.sources.lake import Lake
from creaseline.streaming.sink import start_stream

REQUEST_PREDICTIONS = "models.request_predictions"
WEEKLY_CALIBRATION = "models.weekly_calibration"


def stream_requests(
    lake: Lake,
    requests: DataFrame,
    history: ScoringHistory,
    bundle: Bundle,
    interval: str | None = None,
) -> StreamingQuery:
    """Score requests and append their features and predictions, deduplicated by `request_id`."""

    def score_batch(target: Lake, batch: DataFrame) -> None:
        predictions = predict_requests(target, batch, history, bundle)
        if target.has(REQUEST_PREDICTIONS):
            existing = filter_by_batch_keys(
                target.read(REQUEST_PREDICTIONS), batch, ["request_id"]
            )
            predictions = predictions.join(existing, "request_id", "left_anti")
        with target.transaction() as txn:
            txn.append(REQUEST_PREDICTIONS, predictions)

    return start_stream(lake, "requests", requests, score_batch, interval)


def weekly_calibration(prediction_log: DataFrame) -> DataFrame:
    """Compute accuracy and calibration per model and week from a batch or streaming log."""
    scores = usable_scores(prediction_log).filter("match_date IS NOT NULL")
    return scores.groupBy(
        "model", week_start(F.col("match_date")).alias("week_start")
    ).agg(
        F.count("*").alias("n_samples"),
        F.avg("probability").alias("mean_predicted"),
        F.avg("label").alias("actual_rate"),
        F.avg(squared_error()).alias("brier_score"),
        F.avg(is_correct()).alias("accuracy"),
    )


def stream_calibration(
    lake: Lake, prediction_log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `weekly_calibration`, upserting only the weeks affected by each micro-batch.

    The state is a few sums per model and week, which is small enough to retain indefinitely. No
    watermark is set, so late scores are always included.
    """

    def upsert_batch(target: Lake, batch: DataFrame) -> None:
        with target.transaction() as txn:
            txn.upsert(WEEKLY_CALIBRATION, batch, ["model", "week_start"])

    metrics = weekly_calibration(prediction_log)
    return start_stream(
        lake, "calibration", metrics, upsert_batch, interval, output_mode="update"
    )
