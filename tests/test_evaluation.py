import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseline.evaluation import isotonic, metrics, queries, sigmoid
from creaseline.runtime import create_local_df
from creaseline.statements import build_sql_statement
from tests import brute_force
from tests.support import (
    assert_same_records,
    records,
    run_duckdb_sql,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def hard_cases():
    """Return per-model scores and labels for edge cases that break binning or undamped solvers."""
    rng = np.random.default_rng(5)
    uniform_scores = rng.random(300)
    labels = (rng.random(300) < uniform_scores).astype(int)
    return {
        "ordinary": (uniform_scores, labels),
        "tied": (uniform_scores.round(1), labels),
        "clustered": (0.5 + uniform_scores * 1e-7, labels),
        "separable": (uniform_scores, (uniform_scores > 0.6).astype(int)),
        "backwards": (1 - uniform_scores, labels),
        "outlier": (np.r_[uniform_scores[1:] / 100, 1.0], np.r_[np.zeros(299, int), 1]),
        "constant": (np.full(300, 0.1), labels),
    }


@pytest.fixture
def scores(spark, hard_cases):
    rows = [
        (model, *row)
        for model, (probabilities, labels) in hard_cases.items()
        for row in zip(probabilities.tolist(), labels.tolist(), strict=True)
    ]
    return create_local_df(spark, rows, "model string, probability double, label int")


def test_metrics_match_brute_force_reference(scores, hard_cases):
    actual_df = metrics.compute_classification_metrics(scores, ["model"]).drop(
        "n_samples", "log_loss"
    )
    expected = [
        {"model": m, **brute_force.metrics(y, p)} for m, (p, y) in hard_cases.items()
    ]
    assert_same_records(records(actual_df), expected)


def test_approximate_auc_is_accurate_for_clustered_scores(scores, hard_cases):
    actual = dict(
        collect_sorted_tuples(
            metrics.approximate_roc_auc(scores, ["model"]), "model", "roc_auc"
        )
    )
    expected = {
        model: brute_force.metrics(y, p)["roc_auc"]
        for model, (p, y) in hard_cases.items()
    }
    assert actual == pytest.approx(expected, abs=0.003)


def test_approximate_auc_is_accurate_for_prediction_log(spark, any_data_dir):
    expected = run_duckdb_sql(
        any_data_dir, build_sql_statement("prediction_metrics")
    ).to_pylist()
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(queries.approx_roc_auc(spark, any_data_dir))
    }
    assert len(actual) == len(expected)
    for row in expected:
        positives, negatives, auc = actual[row["model"], row["split"]]
        assert positives + negatives == row["n_samples"]
        assert auc == pytest.approx(row["roc_auc"], abs=0.003)


@pytest.mark.parametrize(
    ("calibrate", "solve"),
    [
        (sigmoid.calibrate_sigmoid, brute_force.fit_sigmoid_calibrator),
        (isotonic.calibrate_isotonic, brute_force.fit_isotonic_calibrator),
    ],
    ids=["sigmoid", "isotonic"],
)
def test_calibration_matches_reference_on_edge_cases(
    scores, hard_cases, configure, monkeypatch, calibrate, solve
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr(isotonic, "FAN_IN", 2)
    test_points = F.array(
        F.col("probability"), F.col("probability") * 0.99, F.lit(0.0), F.lit(1.0)
    )
    test_df = scores.select(
        "model", F.explode(test_points).alias("probability")
    ).distinct()
    actual = calibrate(scores, test_df, "model").toPandas()
    assert len(actual) == test_df.count()
    for model, rows in actual.groupby("model"):
        expected = solve(*hard_cases[model])(rows["probability"].to_numpy())
        assert rows["calibrated_probability"].to_numpy() == pytest.approx(
            expected, rel=1e-4
        ), model


@pytest.mark.parametrize(
    ("query", "solve"),
    [
        (queries.platt_calibrate, brute_force.fit_sigmoid_calibrator),
        (queries.isotonic_calibration, brute_force.fit_isotonic_calibrator),
    ],
    ids=["sigmoid", "isotonic"],
)
def test_calibration_matches_reference_on_prediction_log(
    spark, any_data_dir, query, solve
):
    predictions = run_duckdb_sql(
        any_data_dir, build_sql_statement("usable_scores")
    ).to_pandas()
    expected = []
    for model, val in predictions[predictions["split"] == "val"].groupby("model"):
        calibrator = solve(val["p"].to_numpy(), val["y"].to_numpy())
        holdout = predictions[
            (predictions["split"] == "holdout") & (predictions["model"] == model)
        ]
        expected += [
            {
                "model": model,
                "predicted_probability": p,
                "n_samples": count,
                "calibrated_probability": float(calibrator(p)),
            }
            for p, count in holdout["p"].value_counts().items()
        ]
    assert_same_records(records(query(spark, any_data_dir)), expected, tolerance=1e-4)
