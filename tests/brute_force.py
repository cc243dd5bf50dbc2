"""Plain Python and dense NumPy reference implementations for results SQL cannot express."""

import hashlib
import io
import json
import zipfile
from collections.abc import Callable

import numpy as np
import pandas as pd

from creaseline.features.definitions import FEATURE_NAMES


def extract_archive_files(archives: list[dict]) -> list[dict]:
    latest_files = {}
    for archive in sorted(
        archives, key=lambda a: (a["downloaded_at"], a["archive_id"])
    ):
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
            members = [
                (entry.filename, zip_file.read(entry)) for entry in zip_file.infolist()
            ]
        except zipfile.BadZipFile:
            continue
        for path, content in members:
            try:
                season = str(json.loads(content.decode())["info"]["season"])
            except (ValueError, KeyError, TypeError):
                continue
            if path.endswith(".json") and season in ("2022", "2023", "2024"):
                name = path.rpartition("/")[2]
                latest_files[name] = {
                    "file_name": name,
                    "archive_id": archive["archive_id"],
                    "member_path": path,
                    "season": season,
                    "raw_content": content.decode(),
                }
    return list(latest_files.values())


def build_response_log(captures: list[dict]) -> list[dict]:
    responses = []
    for capture in (dict(row) for row in captures if row["status_code"] < 400):
        content = capture.pop("content")
        body = content.decode(errors="replace")
        content_type = json.loads(capture["headers"]).get("content-type", "").lower()
        try:
            is_json = (
                "application/json" in content_type and json.loads(body) is not None
            )
        except ValueError:
            is_json = False
        capture["response_body"] = body if is_json else None
        capture["response_text"] = None if is_json else body
        responses.append(
            capture | {"content_sha256": hashlib.sha256(content).hexdigest()}
        )
    return responses


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and weights, fitted by Newton's method with step halving."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.array([0.0] + [penalty] * (design.shape[1] - 1))

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(30):
        fitted = sigmoid(design @ weights)
        hessian = design.T @ (design * (fitted * (1 - fitted))[:, None]) + np.diag(
            ridge
        )
        step = np.linalg.lstsq(
            hessian, design.T @ (fitted - targets) + ridge * weights
        )[0]
        while loss(weights - step) > loss(weights) + 1e-9:
            step /= 2
        weights = weights - step
    return weights


def fit_sigmoid_calibrator(scores: np.ndarray, labels: np.ndarray) -> Callable:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    min_score = scores.min()
    score_range = np.ptp(scores) or 1.0
    intercept, slope = fit_logistic_regression(
        (scores - min_score) / score_range, targets, penalty=0
    )
    return lambda values: sigmoid(
        intercept + slope * (values - min_score) / score_range
    )


def fit_isotonic_calibrator(scores: np.ndarray, labels: np.ndarray) -> Callable:
    """Fit isotonic regression by the max-min formula on mean labels per score range, not PAVA."""
    knots, knot_indices = np.unique(scores, return_inverse=True)
    cum_wins, cum_counts = (
        np.r_[0, np.cumsum(np.bincount(knot_indices, w))] for w in (labels, None)
    )
    fitted = [
        (
            (cum_wins[i + 1 :] - cum_wins[: i + 1, None])
            / (cum_counts[i + 1 :] - cum_counts[: i + 1, None])
        )
        .min(1)
        .max()
        for i in range(len(knots))
    ]
    return lambda values: np.interp(values, knots, fitted)


def indicators(df: pd.DataFrame, train: pd.DataFrame, columns: list[str]) -> np.ndarray:
    categories = [
        (name, value)
        for name in columns
        for value in sorted(train[name].dropna().unique())
    ]
    return np.column_stack([df[name] == value for name, value in categories]).astype(
        float
    )


def build_feature_matrix(df: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    numeric_features = df[list(FEATURE_NAMES)].to_numpy(dtype=float)
    return np.hstack(
        [numeric_features, indicators(df, train, ["team_home", "team_away", "venue"])]
    )


def fit_scaler(features: np.ndarray) -> Callable:
    train = pd.DataFrame(features)
    center = train.mean().fillna(0)
    scale = train.fillna(center).std(ddof=0).where(train.nunique() > 1, 1.0)
    return lambda values: np.nan_to_num((values - center.to_numpy()) / scale.to_numpy())


def predict_calibrated_logistic(train: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    train = train.sort_values(["match_date", "match_id"])
    features = build_feature_matrix(train, train)
    labels = train["label"].to_numpy()
    folds_by_label = [
        np.array_split(np.flatnonzero(labels == label), 3) for label in (0, 1)
    ]
    predictions = []
    for fold in zip(*folds_by_label, strict=True):
        holdout = np.isin(np.arange(len(train)), np.concatenate(fold))
        scale = fit_scaler(features[~holdout])
        intercept, *weights = fit_logistic_regression(
            scale(features[~holdout]), labels[~holdout], penalty=1
        )
        calibrate = fit_sigmoid_calibrator(
            scale(features[holdout]) @ weights + intercept, labels[holdout]
        )
        predictions.append(
            calibrate(scale(build_feature_matrix(df, train)) @ weights + intercept)
        )
    return np.mean(predictions, axis=0)


def metrics(labels: np.ndarray, probabilities: np.ndarray) -> dict[str, float]:
    labels = np.asarray(labels)
    probabilities = np.asarray(probabilities)
    pairwise_diffs = probabilities[labels == 1, None] - probabilities[labels == 0]
    return {
        "accuracy": float(np.mean((probabilities >= 0.5) == labels)),
        "brier_score": float(np.mean((probabilities - labels) ** 2)),
        "roc_auc": float(np.mean(np.sign(pairwise_diffs) + 1) / 2),
    }
