"""Test field profiling and the baseline bootstrap against Python and NumPy references."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pytest

from creaseline.evaluation import significance
from creaseline.evaluation.queries import baseline_significance
from creaseline.quality import drift
from creaseline.quality.queries import schema_drift_audit
from creaseline.runtime import create_local_df
from creaseline.statements import build_sql_statement
from tests import builders as make
from tests.support import (
    read_input_records,
    records,
    run_duckdb_sql,
    collect_sorted_tuples,
)


def typed_paths(value: object, path: str = "$") -> Iterator[tuple[str, str]]:
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, json_types.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from typed_paths(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from typed_paths(element, f"{path}[]")


def test_schema_drift_audit_counts_all_json_values(spark, any_data_dir):
    versions = run_duckdb_sql(
        any_data_dir, build_sql_statement("document_versions")
    ).to_pylist()
    documents = [
        ("match_files", row["ingested_at"], row["raw_content"]) for row in versions
    ]
    for row in read_input_records(any_data_dir, "http_responses"):
        if row["status_code"] == 200:
            documents.append(
                (row["source"], row["fetched_at"], row["response_body"] or "")
            )
    occurrences = defaultdict(list)
    for source, timestamp, text in documents:
        try:
            counts = Counter(typed_paths(json.loads(text, parse_constant=int)))
        except ValueError:
            continue
        for typed_path, count in counts.items():
            occurrences[source, *typed_path].append((timestamp, count))
    expected = [
        (
            *key,
            sum(count for _, count in entries),
            len(entries),
            min(entries)[0],
            max(entries)[0],
        )
        for key, entries in occurrences.items()
    ]
    assert collect_sorted_tuples(
        schema_drift_audit(spark, any_data_dir).drop("modelled")
    ) == sorted(expected)


def test_only_paths_in_source_schema_are_marked_modelled(spark):
    text = '{"a": 1, "a": [{"m": {"x.y": 1, "z": {"deep": null}}, "new": true}], "\\u00e9": "s"}'
    payloads = [("known", text), ("other", '{"a": ' + "7" * 5000 + "}")]
    rows = [make.response(1, source, "url", 0, body) for source, body in payloads]
    documents_df = drift.extract_response_documents(
        make.table(spark, "http_responses", rows)
    )
    profile_df = drift.profile_fields(
        documents_df, {"known": "a array<struct<m: map<string, int>>>"}
    )
    assert collect_sorted_tuples(
        profile_df, "source", "path", "json_type", "modelled"
    ) == [
        ("known", "$", "object", True),
        ("known", "$.a", "array", True),
        ("known", "$.a[]", "object", True),
        ("known", "$.a[].m", "object", True),
        ("known", "$.a[].m.x.y", "number", True),
        ("known", "$.a[].m.z", "object", True),
        ("known", "$.a[].m.z.deep", "null", False),
        ("known", "$.a[].new", "boolean", False),
        ("known", "$.é", "string", False),
        ("other", "$", "object", False),
        ("other", "$.a", "number", False),
    ]


def weighted_metrics(scores, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Compute one model's accuracy, log loss, Brier score and ECE for each row of `weights`."""
    p = scores["probability"].to_numpy()
    y = scores["label"].to_numpy()
    norm_weights = weights / weights.sum(1, keepdims=True)
    clipped = p.clip(2**-52, 1 - 2**-52)
    bins = np.digitize(p, np.arange(1, 10) * 0.1)
    return {
        "accuracy": norm_weights @ ((p >= 0.5) == y),
        "log_loss": norm_weights @ -np.log(np.where(y == 1, clipped, 1 - clipped)),
        "brier_score": norm_weights @ (p - y) ** 2,
        "ece": np.abs(
            norm_weights @ ((bins[:, None] == np.arange(10)) * (y - p)[:, None])
        ).sum(1),
    }


def test_confidence_intervals_match_reference_bootstrap(
    spark, small_data_dir, monkeypatch
):
    monkeypatch.setattr(significance, "BLOCK_MATCHES", 30)
    actual = records(baseline_significance(spark, small_data_dir))
    actual = {(row["model"], row["split"], row["metric"]): row for row in actual}
    valid_scores_sql = """
        SELECT match_id, model, split, predicted_probability AS probability, actual_outcome AS label
        FROM prediction_log WHERE probability BETWEEN 0 AND 1 AND label IN (0, 1)
    """
    score_groups = dict(
        list(
            run_duckdb_sql(small_data_dir, valid_scores_sql)
            .to_pandas()
            .groupby(["model", "split"])
        )
    )
    rng = np.random.default_rng(1)
    assert max(row["n_matches"] for row in actual.values()) > 30
    for (model, split), model_scores in score_groups.items():
        baseline_scores = score_groups.get(("baseline", split), model_scores[:0])
        ids = np.intersect1d(model_scores["match_id"], baseline_scores["match_id"])
        if model == "baseline" or not len(ids):
            continue
        weights = rng.multinomial(len(ids), np.full(len(ids), 1 / len(ids)), 10_000)
        weights[0] = 1
        model_metrics, baseline_metrics = (
            weighted_metrics(rows, weights[:, np.searchsorted(ids, rows["match_id"])])
            for rows in (
                pdf[pdf["match_id"].isin(ids)]
                for pdf in (model_scores, baseline_scores)
            )
        )
        for metric in model_metrics:
            row, diffs = (
                actual.pop((model, split, metric)),
                model_metrics[metric] - baseline_metrics[metric],
            )
            assert (row["n_matches"], row["difference"]) == pytest.approx(
                (len(ids), diffs[0])
            )
            low_min, low_max, high_min, high_max = np.quantile(
                diffs, [0.005, 0.05, 0.95, 0.995]
            )
            assert (
                low_min - 1e-9 < row["ci_low"] < low_max + 1e-9
                and high_min - 1e-9 < row["ci_high"] < high_max + 1e-9
            )
            assert row["is_clear"] == (row["ci_low"] > 0 or row["ci_high"] < 0)
    assert not actual


def test_block_counts_follow_multinomial_distribution():
    draws = np.array(
        [significance.sample_block_counts(block, 10, 47, 4000, 0) for block in range(5)]
    )
    block_probs = np.array([10, 10, 10, 10, 7]) / 47
    assert (draws.sum(axis=0) == 47).all()
    assert draws.mean(axis=1) == pytest.approx(47 * block_probs, rel=0.03)
    assert draws.var(axis=1) == pytest.approx(
        47 * block_probs * (1 - block_probs), rel=0.1
    )


def test_baseline_copy_is_not_significant_regardless_of_row_order(spark):
    rng = np.random.default_rng(0)
    predictions = [(str(n // 2), rng.random(), n // 2 % 2) for n in range(60)]
    rows = [
        (model, "val", *row) for row in predictions for model in ("baseline", "copy")
    ]
    rows += [
        ("sure", "val", match_id, float(label), label)
        for match_id, _, label in predictions[6:]
    ]
    ddl = "model string, split string, match_id string, probability double, label int"
    forward_result, reversed_result = (
        collect_sorted_tuples(
            significance.compare_with_baseline(
                create_local_df(spark, ordered_rows, ddl)
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert {(row[0], row[3], row[-1]) for row in forward_result} == {
        ("copy", 30, False),
        ("sure", 27, True),
    }
