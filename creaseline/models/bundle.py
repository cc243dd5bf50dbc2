"""Production model persistence: a saved `pyspark.ml` stage and its holdout metrics."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from creaseline.models.calibrated import CalibratedModel
from creaseline.sources import filesystem
from creaseline.sources.lake import Lake

# Lake metadata key that stores the path of the current production bundle.
PRODUCTION_BUNDLE = "models.production_bundle"


@dataclass(frozen=True)
class Bundle:
    model: CalibratedModel
    holdout_metrics: dict[str, float | None]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        """A missing or unfinished bundle is an error, and so is one trained on other features."""
        model = load_model(spark, path)
        return cls(
            model, json.loads(filesystem.read_text(spark, f"{path}/metrics.json"))
        )


def save_model(spark: SparkSession, path: str, model: CalibratedModel) -> None:
    """Save the model to a new bundle directory."""
    model.write().session(spark).save(path)


def save_metrics(
    spark: SparkSession, path: str, metrics: dict[str, float | None]
) -> None:
    """Write the metrics file, which completes the bundle at `path`."""
    filesystem.create_text_file_atomically(
        spark, f"{path}/metrics.json", json.dumps(metrics, indent=2)
    )


def load_model(spark: SparkSession, path: str) -> CalibratedModel:
    return CalibratedModel.read().session(spark).load(path)


def production_bundle(lake: Lake) -> str:
    """Return the path of the most recently published bundle."""
    if not (path := lake.mark(PRODUCTION_BUNDLE)):
        raise FileNotFoundError(f"no model has been published in {lake.root}")
    return path
