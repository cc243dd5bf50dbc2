"""Test that queries with a SQL equivalent return the same rows and use scalable physical plans."""

import importlib

import pytest
from pyspark.sql import DataFrame

from creaseline.features.queries import match_set
from creaseline.statements import build_sql_statement, find_sql_files
from tests.support import physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def iter_queries_with_sql():
    for name, path in sorted(find_sql_files().items()):
        queries = importlib.import_module(
            f"creaseline.{path.parent.parent.name}.queries"
        )
        if hasattr(queries, name):
            yield pytest.param(getattr(queries, name), id=name)


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture physical plans at each write and checkpoint, since both truncate lineage."""
    df_class = type(spark.range(0))
    captured_plans = []
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def capture_plan(df: DataFrame) -> DataFrame:
        captured_plans.append(physical_plan(df))
        return df

    monkeypatch.setattr(df_class, "write", property(lambda df: write(capture_plan(df))))
    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(capture_plan(df)))
    return captured_plans


def test_training_set_scans_matches_twice(spark, small_data_dir, plans):
    plans.append(physical_plan(match_set(spark, small_data_dir)))
    assert "".join(plans).count("silver_matches.parquet") == 2
