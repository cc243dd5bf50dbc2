"""The logistic models have unique optima, so they are compared with a dense NumPy solution."""

import numpy as np
import pandas as pd
import pytest
from creaseline.features.queries import match_set
from creaseline.models import chases, encoding, logistic, queries, training
from creaseline.models.folds import with_folds
from creaseline.runtime import create_local_df
from creaseline.statements import build_sql_statement
from tests import builders as make
from tests.builders import day
from tests.support import physical_plan, run_duckdb_sql, collect_sorted_tuples


def load_labelled_and_train(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = (
        run_duckdb_sql(data_dir, build_sql_statement("labelled_matches"))
        .to_pandas()
        .sort_values("match_id")
    )
    return pdf, pdf[pdf["split"] == "train"]


def collect_values_by_key(df, key_col: str, value_col: str) -> np.ndarray:
    return np.array(
        [value for _, value in collect_sorted_tuples(df, key_col, value_col)]
    )


@pytest.mark.parametrize("solver", ["newton", "lbfgs"])
def test_fit_raises_when_solver_does_not_converge(spark, monkeypatch, solver):
    monkeypatch.setitem(logistic.MAX_ITERATIONS, solver, 2)
    df = spark.range(50).selectExpr(
        "id AS x", "id % 7 AS y", "int(id + id % 7 > 30) AS label"
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        logistic.Logistic(("x", "y"), solver).fit(df)


def test_chase_model_requires_validation_data(spark, lake):
    matches_df = make.table(
        spark, "silver_matches", [make.match(w, 0, "B", "A", w) for w in "AB"]
    )
    balls = [
        make.delivery_row(match_id, innings) for match_id in "AB" for innings in (1, 2)
    ]
    with pytest.raises(ValueError, match="validation"):
        chases.train_chase_model(
            lake, make.table(spark, "silver_deliveries", balls), matches_df
        )


def test_training_requires_minimum_rows_per_label(spark, lake, odd_data_dir):
    wins_only_df = match_set(spark, odd_data_dir).filter("batting_first_won")
    with pytest.raises(ValueError, match="3 rows of each label"):
        training.train_logistic(lake, wins_only_df)
    assert lake.tables() == []


def test_minority_class_is_assigned_to_first_folds(spark):
    rows = [(str(i), day(i), int(i < 2)) for i in range(9)]
    folds_df = with_folds(
        create_local_df(spark, rows, "match_id string, match_date date, label int")
    )
    assert collect_values_by_key(folds_df, "match_id", "fold").tolist() == [
        1,
        2,
        1,
        1,
        1,
        2,
        2,
        3,
        3,
    ]


def test_folds_match_ntile_without_shuffle(spark, many_partitions):
    rows = [(str(n), day(n % 7) if n % 3 else None, int(n % 5 < 2)) for n in range(50)]
    df = create_local_df(spark, rows, "match_id string, match_date date, label int")
    ntile_expr = "ntile(4) OVER (PARTITION BY label ORDER BY match_date, match_id)"
    folds_df = with_folds(df, 4)
    assert collect_sorted_tuples(folds_df) == collect_sorted_tuples(
        df.selectExpr("*", ntile_expr)
    )
    assert "Exchange" not in physical_plan(folds_df)
