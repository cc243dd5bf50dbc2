import pytest
from pyspark.sql import functions as F

from creaseline.sources.lake import Lake
from creaseline.sources.tables import read_table
from creaseline.warehouse import gold, queries, reports, serving
from tests import builders as make
from tests.support import physical_plan, collect_sorted_tuples


def test_batting_first_is_derived_from_toss(spark):
    cases = [
        ("B", "bat", "B", ("B", True)),
        ("A", "field", "A", ("B", False)),
        ("B", "Bat", "A", ("A", True)),
        (None, None, "B", ("A", False)),
        ("Unlisted", "bat", "A", (None, None)),
        ("A", "bat", "Unlisted", ("A", None)),
    ]
    rows = [
        make.match(
            str(i), 0, "A", "B", winner, toss_winner=toss_winner, toss_decision=decision
        )
        for i, (toss_winner, decision, winner, _) in enumerate(cases)
    ]
    matches_df = make.table(
        spark, "silver_matches", [*rows, make.match("tie", 0, "A", "B", None)]
    )
    facts_df = gold.fact_matches(matches_df, make.team_aliases(spark))
    actual = collect_sorted_tuples(
        facts_df, "match_id", "batting_first", "batting_first_won"
    )
    assert [row[1:] for row in actual] == [expected for *_, expected in cases]


def test_reports_handle_empty_fact_table(spark):
    facts_df = gold.fact_matches(
        make.table(spark, "silver_matches", []), make.team_aliases(spark)
    )
    assert collect_sorted_tuples(reports.compute_overview(facts_df)) == [(0, 0, None)]
    assert (
        reports.latest(facts_df).isEmpty()
        and reports.build_match_listing(facts_df).isEmpty()
    )


def test_report_uses_predicate_pushdown_and_column_pruning(spark, small_data_dir):
    plan = physical_plan(queries.bat_first_by_season(spark, small_data_dir))
    assert "PushedFilters: [IsNotNull(winner)]" in plan
    assert "venue" not in plan and "officials" not in plan


def test_export_replaces_all_target_tables(spark, lake, tmp_path):
    teams_df = make.team_aliases(spark)
    lake.replace_together({"gold.dim_teams": teams_df})
    target = Lake(spark, str(tmp_path / "copy"))
    serving.export_tables(
        {"gold.dim_teams": teams_df.limit(1), "gold.retired": teams_df}, target
    )
    tables = {
        "gold.dim_teams": lake.read("gold.dim_teams"),
        "gold.empty": teams_df.limit(0),
    }
    serving.export_tables(tables, target)

    target = Lake(spark, target.root)
    assert collect_sorted_tuples(serving.profile_tables(target)) == [
        ("dim_teams", 6, 0),
        ("empty", 0, 0),
    ]
    query = "SELECT team_canonical FROM dim_teams WHERE team_variant > 'C'"
    assert (
        collect_sorted_tuples(target.sql(query))
        == collect_sorted_tuples(lake.sql(query))
        == [("D",), ("E",), ("F",)]
    )
