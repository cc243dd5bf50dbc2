from pyspark.sql import functions as F

from creaseline.features.history import ScoringHistory
from creaseline.features.requests import with_features
from creaseline.warehouse import gold
from tests import builders as make
from tests.support import collect_sorted_tuples


def test_requests_are_read_once_for_all_timelines(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read(_) -> bool:
        rows_read.add(1)
        return True

    matches_df = make.table(
        spark, "silver_matches", [make.match("m1", 1, "A", "B", "A")]
    )
    history = ScoringHistory.of(gold.fact_matches(matches_df, make.team_aliases(spark)))
    teams = {"team_home": "A", "team_away": "B"}
    rows = [teams | {"request_id": n, "target_date": make.day(n)} for n in (1, 2, 3)]
    requests_df = make.table(spark, "prediction_requests", rows).filter(
        count_read("request_id")
    )
    features_df = with_features(requests_df, history)
    assert len(collect_sorted_tuples(features_df)) == rows_read.value == 3
    assert collect_sorted_tuples(features_df, "request_id", "h2h_matches_played") == [
        (1, 0),
        (2, 1),
        (3, 1),
    ]
