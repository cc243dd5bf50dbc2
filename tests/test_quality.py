import json

from creaseline.features import tables
from creaseline.quality import delivery_keys, queries, suites
from creaseline.warehouse import gold
from tests import builders as make
from tests.support import physical_plan, collect_sorted_tuples


def test_delivery_key_check_fails_only_on_duplicates(spark, lake):
    def check_keys(*keys: tuple) -> bool:
        balls = [make.delivery_row(*key, runs_total=n) for n, key in enumerate(keys)]
        deliveries_df = make.table(spark, "silver_deliveries", balls)
        return delivery_keys.check_delivery_keys(lake, deliveries_df)

    keys_with_gaps = [
        ("1", 1, 1, 1),
        ("1", 1, 1, 4),
        ("1", 1, 3, 2),
        ("1", 6, -2, -1),
        ("2", 1, 0, 0),
    ]
    assert (
        check_keys(*keys_with_gaps)
        and lake.read(delivery_keys.DUPLICATE_DELIVERIES).isEmpty()
    )
    assert not check_keys(*keys_with_gaps, keys_with_gaps[1], keys_with_gaps[1])
    assert collect_sorted_tuples(lake.read(delivery_keys.KEY_REPORT)) == [
        ("1", 1, 5, 1, 2, 3),
        ("1", 6, 1, 0, 0, 0),
        ("2", 1, 1, 0, 0, 0),
    ]
    assert collect_sorted_tuples(
        lake.read(delivery_keys.DUPLICATE_DELIVERIES), "runs_total"
    ) == [(1,), (5,), (6,)]


def test_suites_have_no_duplicate_checks():
    layers = (suites.SILVER_CHECKS, suites.GOLD_CHECKS, suites.FEATURE_CHECKS)
    assert (
        [len(layer) for layer in layers]
        == [len(set(layer)) for layer in layers]
        == [24, 28, 37]
    )


def test_fact_balls_is_not_sorted_for_quality_checks(spark, odd_data_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_balls_df = queries._build_gold_tables(spark, odd_data_dir)[gold.FACT_BALLS]
    assert "Sort" not in physical_plan(fact_balls_df)
