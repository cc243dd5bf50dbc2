"""Features describing the state of a run chase before each delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.operators.ordered import sum_before
from creaseline.warehouse.gold import filter_decided_matches

WICKETS_PER_INNINGS = 10
BALLS_PER_OVER = 6
REBOWLED_EXTRAS = ("wides", "noballs")

_RUNNING_TOTAL_COLUMNS = ("runs", "wickets", "legal")


def compute_chase_state(
    deliveries: DataFrame, matches: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute runs, wickets, run rate and runs needed before each second-innings delivery.

    Only decided matches are included, and rain rules are ignored. Running totals are computed
    across a match's overs and then within each over, so no window partition holds all of a match's
    deliveries. `passthrough_cols` are copied unchanged from `deliveries`.
    """
    is_rebowled = F.col("extras_type").isin(*REBOWLED_EXTRAS)
    balls = deliveries.filter(F.col("innings").isin(1, 2)).select(
        "match_id",
        "innings",
        "over_number",
        "ball_in_over",
        *passthrough_cols,
        F.col("runs_total").alias("runs"),
        F.isnotnull("wicket_kind").cast("tinyint").alias("wickets"),
        (~is_rebowled.eqNullSafe(True)).cast("tinyint").alias("legal"),
    )
    is_chase = F.col("innings") == 2

    # Aggregate the first innings into one row with a null over number, which sorts first.
    overs = balls.groupBy(
        "match_id", F.when(is_chase, F.col("over_number")).alias("over_number")
    )
    overs = overs.agg(
        F.sum(F.when(~is_chase, F.col("runs"))).alias("first_innings"),
        *(
            F.sum(F.when(is_chase, F.col(c)).otherwise(0)).alias(c)
            for c in _RUNNING_TOTAL_COLUMNS
        ),
    )
    match_window = Window.partitionBy("match_id").orderBy("over_number")
    over_start_totals = overs.join(
        filter_decided_matches(matches).select("match_id"), "match_id"
    ).select(
        "match_id",
        "over_number",
        (F.max("first_innings").over(match_window) + 1).alias("target"),
        *(
            sum_before(c, match_window).alias(f"earlier_{c}")
            for c in _RUNNING_TOTAL_COLUMNS
        ),
    )

    over_window = Window.partitionBy("match_id", "over_number").orderBy("ball_in_over")
    within_over_totals = balls.filter(is_chase).withColumns(
        {c: sum_before(c, over_window) for c in _RUNNING_TOTAL_COLUMNS}
    )
    states = within_over_totals.join(over_start_totals, ["match_id", "over_number"])
    runs, wickets, legal_balls = (
        F.col(f"earlier_{c}") + F.col(c) for c in _RUNNING_TOTAL_COLUMNS
    )
    return states.select(
        "match_id",
        "over_number",
        "ball_in_over",
        runs.alias("runs_scored"),
        (WICKETS_PER_INNINGS - wickets).alias("wickets_in_hand"),
        legal_balls.alias("legal_balls"),
        F.try_divide(BALLS_PER_OVER * runs, legal_balls).alias("run_rate"),
        (F.col("target") - runs).alias("runs_needed"),
        *passthrough_cols,
    )
