"""Ball-by-ball win probability model for the chasing team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.evaluation.sigmoid import fit_sigmoids
from creaseline.features.chase import compute_chase_state
from creaseline.features.tables import DEFAULT_SPLIT, SplitRule
from creaseline.models.encoding import filter_split
from creaseline.models.folds import require_labels
from creaseline.models.logistic import Logistic
from creaseline.models.training import TrainingRun, log_metrics_with_baseline
from creaseline.runtime import scratch_table
from creaseline.sources.lake import Lake

CHASE_INPUTS = ("run_rate", "wickets_in_hand", "runs_needed", "legal_balls")


def build_chase_examples(
    deliveries: DataFrame, matches: DataFrame, split_rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Return one row per ball of a chase with a known target; `label` is 1 if the batting team won."""
    outcomes = matches.select("match_id", "winner", split_rule.split().alias("split"))
    states = compute_chase_state(deliveries, matches, "batting_team").filter(
        "runs_needed IS NOT NULL"
    )
    label = F.expr("int(batting_team <=> winner) AS label")
    return states.join(outcomes, "match_id").select(
        "match_id", "over_number", "ball_in_over", "split", label, *CHASE_INPUTS
    )


def train_chase_model(
    lake: Lake,
    deliveries: DataFrame,
    matches: DataFrame,
    split_rule: SplitRule = DEFAULT_SPLIT,
) -> TrainingRun:
    """Fit a logistic model on the training split, calibrate it on validation and score every ball.

    All balls in a match share its outcome, so the data is split by match and no folds are used.
    Raises ValueError if the training split lacks either class or the validation split is empty.
    """
    examples = scratch_table(
        build_chase_examples(deliveries, matches, split_rule), "chases"
    )
    train = filter_split(examples, "train")
    require_labels(train, at_least=1)
    if filter_split(examples, "val").isEmpty():
        raise ValueError("calibration needs validation rows")
    scored = Logistic(CHASE_INPUTS).fit(train).with_score(examples, "score")
    sigmoid = fit_sigmoids(filter_split(scored, "val"), "split", "score")["val"]
    scores = scored.withColumn("probability", sigmoid(F.col("score"))).drop(
        "score", *CHASE_INPUTS
    )
    parameters = {"inputs": ", ".join(CHASE_INPUTS), "calibration": "sigmoid on val"}
    return log_metrics_with_baseline(lake, "chase", scores, train, parameters)
