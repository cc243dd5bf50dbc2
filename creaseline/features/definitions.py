"""The ten match features, defined once for both training and scoring.

Each feature is an expression over states from a point-in-time lookup at the start of the match
date: the struct columns `home` and `away` (the two teams), `pair`, `ground` and `period`. A state
is null when there is no prior match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listed in model input order.
FEATURE_NAMES = (
    "team_home_form_5",
    "team_away_form_5",
    "h2h_matches_played",
    "team_home_h2h_wins",
    "team_home_h2h_win_rate",
    "venue_matches_played",
    "venue_bat_first_win_rate",
    "days_since_team_home_last_match",
    "days_since_team_away_last_match",
    "match_number_in_season",
)

# Absolute tolerance for floating-point differences caused by evaluation order.
TOLERANCE = 1e-12


def form() -> dict[str, Column]:
    return {
        "team_home_form_5": F.expr("home.wins / home.events"),
        "team_away_form_5": F.expr("away.wins / away.events"),
    }


def head_to_head() -> dict[str, Column]:
    home_wins_sql = "IF(team_home <= team_away, pair.first_wins, pair.second_wins)"
    return {
        "h2h_matches_played": F.expr("coalesce(pair.events, 0)"),
        "team_home_h2h_wins": F.expr(f"coalesce({home_wins_sql}, 0)"),
        "team_home_h2h_win_rate": F.expr(f"{home_wins_sql} / pair.events"),
    }


def venue_effects(*, labelled_only: bool = False) -> dict[str, Column]:
    """Build venue features. Unlabelled matches count as bat-first losses unless `labelled_only`."""
    denominator = "ground.labelled" if labelled_only else "ground.events"
    return {
        "venue_matches_played": F.expr("coalesce(ground.events, 0)"),
        "venue_bat_first_win_rate": F.expr(f"try_divide(ground.wins, {denominator})"),
    }


def build_temporal_features(as_of_date: Column) -> dict[str, Column]:
    return {
        "days_since_team_home_last_match": F.datediff(as_of_date, "home.last_day"),
        "days_since_team_away_last_match": F.datediff(as_of_date, "away.last_day"),
        "match_number_in_season": F.expr("coalesce(period.events, 0) + 1"),
    }


def build_feature_columns(
    as_of_date: Column, *, labelled_only: bool = False
) -> list[Column]:
    features = (
        form()
        | head_to_head()
        | venue_effects(labelled_only=labelled_only)
        | build_temporal_features(as_of_date)
    )
    return [features[name].alias(name) for name in FEATURE_NAMES]


def differs(left: Column, right: Column) -> Column:
    """Return whether two feature values differ by more than `TOLERANCE` or only one is null."""
    return F.coalesce(F.abs(left - right) > TOLERANCE, left.isNull() != right.isNull())
