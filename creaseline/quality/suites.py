"""Data quality check suites for each warehouse layer."""

from creaseline.quality.checks import (
    Check,
    accepted_range,
    accepted_values,
    not_null,
    relationships,
    unique,
)

INNINGS_NUMBERS = (1, 2, 3, 4)


def _primary_key_checks(table: str, key: str, *required_columns: str) -> list[Check]:
    return [unique(table, key), *not_null(table, key, *required_columns)]


def _match_grain_checks(table: str, *required_columns: str) -> list[Check]:
    foreign_key_check = relationships(
        table, "match_id", "gold.fact_matches", "match_id"
    )
    return [
        *_primary_key_checks(table, "match_id", *required_columns),
        foreign_key_check,
    ]


SILVER_CHECKS = [
    *_primary_key_checks(
        "silver.matches", "match_id", "season", "match_date", "team_home", "team_away"
    ),
    *not_null(
        "silver.deliveries", "match_id", "innings", "over_number", "ball_in_over"
    ),
    *not_null("silver.deliveries", "batting_team", "bowling_team"),
    relationships("silver.deliveries", "match_id", "silver.matches", "match_id"),
    accepted_values("silver.deliveries", "innings", INNINGS_NUMBERS),
    *_primary_key_checks("silver.venues", "page_title", "display_title"),
    *_primary_key_checks("silver.venue_aliases", "venue_alias", "page_title"),
    relationships("silver.venue_aliases", "page_title", "silver.venues", "page_title"),
    *_primary_key_checks("silver.fixtures", "fixture_id", "is_league"),
]

GOLD_CHECKS = [
    *_primary_key_checks("gold.dim_teams", "team_canonical", "team_short_name"),
    *_primary_key_checks("gold.dim_venues", "page_title", "display_title"),
    *_primary_key_checks("gold.dim_players", "player_name"),
    *_primary_key_checks(
        "gold.fact_matches",
        "match_id",
        "season",
        "match_date",
        "team_home",
        "team_away",
    ),
    *not_null("gold.fact_matches", "winner", "batting_first", "batting_first_won"),
    *(
        relationships("gold.fact_matches", team, "gold.dim_teams", "team_canonical")
        for team in ("team_home", "team_away", "winner")
    ),
    *_primary_key_checks(
        "gold.fact_ball_by_ball", "delivery_id", "match_id", "innings"
    ),
    relationships(
        "gold.fact_ball_by_ball", "match_id", "gold.fact_matches", "match_id"
    ),
    accepted_values("gold.fact_ball_by_ball", "innings", INNINGS_NUMBERS),
    *_primary_key_checks("gold.upcoming_fixtures", "fixture_id"),
]

FEATURE_CHECKS = [
    *_match_grain_checks("features.team_form", "match_date", "team_home", "team_away"),
    accepted_range("features.team_form", "team_home_form_5", 0, 1),
    accepted_range("features.team_form", "team_away_form_5", 0, 1),
    *_match_grain_checks(
        "features.head_to_head", "h2h_matches_played", "team_home_h2h_wins"
    ),
    accepted_range("features.head_to_head", "h2h_matches_played", 0),
    accepted_range("features.head_to_head", "team_home_h2h_wins", 0),
    accepted_range("features.head_to_head", "team_home_h2h_win_rate", 0, 1),
    *_match_grain_checks("features.venue_effects", "venue_matches_played"),
    accepted_range("features.venue_effects", "venue_matches_played", 0),
    accepted_range("features.venue_effects", "venue_bat_first_win_rate", 0, 1),
    *_match_grain_checks("features.temporal_features", "match_number_in_season"),
    accepted_range("features.temporal_features", "days_since_team_home_last_match", 0),
    accepted_range("features.temporal_features", "days_since_team_away_last_match", 0),
    accepted_range("features.temporal_features", "match_number_in_season", 1),
    *_match_grain_checks(
        "features.match_set", "match_date", "season", "batting_first_won", "split"
    ),
    accepted_values("features.match_set", "split", ("train", "val", "holdout")),
]

SUITES = {"silver": SILVER_CHECKS, "gold": GOLD_CHECKS, "features": FEATURE_CHECKS}
