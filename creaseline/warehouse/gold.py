"""Gold-layer star schema: two fact tables, three dimension tables and upcoming fixtures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.text import surrogate_key
from creaseline.runtime import broadcast_if_small

FACT_MATCHES = "gold.fact_matches"
FACT_BALLS = "gold.fact_ball_by_ball"
DIM_TEAMS = "gold.dim_teams"
DIM_PLAYERS = "gold.dim_players"

TEAM_COLUMNS = ("team_home", "team_away", "toss_winner", "winner")

# Match columns denormalized into the ball-by-ball fact table.
BALL_CONTEXT_COLUMNS = ("match_id", "season", "match_date", "venue")


def filter_decided_matches(matches: DataFrame) -> DataFrame:
    """Keep matches with a winner. Excludes no-results and ties, even if settled by a super over."""
    return matches.filter("winner IS NOT NULL")


def build_team_name_lookup(team_aliases: DataFrame) -> DataFrame:
    """Map each variant to one canonical name, so duplicate aliases cannot cause join fan-out."""
    aliases = team_aliases.dropna(subset=["team_variant", "team_canonical"])
    return aliases.groupBy("team_variant").agg(
        F.min("team_canonical").alias("team_canonical")
    )


def with_canonical_teams(
    df: DataFrame, team_aliases: DataFrame, *columns: str
) -> DataFrame:
    """Replace team names in `columns` with their canonical names, or null if unmapped."""
    team_names = broadcast_if_small(build_team_name_lookup(team_aliases))
    for column in columns:
        lookup = team_names.toDF("_spelling", "_name")
        joined = df.join(lookup, F.expr(f"{column} = _spelling"), "left")
        df = joined.withColumn(column, F.col("_name")).drop("_spelling", "_name")
    return df


def batting_first() -> Column:
    """Return the team batting first: the toss winner if it chose to bat, else its opponent."""
    toss_loser = "IF(toss_winner = team_home, team_away, team_home)"
    return F.expr(f"IF(toss_decision = 'bat', toss_winner, {toss_loser})")


def fact_matches(matches: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Return decided matches with canonical team names, who batted first and whether they won.

    Matches with an unmapped team are retained, with that team set to null.
    """
    decided_matches = filter_decided_matches(matches).select(
        "match_id",
        "season",
        "match_date",
        "venue",
        "city",
        "team_home",
        "team_away",
        "toss_winner",
        "toss_decision",
        "winner",
        "win_margin_type",
        "win_margin",
        "method",
    )
    bat_first_team = batting_first()
    return with_canonical_teams(
        decided_matches, team_aliases, *TEAM_COLUMNS
    ).withColumns(
        {
            "batting_first": bat_first_team,
            "batting_first_won": bat_first_team == F.col("winner"),
        }
    )


def fact_ball_by_ball(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return deliveries of decided matches with a surrogate key. Team names are left as is."""
    match_context = filter_decided_matches(matches).select(*BALL_CONTEXT_COLUMNS)
    key = surrogate_key("match_id", "innings", "over_number", "ball_in_over")
    return deliveries.join(match_context, "match_id").select(
        key.alias("delivery_id"),
        *match_context.columns,
        *deliveries.drop("match_id").columns,
    )


def dim_teams(matches: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Return the canonical and short names of mapped teams that appear in any match."""
    return resolve_team_variants(count_team_variants(matches), team_aliases)


def count_team_variants(matches: DataFrame) -> DataFrame:
    """Count match appearances per `team_variant`."""
    variants = matches.select(
        F.explode(F.array("team_home", "team_away")).alias("team_variant")
    )
    return variants.dropna().groupBy("team_variant").count()


def resolve_team_variants(variants: DataFrame, team_aliases: DataFrame) -> DataFrame:
    matched_aliases = team_aliases.join(variants, "team_variant", "left_semi")
    resolved_aliases = matched_aliases.filter("team_canonical IS NOT NULL")
    return resolved_aliases.select("team_canonical", "team_short_name").distinct()


def unpivot_player_roles(deliveries: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each delivery into three rows with `id_columns`, `role` and `player_name`."""
    roles = ["batter", "non_striker", "bowler"]
    return deliveries.unpivot(list(id_columns), roles, "role", "player_name")


def dim_players(deliveries: DataFrame) -> DataFrame:
    """Return one row per player, with match and ball counts for batting and bowling."""
    role = F.col("role")
    player_match_stats = (
        unpivot_player_roles(deliveries, "match_id")
        .groupBy("player_name", "match_id")
        .agg(
            F.bool_or(role != "bowler").alias("batted"),
            F.count_if(role == "batter").alias("faced"),
            F.count_if(role == "bowler").alias("bowled"),
        )
    )
    return player_match_stats.groupBy("player_name").agg(
        F.count_if("batted").alias("matches_batted"),
        F.count_if(F.col("bowled") > 0).alias("matches_bowled"),
        F.sum("faced").alias("balls_faced"),
        F.sum("bowled").alias("balls_bowled"),
    )


def dim_venues(venues: DataFrame) -> DataFrame:
    return venues.select(
        "page_title",
        "display_title",
        "description",
        "latitude",
        "longitude",
        "page_url",
    )


def upcoming_fixtures(fixtures: DataFrame) -> DataFrame:
    """Return league fixtures without a winner. There is no date filter, so washouts remain."""
    status = F.col("status")
    is_undecided = status.isNull() | ~status.ilike("%won by%")
    return fixtures.filter(F.col("is_league") & is_undecided).select(
        "fixture_id",
        "match_name",
        "match_date",
        "team_1",
        "team_2",
        "venue",
        "status",
        "series_name",
    )
