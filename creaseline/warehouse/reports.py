"""Summaries and listings over the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.percentages import percent
from creaseline.operators.ordered import top_rows, with_position

LISTED_COLUMNS = (
    "match_id",
    "season",
    "match_date",
    "venue",
    "city",
    "team_home",
    "team_away",
    "toss_winner",
    "toss_decision",
    "batting_first",
    "winner",
    "batting_first_won",
    "win_margin_type",
    "win_margin",
)

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_PRECISION = 14

# Win record, mean form and upcoming fixtures per team, for the warehouse or its serving copy. Each
# table is aggregated to one row per team before joining on team, to avoid skew from hot keys.
TEAM_OVERVIEW_SQL = """
    WITH results AS (
        SELECT team, venue, count(*) AS played, count_if(winner = team) AS won
        FROM gold.fact_matches
        LATERAL VIEW explode(array(team_home, nullif(team_away, team_home))) AS team
        GROUP BY team, venue
    ), records AS (
        SELECT team, sum(played) AS played, sum(won) AS won,
               sum(played) FILTER (WHERE display_title IS NOT NULL) AS at_known_venues
        FROM results
        LEFT JOIN (SELECT DISTINCT display_title FROM gold.dim_venues) ON venue = display_title
        GROUP BY team
    ), forms AS (
        SELECT team, avg(if(team = team_home, team_home_form_5, team_away_form_5)) AS mean_form
        FROM features.match_set
        LATERAL VIEW explode(array(team_home, nullif(team_away, team_home))) AS team
        GROUP BY team
    ), planned AS (
        SELECT team, count(*) AS upcoming
        FROM gold.upcoming_fixtures
        LATERAL VIEW explode(array(team_1, nullif(team_2, team_1))) AS team
        GROUP BY team
    )
    SELECT team, coalesce(played, 0) AS played, coalesce(won, 0) AS won,
           coalesce(at_known_venues, 0) AS at_known_venues, mean_form,
           coalesce(upcoming, 0) AS upcoming
    FROM (SELECT DISTINCT team_canonical AS team FROM gold.dim_teams)
    LEFT JOIN records USING (team)
    LEFT JOIN forms USING (team)
    LEFT JOIN planned USING (team)
"""


def compute_overview(facts: DataFrame) -> DataFrame:
    """Return one row with the decided match count, season count and bat-first win percentage."""
    return facts.agg(
        F.count("*").alias("match_count"),
        F.countDistinct("season").alias("season_count"),
        (100 * F.avg(F.col("batting_first_won").cast("int"))).alias(
            "bat_first_win_pct"
        ),
    )


def summarize_by_season(facts: DataFrame) -> DataFrame:
    win_count = F.count_if("batting_first_won")
    labelled_count = F.count("batting_first_won")
    return facts.groupBy("season").agg(
        F.count("*").alias("match_count"),
        labelled_count.alias("labelled_count"),
        percent(win_count, labelled_count).alias("bat_first_win_pct"),
    )


def build_match_listing(facts: DataFrame) -> DataFrame:
    """Return all match facts, numbered by date and match ID for pagination."""
    numbered_df = with_position(
        facts.select(*LISTED_COLUMNS), [], ["match_date", "match_id"]
    )
    return numbered_df.select("position", *LISTED_COLUMNS)


def latest(facts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the `limit` most recent match facts, numbered oldest first."""
    return top_rows(
        facts.select(*LISTED_COLUMNS), ["match_date", "match_id"], limit, last=True
    )


def build_scorecards(balls: DataFrame) -> DataFrame:
    """Aggregate ball-by-ball facts into totals per innings."""
    return balls.groupBy("match_id", "innings", "season", "match_date", "venue").agg(
        F.count("*").alias("balls"),
        F.sum("runs_total").alias("runs"),
        F.sum("runs_extras").alias("extras"),
        F.count_if(F.col("runs_batter").isin(4, 6)).alias("boundaries"),
        F.count("wicket_kind").alias("wickets"),
    )


def summarize_star_schema(
    facts: DataFrame, balls: DataFrame, players: DataFrame
) -> DataFrame:
    """Return one row per match and per player, for reconciling two builds of the star schema."""
    totals = balls.groupBy("match_id").agg(
        F.count("*").alias("balls"), F.sum("runs_total").alias("runs")
    )
    attrs = facts.select(
        "match_id", "season", "match_date", "venue", "winner", "batting_first_won"
    )
    match_summary = attrs.join(totals, "match_id", "full").fillna(
        {"balls": 0, "runs": 0}
    )

    def to_entities(kind: str, df: DataFrame) -> DataFrame:
        key, *value_columns = df.columns
        return df.select(
            F.lit(kind).alias("kind"), F.col(key).alias("entity_id"), *value_columns
        )

    matches = to_entities("match", match_summary)
    return matches.unionByName(to_entities("player", players), allowMissingColumns=True)


def list_distinct_values(
    teams: DataFrame, facts: DataFrame, venue_aliases: DataFrame
) -> DataFrame:
    """List the sorted distinct teams, venues and venue pages available to requests and fetches."""
    values = (
        teams.select(
            F.lit("team").alias("kind"), F.col("team_canonical").alias("value")
        )
        .union(facts.select(F.lit("venue"), "venue"))
        .union(venue_aliases.select(F.lit("page_title"), "page_title"))
    )
    return with_position(values.dropna().distinct(), ["kind"], ["value"]).drop(
        "group_size"
    )


def estimate_player_counts(balls: DataFrame) -> DataFrame:
    """Count balls and estimate distinct batters and matchups per season and batting team.

    HyperLogLog sketches are fixed-size and merged map-side, so player names are never shuffled.
    """

    def build_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_PRECISION)

    batters_sketch = F.hll_union(build_sketch("batter"), build_sketch("non_striker"))
    return balls.groupBy("season", "batting_team").agg(
        F.count("*").alias("balls"),
        F.hll_sketch_estimate(batters_sketch).alias("batters"),
        F.hll_sketch_estimate(build_sketch("batter", "bowler")).alias("matchups"),
    )
