"""Team, team pair, venue and season timelines used to compute match features."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.operators.timelines import rolling_totals, running_totals
from creaseline.runtime import checkpoint
from creaseline.sources.lake import Lake

FORM_LENGTH = 5


def prepare_match_results(facts: DataFrame) -> DataFrame:
    """Select and checkpoint the input columns so that multiple timelines can reuse them."""
    result_columns = ("team_home", "team_away", "winner", "batting_first_won")
    return checkpoint(
        facts.select("match_id", "match_date", "season", "venue", *result_columns)
    )


def explode_team_results(facts: DataFrame) -> DataFrame:
    """Explode each match into one row per distinct non-null `team`, with a `won` flag."""
    team = F.expr("explode(array(team_home, nullif(team_away, team_home)))")
    team_matches = facts.withColumn("team", team).filter("team IS NOT NULL")
    return team_matches.withColumn("won", F.expr("team <=> winner"))


def team_pair_key() -> Column:
    """Build a join key from the two team names in sorted order; null if either is null."""
    pair_sql = "struct(least(team_home, team_away) AS first, greatest(team_home, team_away) AS second)"
    return F.expr(f"IF(team_home IS NULL OR team_away IS NULL, NULL, {pair_sql})")


def build_team_timeline(
    facts: DataFrame, form_length: int = FORM_LENGTH, start: DataFrame | None = None
) -> DataFrame:
    team, match_date, match_id, won = map(
        F.col, ("team", "match_date", "match_id", "won")
    )
    return rolling_totals(
        explode_team_results(facts),
        team,
        match_date,
        match_id,
        form_length,
        start,
        wins=won,
    )


def build_pair_timeline(facts: DataFrame, start: DataFrame | None = None) -> DataFrame:
    pair_key = team_pair_key()
    winner = F.col("winner")
    return running_totals(
        facts,
        pair_key,
        F.col("match_date"),
        start,
        first_wins=winner == pair_key["first"],
        second_wins=winner == pair_key["second"],
    )


def build_venue_timeline(facts: DataFrame, start: DataFrame | None = None) -> DataFrame:
    label = F.col("batting_first_won")
    return running_totals(
        facts,
        F.col("venue"),
        F.col("match_date"),
        start,
        wins=label,
        labelled=label.isNotNull(),
    )


def build_period_timeline(
    facts: DataFrame, period: Column, start: DataFrame | None = None
) -> DataFrame:
    return running_totals(facts, period, F.col("match_date"), start)


def filter_facts_before(facts: DataFrame, cutoff_date: date) -> DataFrame:
    """Return matches strictly before `cutoff_date` to prevent data leakage."""
    return facts.filter(F.col("match_date") < F.lit(cutoff_date))


@dataclass(frozen=True)
class ScoringHistory:
    """Timelines used to look up features for prediction requests.

    They have one row per key and date rather than per match, so a job that scores repeatedly can
    persist them once and avoid rescanning the fact table.
    """

    teams: DataFrame
    pairs: DataFrame
    venues: DataFrame
    years: DataFrame

    @classmethod
    def of(cls, facts: DataFrame) -> "ScoringHistory":
        facts = prepare_match_results(facts)
        year_timeline = build_period_timeline(facts, F.year("match_date"))
        return cls(
            build_team_timeline(facts),
            build_pair_timeline(facts),
            build_venue_timeline(facts),
            year_timeline,
        )

    def stored_in(self, lake: Lake) -> "ScoringHistory":
        """Write the timelines to the lake and return a history backed by those tables."""
        tables = {
            f"timelines.{name}": timeline for name, timeline in vars(self).items()
        }
        lake.replace_together(tables)
        return ScoringHistory(*map(lake.read, tables))
