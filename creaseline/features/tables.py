"""Feature tables and the wide training table for decided matches."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.features import definitions, history
from creaseline.operators.timelines import Lookup, with_prior_states
from creaseline.runtime import broadcast_if_small, checkpoint

MATCH_SET = "features.match_set"
FEATURE_TABLES = (
    "features.team_form",
    "features.head_to_head",
    "features.venue_effects",
    "features.temporal_features",
    MATCH_SET,
)
TIMELINES = ("pair", "team", "ground", "season")

# Date of the latest match that contributed to a feature row. Used by the leakage check.
LATEST_SOURCE_DATE_COLUMN = "newest_source_date"

CONTEXT_COLUMNS = (
    "match_id",
    "match_date",
    "season",
    "team_home",
    "team_away",
    "venue",
    "city",
    "toss_winner",
    "toss_decision",
    "batting_first",
)


@dataclass(frozen=True)
class SplitRule:
    """Rule that assigns matches to the train and validation splits; the rest go to holdout.

    With a longer history, list every early season in `train_seasons` or it also goes to holdout.
    """

    train_seasons: tuple[str, ...] = ("2022",)
    val_season: str = "2023"
    val_before: date = date(2023, 5, 1)

    def split(self) -> Column:
        season = F.col("season")
        match_date = F.col("match_date")
        return (
            F.when(season.isin(*self.train_seasons), "train")
            .when(
                (season == self.val_season) & (match_date < F.lit(self.val_before)),
                "val",
            )
            .otherwise("holdout")
        )


DEFAULT_SPLIT = SplitRule()


def team_form(facts: DataFrame) -> DataFrame:
    """Compute each team's win rate over its previous five matches, home or away, across seasons."""
    return _select_team_form(_join_prior_states(facts, _build_team_lookup))


def head_to_head(facts: DataFrame) -> DataFrame:
    """Compute the prior head-to-head record from the current home team's perspective."""
    return _select_head_to_head(_join_prior_states(facts, _build_pair_lookup))


def venue_effects(facts: DataFrame) -> DataFrame:
    """Compute the prior bat-first win rate by venue name, without resolving aliases."""
    return _select_venue_effects(_join_prior_states(facts, _build_venue_lookup))


def temporal_features(facts: DataFrame) -> DataFrame:
    """Compute each team's rest days and the season match number, which same-day matches share."""
    return _select_temporal_features(
        _join_prior_states(facts, _build_team_lookup, _build_season_lookup)
    )


def match_set(facts: DataFrame, split_rule: SplitRule = DEFAULT_SPLIT) -> DataFrame:
    """Build the training table: context, the ten features, label and split for each match.

    States are looked up in one pass over the facts. This avoids joining the four feature tables,
    each of which has as many rows as the fact table.
    """
    return _select_match_set(
        _join_prior_states(
            facts,
            _build_pair_lookup,
            _build_team_lookup,
            _build_venue_lookup,
            _build_season_lookup,
        ),
        split_rule,
    )


def build_feature_layer(
    facts: DataFrame, split_rule: SplitRule = DEFAULT_SPLIT
) -> dict[str, DataFrame]:
    """Return all five tables by name, projected from one checkpointed pass over the facts."""
    facts_with_states = checkpoint(
        _join_prior_states(
            facts,
            _build_pair_lookup,
            _build_team_lookup,
            _build_venue_lookup,
            _build_season_lookup,
        )
    )
    return build_feature_tables(facts_with_states, split_rule)


def build_feature_tables(
    rows: DataFrame, split_rule: SplitRule
) -> dict[str, DataFrame]:
    """Build the `FEATURE_TABLES` from facts with all prior states from `build_timeline_lookups`."""
    selectors = (
        _select_team_form,
        _select_head_to_head,
        _select_venue_effects,
        _select_temporal_features,
    )
    projections = [
        *(selector(rows) for selector in selectors),
        _select_match_set(rows, split_rule),
    ]
    return dict(zip(FEATURE_TABLES, projections, strict=True))


def build_timeline_lookups(
    facts: DataFrame, start: Mapping[str, DataFrame]
) -> dict[str, Lookup]:
    """Build the `TIMELINES` lookups, resuming each from its last states in `start` if present."""
    match_results = history.prepare_match_results(facts)
    lookup_builders = zip(
        TIMELINES,
        (
            _build_pair_lookup,
            _build_team_lookup,
            _build_venue_lookup,
            _build_season_lookup,
        ),
        strict=True,
    )
    return {
        name: build_lookup(match_results, start.get(name))
        for name, build_lookup in lookup_builders
    }


def compute_canonical_venue_effects(
    facts: DataFrame, venue_aliases: DataFrame
) -> DataFrame:
    """Compute `venue_effects` after mapping each venue alias to its canonical page title."""
    facts_with_titles = facts.join(
        broadcast_if_small(venue_aliases), F.expr("venue = venue_alias"), "left"
    )
    return venue_effects(
        facts_with_titles.withColumn("venue", F.col("page_title"))
    ).selectExpr(
        "match_id",
        "match_date",
        "venue AS page_title",
        "venue_matches_played AS ground_matches_played",
        "venue_bat_first_win_rate AS ground_bat_first_win_rate",
    )


def _build_team_lookup(facts: DataFrame, start: DataFrame | None = None) -> Lookup:
    join_keys = {"home": F.col("team_home"), "away": F.col("team_away")}
    return history.build_team_timeline(facts, start=start), join_keys


def _build_pair_lookup(facts: DataFrame, start: DataFrame | None = None) -> Lookup:
    return history.build_pair_timeline(facts, start), {"pair": history.team_pair_key()}


def _build_venue_lookup(facts: DataFrame, start: DataFrame | None = None) -> Lookup:
    return history.build_venue_timeline(facts, start), {"ground": F.col("venue")}


def _build_season_lookup(facts: DataFrame, start: DataFrame | None = None) -> Lookup:
    return history.build_period_timeline(facts, F.col("season"), start), {
        "period": F.col("season")
    }


def _join_prior_states(
    facts: DataFrame, *lookup_builders: Callable[[DataFrame], Lookup]
) -> DataFrame:
    match_results = (
        history.prepare_match_results(facts) if len(lookup_builders) > 1 else facts
    )
    lookups = [build_lookup(match_results) for build_lookup in lookup_builders]
    return with_prior_states(facts, F.col("match_date"), lookups, own_events=True)


def _select_feature_table(
    rows: DataFrame,
    context_columns: list[str],
    features: dict[str, Column],
    state_columns: list[str],
) -> DataFrame:
    latest_source_date = F.array_max(
        F.array(*(f"{state}.last_day" for state in state_columns))
    )
    feature_columns = (expr.alias(name) for name, expr in features.items())
    return rows.select(
        "match_id",
        "match_date",
        *context_columns,
        *feature_columns,
        latest_source_date.alias(LATEST_SOURCE_DATE_COLUMN),
    )


def _select_team_form(rows: DataFrame) -> DataFrame:
    return _select_feature_table(
        rows, ["team_home", "team_away"], definitions.form(), ["home", "away"]
    )


def _select_head_to_head(rows: DataFrame) -> DataFrame:
    return _select_feature_table(
        rows, ["team_home", "team_away"], definitions.head_to_head(), ["pair"]
    )


def _select_venue_effects(rows: DataFrame) -> DataFrame:
    return _select_feature_table(
        rows, ["venue"], definitions.venue_effects(), ["ground"]
    )


def _select_temporal_features(rows: DataFrame) -> DataFrame:
    features = definitions.build_temporal_features(F.col("match_date"))
    return _select_feature_table(rows, [], features, ["home", "away", "period"])


def _select_match_set(rows: DataFrame, split_rule: SplitRule) -> DataFrame:
    features = definitions.build_feature_columns(F.col("match_date"))
    split = split_rule.split().alias("split")
    return rows.select(*CONTEXT_COLUMNS, *features, "batting_first_won", split)
