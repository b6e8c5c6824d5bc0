"""The standings mart: each team's home, away and overall record per season.

The mart does not clean the source data. A team with only home or only away matches has null totals, a team
with several name variants has a row per home/away pair of variants, and a finished match without a score
counts as an away win. ``touchline.analytics.tables.league_table`` is the cleaned counterpart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import scoring
from touchline.functions.columns import comma_separated, aliased_columns
from touchline.operators.ranking import ASC, DESC, sort_columns, with_global_rank

PUBLISHED_ORDER = {
    "season_id": ASC,
    "total_points": DESC,
    "goal_difference": DESC,
    "goal_scored": DESC,
}

# Output column names for each metric: per venue, and summed over both venues.
_VENUE_COLUMN_NAMES = {
    "games": "total_{}_games",
    "points": "total_{}_points",
    "goals_for": "total_{}_scores",
    "goals_against": "total_{}_against",
    "goal_difference": "{}_goal_difference",
    "won": "{}_win",
    "drawn": "{}_draw",
    "lost": "{}_lose",
}
_OVERALL_COLUMN_NAMES = {
    "won": "total_win",
    "drawn": "total_draw",
    "lost": "total_lose",
    "goals_for": "goal_scored",
    "goals_against": "goal_against",
    "goal_difference": "goal_difference",
    "points": "total_points",
}
_OPPONENT = {"home": "away", "away": "home"}


def completed_matches(stg_matches: DataFrame) -> DataFrame:
    """Return the finished staged matches. A match later reloaded as unfinished is excluded."""
    return stg_matches.filter(scoring.is_finished())


def match_points(stg_matches: DataFrame) -> DataFrame:
    """Return the points and outcome (W, D or L) for both teams in every finished match."""
    outcomes_df = (
        completed_matches(stg_matches)
        .selectExpr(
            "*",
            f"{scoring.match_outcome('home_score_final', 'away_score_final')} AS home_team_status",
        )
        .selectExpr(
            "*", f"{scoring.opposite_outcome('home_team_status')} AS away_team_status"
        )
    )
    return outcomes_df.selectExpr(
        "season_id",
        "match_id",
        "home_team_id",
        "home_team",
        "home_score_final",
        "away_score_final",
        "away_team_id",
        "away_team",
        f"{scoring.points_for_outcome('home_team_status')} AS home_team_points",
        "home_team_status",
        f"{scoring.points_for_outcome('away_team_status')} AS away_team_points",
        "away_team_status",
        "loaded_at",
    )


def team_records(points_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``match_points`` by season, team, team name and ``venue``.

    Home and away sides are unpivoted into one aggregation, so the matches are scanned once regardless of source.
    Staging deduplicates match ids within a season, so no distinct count is needed.
    """
    stack_args = comma_separated(
        f"'{side}', {side}_team_id, {side}_team, {side}_team_status, {side}_team_points, {side}_score_final, "
        f"{opponent}_score_final"
        for side, opponent in _OPPONENT.items()
    )
    unpivoted_df = points_df.selectExpr(
        "*",
        f"stack(2, {stack_args}) AS (venue, team_id, team_name, result, gain, scored, conceded)",
    )
    return unpivoted_df.groupBy("season_id", "team_id", "team_name", "venue").agg(
        *aliased_columns(
            games="count(match_id)",
            won="count_if(result = 'W')",
            drawn="count_if(result = 'D')",
            lost="count_if(result = 'L')",
            points="sum(gain)",
            goals_for="sum(scored)",
            goals_against="sum(conceded)",
            goal_difference="sum(scored) - sum(conceded)",
            loaded_at="max(loaded_at)",
        )
    )


def venue_records(points_df: DataFrame, venue: str) -> DataFrame:
    """Return ``team_records`` filtered to one venue, ``home`` or ``away``."""
    return team_records(points_df).filter(F.col("venue") == venue).drop("venue")


def pair_home_away_records(records_df: DataFrame) -> DataFrame:
    """Return the full outer join of ``home`` and ``away`` records on season and team, as two struct columns.

    Uses a group-by because a self-join would compute the records twice. The collected arrays hold one record
    per team name variant, so they are bounded by the team's output rows. A record with a null join key matches
    nothing, so it gets its own group.
    """
    record_expr = f"struct({comma_separated(records_df.drop('venue').columns)})"
    null_key_group = F.expr(
        "IF(season_id IS NULL OR team_id IS NULL, struct(team_name, venue), NULL)"
    )
    venue_aggs = {
        venue: f"collect_list(IF(venue = '{venue}', {record_expr}, NULL))"
        for venue in _OPPONENT
    }
    teams_df = records_df.groupBy("season_id", "team_id", null_key_group).agg(
        *aliased_columns(**venue_aggs)
    )
    return teams_df.selectExpr("explode_outer(home) AS home", "away").selectExpr(
        "home", "explode_outer(away) AS away"
    )


def fact_standings(stg_matches: DataFrame) -> DataFrame:
    """Build the unsorted standings mart in a single pass over the staged matches."""
    return pair_home_away_records(team_records(match_points(stg_matches))).selectExpr(
        "home.season_id",
        "home.team_id",
        "home.team_name",
        "home.games + away.games AS total_games",
        *(
            f"{venue}.{metric} AS {name.format(venue)}"
            for venue in _OPPONENT
            for metric, name in _VENUE_COLUMN_NAMES.items()
        ),
        *(
            f"home.{metric} + away.{metric} AS {name}"
            for metric, name in _OVERALL_COLUMN_NAMES.items()
        ),
        "home.loaded_at",
        "IF(home.games IS NOT NULL, current_timestamp(), NULL) AS created_at",
    )


def sort_standings(standings_df: DataFrame) -> DataFrame:
    """Sort by season, then points, goal difference and goals scored. Null totals sort first within a season."""
    return standings_df.orderBy(*sort_columns(PUBLISHED_ORDER))


def with_standings_rank(standings_df: DataFrame) -> DataFrame:
    """Return the standings in published order, with a global rank across all seasons in ``place``."""
    summary_df = standings_df.selectExpr(
        "season_id",
        "team_id",
        "team_name",
        "total_points",
        "goal_difference",
        "goal_scored",
    )
    return with_global_rank(summary_df, PUBLISHED_ORDER)
