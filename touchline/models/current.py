"""Current state derived from the raw load history, keeping the raw tables' schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from touchline.functions import scoring
from touchline.functions.casts import wall_clock
from touchline.functions.columns import aliased_columns
from touchline.operators.latest import latest_row, latest_snapshot
from touchline.schemas import MATCH_KEY, TEAM_KEY

IS_FIXTURE = "home_team_id <> away_team_id"
IS_RESULT = (
    f"{scoring.is_finished()} AND home_score >= 0 AND away_score >= 0 AND {IS_FIXTURE}"
)
HAS_ATTENDANCE = f"{scoring.is_finished()} AND attendance > 0"
IS_MEMBER = "player_id IS NOT NULL AND team_id IS NOT NULL"

# Maps each unpivoted column to its source columns for the home and away side.
_SIDE_COLUMNS = {
    "team_id": ("home_team_id", "away_team_id"),
    "team_name": ("home_team", "away_team"),
    "opponent_id": ("away_team_id", "home_team_id"),
    "goals_for": ("home_score", "away_score"),
    "goals_against": ("away_score", "home_score"),
    "halftime_for": ("home_score_ht", "away_score_ht"),
    "halftime_against": ("away_score_ht", "home_score_ht"),
    "cards_for": ("home_redcard", "away_redcard"),
    "cards_against": ("away_redcard", "home_redcard"),
}

# Maps each measure of a team's record to the contribution of one ``unpivot_sides`` row.
RECORD_MEASURE_EXPRS = {
    "played": "1",
    "won": "int(outcome = 'W')",
    "drawn": "int(outcome = 'D')",
    "lost": "int(outcome = 'L')",
    "goals_for": "goals_for",
    "goals_against": "goals_against",
    "goal_difference": "(goals_for - goals_against)",
    "points": "points",
}


def teams(raw_teams: DataFrame) -> DataFrame:
    """Return the latest row per team and season. Teams missing from later loads are retained."""
    return latest_row(raw_teams, TEAM_KEY)


def squads(raw_players: DataFrame) -> DataFrame:
    """Return the latest squad snapshot per team and season, which excludes players who have left."""
    return latest_snapshot(raw_players, TEAM_KEY)


def matches(raw_matches: DataFrame) -> DataFrame:
    """Return the latest row per match and season, regardless of status."""
    return latest_row(raw_matches, MATCH_KEY)


def results(current_matches: DataFrame) -> DataFrame:
    """Return finished matches with two distinct, non-null teams and non-negative scores."""
    return current_matches.filter(IS_RESULT)


def with_kickoff_time(current_matches: DataFrame) -> DataFrame:
    """Parse the kickoff into ``kickoff_at``, dropping matches where it cannot be parsed."""
    return current_matches.selectExpr(
        "*", f"{wall_clock('kickoff')} AS kickoff_at"
    ).filter("kickoff_at IS NOT NULL")


def unpivot_sides(current_matches: DataFrame) -> DataFrame:
    """Unpivot each match into a home row and an away row, with ``venue``, ``outcome`` and ``points``."""
    available_columns = set(current_matches.columns)
    side_exprs = [
        f"IF(venue = 'home', {home}, {away}) AS {name}"
        for name, (home, away) in _SIDE_COLUMNS.items()
        if {home, away} <= available_columns
    ]
    return (
        current_matches.selectExpr("*", "explode(array('home', 'away')) AS venue")
        .selectExpr("*", *side_exprs)
        .selectExpr(
            "*", f"{scoring.match_outcome('goals_for', 'goals_against')} AS outcome"
        )
        .selectExpr("*", f"{scoring.points_for_outcome('outcome')} AS points")
    )


def get_memberships(current_squads: DataFrame) -> DataFrame:
    """Return the distinct (player, season, team) combinations, excluding null player and team ids."""
    return (
        current_squads.filter(IS_MEMBER)
        .selectExpr("player_id", "season_id", "team_id")
        .distinct()
    )


def record_aggregates(
    measures: Iterable[str] = tuple(RECORD_MEASURE_EXPRS), weight: str = "1"
) -> list[Column]:
    """Build aggregates over ``unpivot_sides`` rows for the given measures. A ``weight`` of -1 retracts a result."""
    return aliased_columns(
        **{name: f"sum({weight} * {RECORD_MEASURE_EXPRS[name]})" for name in measures}
    )


def most_common_name(count_expr: str) -> str:
    """Build an aggregate for the most frequent non-null ``team_name``, given one row per spelling.

    Ties go to the smallest name.
    """
    return (
        f"min(IF(team_name IS NULL, NULL, struct(-{count_expr}, team_name))).team_name"
    )
