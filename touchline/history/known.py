"""Point-in-time lookups, which the staging models cannot serve because they keep only the latest load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.models import current
from touchline.operators.asof import as_of_join
from touchline.operators.latest import latest_row
from touchline.operators.sequences import HOT_KEY_ROWS
from touchline.schemas import MATCH_KEY, TEAM_KEY

_TEAM_LOAD_KEY = (*TEAM_KEY, "loaded_at")


def join_teams_as_of_kickoff(
    raw_matches: DataFrame,
    raw_players: DataFrame,
    raw_teams: DataFrame,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join both teams in each current match that has a kickoff to the latest squad and team row loaded by then.

    This prevents data loaded after kickoff from leaking into model training. Loads are matched within the
    match's season, across all competitions.
    """
    matches = latest_row(
        raw_matches,
        MATCH_KEY,
        wanted=[*MATCH_KEY, "kickoff", "home_team_id", "away_team_id"],
    )
    unpivot_expr = (
        "stack(2, 'home', home_team_id, 'away', away_team_id) AS (venue, team_id)"
    )
    match_teams = current.with_kickoff_time(matches).selectExpr(
        "season_id", "match_id", unpivot_expr, "kickoff_at"
    )
    squad_members = raw_players.groupBy(*_TEAM_LOAD_KEY, "player_id").agg(
        *aliased_columns(on_loan="any(is_loan = 1)")
    )
    squads = squad_members.groupBy(*_TEAM_LOAD_KEY).agg(
        *aliased_columns(
            players="count(player_id)",
            loan_players="count(player_id) FILTER (WHERE on_loan)",
        )
    )
    teams = latest_row(
        raw_teams, _TEAM_LOAD_KEY, wanted=[*_TEAM_LOAD_KEY, "stadium_name", "capacity"]
    )
    return as_of_join(
        match_teams,
        {"squad": squads, "team": teams},
        TEAM_KEY,
        "kickoff_at",
        hot_rows=hot_rows,
    ).selectExpr(
        *match_teams.columns,
        "squad.loaded_at AS squad_loaded_at",
        "squad.players",
        "squad.loan_players",
        "team.loaded_at AS team_loaded_at",
        "team.stadium_name",
        "team.capacity",
    )
