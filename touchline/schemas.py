"""Schemas and keys of the stored tables.

A schema maps column names to Spark types. Column order matters: ties on load time are broken by
comparing columns from left to right.
"""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

RAW_TEAMS: Schema = {
    "team_id": "string",
    "season_id": "bigint",
    "team_name": "string",
    "short_name": "string",
    "abbreviation": "string",
    "stadium_name": "string",
    "city": "string",
    "capacity": "bigint",
    "country": "string",
    "loaded_at": "timestamp_ntz",
    "competition_id": "bigint",
}

RAW_PLAYERS: Schema = {
    "team_id": "string",
    "season_id": "bigint",
    "team_name": "string",
    "player_id": "string",
    "display_name": "string",
    "first_name": "string",
    "last_name": "string",
    "position": "string",
    "shirt_num": "bigint",
    "birth_date": "string",
    "joined_club": "string",
    "nationality": "string",
    "height_cm": "double",
    "weight_kg": "double",
    "preferred_foot": "string",
    "is_loan": "bigint",
    "loaded_at": "timestamp_ntz",
    "competition_id": "bigint",
}

RAW_MATCHES: Schema = {
    "match_id": "string",
    "season_id": "bigint",
    "matchweek": "bigint",
    "kickoff": "string",
    "status": "string",
    "result_type": "string",
    "ground": "string",
    "home_team": "string",
    "home_team_id": "string",
    "home_abbr": "string",
    "home_score_ht": "bigint",
    "home_score": "bigint",
    "home_redcard": "bigint",
    "away_team": "string",
    "away_team_id": "string",
    "away_abbr": "string",
    "away_score_ht": "bigint",
    "away_score": "bigint",
    "away_redcard": "bigint",
    "attendance": "bigint",
    "loaded_at": "timestamp_ntz",
    "competition_id": "bigint",
}

RAW_TABLES = {
    "raw_teams": RAW_TEAMS,
    "raw_players": RAW_PLAYERS,
    "raw_matches": RAW_MATCHES,
}
RAW_IDS = {
    "raw_teams": "team_id",
    "raw_players": "player_id",
    "raw_matches": "match_id",
}

FETCH_RUNS: Schema = {
    "run_id": "bigint",
    "competition_id": "bigint",
    "season_start": "bigint",
    "season_end": "bigint",
    "matchweeks": "int",
    "loaded_at": "timestamp_ntz",
}

# Responses from all three endpoints. team_id is set only for squads, and matchweek only for matches.
RESPONSES: Schema = {
    "endpoint": "string",
    "run_id": "bigint",
    "competition_id": "bigint",
    "season_id": "bigint",
    "team_id": "string",
    "matchweek": "int",
    "loaded_at": "timestamp_ntz",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "error": "string",
    "body": "string",
}

RESPONSE_TABLES = {
    "teams": "team_responses",
    "squads": "squad_responses",
    "matches": "match_responses",
}

# Large tables are partitioned by season. The value comes from the request and is never null.
PARTITION_COLUMN = "season_id"

TEAM_KEY = ("team_id", "season_id")
MATCH_KEY = ("match_id", "season_id")
LEAGUE_KEY = ("competition_id", "season_id")
RECORD_KEY = (*LEAGUE_KEY, "team_id")
# Identifies one load of a raw table. The timestamp comes first so the latest loads form a contiguous key range.
LOAD_KEY = ("loaded_at", "season_id", "competition_id")
REQUEST_KEY = ("run_id", "endpoint", "season_id", "team_id", "matchweek")


def drop_columns(schema: Schema, *names: str) -> Schema:
    """Return the schema without the named columns."""
    return {name: dtype for name, dtype in schema.items() if name not in names}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a Spark DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


INPUT_TABLES = {
    **RAW_TABLES,
    "fetch_runs": FETCH_RUNS,
    "team_responses": drop_columns(RESPONSES, "endpoint", "team_id", "matchweek"),
    "squad_responses": drop_columns(RESPONSES, "endpoint", "matchweek"),
    "match_responses": drop_columns(RESPONSES, "endpoint", "team_id"),
}
