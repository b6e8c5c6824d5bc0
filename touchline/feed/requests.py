"""Build DataFrames of the requests required by each fetch run.

Every request has the ``REQUEST_KEY`` columns, a ``competition_id``, its run's ``loaded_at`` and a ``path``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from touchline.feed.extract import get_squad_request_keys
from touchline.feed.responses import FAILURE_REASON_EXPR
from touchline.functions.columns import aliased_columns
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.schemas import REQUEST_KEY

# Endpoint path templates and the record limit per request. The feed is not paginated.
TEAMS_PATH = "/v1/competitions/%d/seasons/%d/teams?_limit=%d"
MATCHES_PATH = "/v2/matches?competition=%d&season=%d&matchweek=%d&_limit=%d"
SQUAD_PATH = "/v2/competitions/%d/seasons/%d/teams/%s/squad"
PAGE_LIMIT = 20


def plan_runs(
    competitions_df: DataFrame,
    season_start: int,
    season_end: int,
    matchweeks: int,
    now: datetime | None = None,
) -> DataFrame:
    """Plan one run per ``competition_id`` for a range of seasons.

    The load timestamp is captured once here and propagated to every request and row of the runs, so that
    staging can distinguish one complete squad snapshot from the next.
    """
    loaded_at_expr = (
        f"TIMESTAMP_NTZ '{(now or datetime.now(timezone.utc)).replace(tzinfo=None)}'"
    )
    return competitions_df.selectExpr(
        f"abs(shiftright(xxhash64(competition_id, {loaded_at_expr}), 1)) AS run_id",
        "bigint(competition_id) AS competition_id",
        f"{season_start}L AS season_start",
        f"{season_end}L AS season_end",
        f"{matchweeks} AS matchweeks",
        f"{loaded_at_expr} AS loaded_at",
    ).distinct()


def explode_run_seasons(runs_df: DataFrame) -> DataFrame:
    """Explode each run into one row per ``season_id`` in its inclusive range. A reversed range yields no rows."""
    valid_runs_df = runs_df.filter("season_start <= season_end")
    return valid_runs_df.selectExpr(
        "*", "explode(sequence(season_start, season_end)) AS season_id"
    )


def grid(runs_df: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Build one team request and one request per matchweek for each run and season."""
    weeks_df = explode_run_seasons(runs_df).selectExpr(
        "*", "explode(sequence(0, greatest(matchweeks, 0))) AS week"
    )
    teams_path_expr = (
        f"format_string('{TEAMS_PATH}', competition_id, season_id, {limit})"
    )
    matches_path_expr = (
        f"format_string('{MATCHES_PATH}', competition_id, season_id, week, {limit})"
    )
    return weeks_df.selectExpr(
        "run_id",
        "IF(week = 0, 'teams', 'matches') AS endpoint",
        "season_id",
        "CAST(NULL AS string) AS team_id",
        "nullif(week, 0) AS matchweek",
        "competition_id",
        "loaded_at",
        f"IF(week = 0, {teams_path_expr}, {matches_path_expr}) AS path",
    )


def build_squad_requests(responses_df: DataFrame) -> DataFrame:
    """Build one squad request per team fetched by a run. Runs with a failed team page are skipped."""
    path_expr = (
        f"format_string('{SQUAD_PATH}', competition_id, season_id, team_id) AS path"
    )
    return get_squad_request_keys(responses_df).distinct().selectExpr("*", path_expr)


def get_expected_requests(runs_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return every request required by the runs, with its ``state``: ``done``, ``failed`` or ``missing``."""
    outcomes_df = responses_df.groupBy(*REQUEST_KEY).agg(
        *aliased_columns(good=f"bool_or({FAILURE_REASON_EXPR} IS NULL)")
    )
    requests_df = null_safe_join(
        union_by_name([grid(runs_df), build_squad_requests(responses_df)]),
        outcomes_df,
        REQUEST_KEY,
        "left",
    )
    return requests_df.selectExpr(
        "* EXCEPT (good)",
        "CASE WHEN good THEN 'done' WHEN NOT good THEN 'failed' ELSE 'missing' END AS state",
    )


def get_pending_requests(runs_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the expected requests that have no successful response."""
    return get_expected_requests(runs_df, responses_df).filter("state <> 'done'")
