"""Raw rows from stored responses, under each endpoint's failure policy.

The rows carry ``_request``, the response they came from. Pages whose ``_request`` is in ``skip`` are
not parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.feed import pages
from touchline.feed.responses import (
    discarded_runs,
    with_request_id,
    disable_broadcast,
    filter_by_endpoint,
    deduplicate_responses,
)
from touchline.operators.joins import null_safe_join


def teams(responses: DataFrame, skip: DataFrame | None = None) -> DataFrame:
    """Raw team rows. A run with any failed team page yields none, so no team list is half loaded."""
    return pages.TEAMS_PAGE.flatten(_get_valid_team_pages(responses, skip), "_request")


def squads(responses: DataFrame, skip: DataFrame | None = None) -> DataFrame:
    """Raw player rows from the squad pages of each run's own teams. Failed pages give none."""
    wanted = (
        with_request_id(get_squad_request_keys(responses)).select("_request").distinct()
    )
    answers = disable_broadcast(
        deduplicate_responses(filter_by_endpoint(responses, "squads"), skip)
    )
    return pages.SQUADS_PAGE.flatten(answers.join(wanted, "_request"), "_request")


def matches(responses: DataFrame, skip: DataFrame | None = None) -> DataFrame:
    """Raw match rows, without final scores for unfinished matches. Failed pages give none."""
    return pages.MATCHES_PAGE.flatten(
        deduplicate_responses(filter_by_endpoint(responses, "matches"), skip),
        "_request",
    )


def get_squad_request_keys(responses: DataFrame) -> DataFrame:
    """The request key of the squad of each team on a trusted team page, as often as the team is listed."""
    listings = pages.TEAMS_PAGE.flatten(
        _get_valid_team_pages(responses), "run_id"
    ).filter("team_id IS NOT NULL")
    return listings.selectExpr(
        "run_id",
        "'squads' AS endpoint",
        "season_id",
        "team_id",
        "CAST(NULL AS int) AS matchweek",
        "competition_id",
        "loaded_at",
    )


def _get_valid_team_pages(
    responses: DataFrame, skip: DataFrame | None = None
) -> DataFrame:
    discarded = discarded_runs(responses).selectExpr("run_id", "true AS discarded")
    judged = null_safe_join(
        deduplicate_responses(filter_by_endpoint(responses, "teams"), skip),
        discarded,
        ["run_id"],
        "left",
    )
    return judged.filter("discarded IS NULL")


EXTRACTORS = {"raw_teams": teams, "raw_players": squads, "raw_matches": matches}
