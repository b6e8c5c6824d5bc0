"""Cross-row and cross-table consistency checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from touchline.feed.requests import explode_run_seasons
from touchline.functions.columns import aliased_columns
from touchline.functions.scoring import is_finished
from touchline.models import current
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.schemas import LEAGUE_KEY, TEAM_KEY


def find_orphan_teams(
    raw_teams: DataFrame, matches: DataFrame, squads: DataFrame
) -> DataFrame:
    """Return team ids referenced by matches or squads but missing from every load of that season's team list.

    Only the latest load of each squad is used, so ``squads`` may be the full history. Loads are pre-aggregated
    because their projected rows are identical and compress so well in the shuffle that Spark would otherwise
    sort them all in a single task.
    """
    squad_loads_df = squads.groupBy(*TEAM_KEY, "loaded_at").agg(
        *aliased_columns(uses="count(*)")
    )
    references_df = union_by_name(
        [
            current.unpivot_sides(matches).selectExpr(
                "venue AS source", "season_id", "team_id", "1L AS uses"
            ),
            current.squads(squad_loads_df).selectExpr(
                "'squad' AS source", "season_id", "team_id", "uses"
            ),
        ]
    )
    grouped_references = references_df.filter("team_id IS NOT NULL").groupBy(
        "source", "season_id", "team_id"
    )
    known_teams_df = raw_teams.selectExpr(*TEAM_KEY, "true AS known").distinct()
    # Use a left join: an anti join could be pushed below the aggregate, where hot team keys are still skewed.
    joined_df = grouped_references.agg(*aliased_columns(row_count="sum(uses)")).join(
        known_teams_df, list(TEAM_KEY), "left"
    )
    return joined_df.filter("known IS NULL").selectExpr(
        "source", "season_id", "team_id", "row_count"
    )


def find_stale_squads(raw_teams: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Return teams whose squad is ``missing`` or ``stale``, with the number of team loads it lags behind."""
    latest_squad_loads_df = raw_players.groupBy(*TEAM_KEY).agg(
        *aliased_columns(squad_loaded_at="max(loaded_at)")
    )
    team_loads_df = (
        raw_teams.filter("team_id IS NOT NULL")
        .selectExpr(*TEAM_KEY, "loaded_at")
        .distinct()
    )
    newer_loads_df = null_safe_join(
        team_loads_df, latest_squad_loads_df, TEAM_KEY, "left"
    ).filter("squad_loaded_at IS NULL OR loaded_at > squad_loaded_at")
    return newer_loads_df.groupBy(*TEAM_KEY).agg(
        *aliased_columns(
            state="IF(max(squad_loaded_at) IS NULL, 'missing', 'stale')",
            team_loaded_at="max(loaded_at)",
            squad_loaded_at="max(squad_loaded_at)",
            loads_behind="count(*)",
        )
    )


def find_name_conflicts(matches: DataFrame) -> DataFrame:
    """Return teams with multiple name spellings in a season's finished matches, counting null as a spelling."""
    appearances_df = current.unpivot_sides(matches.filter(is_finished())).filter(
        "team_id IS NOT NULL"
    )
    spellings_df = appearances_df.groupBy("season_id", "team_id", "team_name").agg(
        *aliased_columns(
            uses="count(*)",
            at_home="bool_or(venue = 'home')",
            away="bool_or(venue = 'away')",
        )
    )
    teams_df = spellings_df.groupBy("season_id", "team_id").agg(
        *aliased_columns(
            spellings="count(*)",
            home_spellings="count_if(at_home)",
            away_spellings="count_if(away)",
            usual_name=current.most_common_name("uses"),
        )
    )
    return teams_df.filter("spellings > 1")


def check_fixture_completeness(raw_teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each league season's matches with a full home-and-away schedule of its listed teams.

    The full schedule is never generated: missing pairs are the expected count minus the observed count.
    """
    listed_teams_df = raw_teams.selectExpr(*LEAGUE_KEY, "team_id").distinct()
    pairs_df = matches.groupBy(*LEAGUE_KEY, "home_team_id", "away_team_id").agg(
        *aliased_columns(meetings="count(*)")
    )
    for venue in ("home", "away"):
        venue_teams_df = listed_teams_df.selectExpr(
            *LEAGUE_KEY, f"team_id AS {venue}_team_id", f"true AS {venue}_listed"
        )
        pairs_df = null_safe_join(
            pairs_df, venue_teams_df, [*LEAGUE_KEY, f"{venue}_team_id"], "left"
        )
    is_scheduled = (
        f"coalesce(home_listed AND away_listed AND {current.IS_FIXTURE}, false)"
    )
    observed_df = pairs_df.groupBy(*LEAGUE_KEY).agg(
        *aliased_columns(
            met=f"count_if({is_scheduled})",
            repeated=f"count_if({is_scheduled} AND meetings > 1)",
            strays=f"sum(IF({is_scheduled}, 0, meetings))",
        )
    )
    team_counts_df = listed_teams_df.groupBy(*LEAGUE_KEY).agg(
        *aliased_columns(teams="count(team_id)")
    )
    return team_counts_df.join(observed_df, list(LEAGUE_KEY), "left").selectExpr(
        *LEAGUE_KEY,
        "teams",
        "teams * (teams - 1) AS expected_pairs",
        "teams * (teams - 1) - coalesce(met, 0) AS missing_pairs",
        "coalesce(repeated, 0) AS repeated_pairs",
        "coalesce(strays, 0) AS stray_matches",
    )


def reconcile_standings(match_points: DataFrame, mart: DataFrame) -> DataFrame:
    """Reconcile each season's game and point totals between the match results and the mart."""
    combined_df = union_by_name(
        [
            match_points.selectExpr(
                "season_id", "home_team_points + away_team_points AS awarded"
            ),
            mart.selectExpr(
                "season_id", "true AS in_mart", "total_games", "total_points"
            ),
        ]
    )
    totals_df = combined_df.groupBy("season_id").agg(
        *aliased_columns(
            matches="count(awarded)",
            points_awarded="coalesce(sum(awarded), 0)",
            mart_rows="count(in_mart)",
            incomplete_rows="count(in_mart) - count(total_points)",
            mart_games="coalesce(sum(total_games), 0)",
            mart_points="coalesce(sum(total_points), 0)",
        )
    )
    return totals_df.selectExpr(
        "*",
        "incomplete_rows = 0 AND mart_games = 2 * matches AND mart_points = points_awarded AS balanced",
    )


def find_late_runs(runs: DataFrame, raw_tables: Iterable[DataFrame]) -> DataFrame:
    """Return the seasons of planned runs that are already superseded by a newer load in the raw tables."""
    loads_df = union_by_name(
        raw_df.selectExpr(*LEAGUE_KEY, "loaded_at") for raw_df in raw_tables
    )
    latest_loads_df = loads_df.groupBy(*LEAGUE_KEY).agg(
        *aliased_columns(newest_loaded_at="max(loaded_at)")
    )
    planned_seasons_df = explode_run_seasons(runs).selectExpr(
        "run_id", *LEAGUE_KEY, "loaded_at"
    )
    return null_safe_join(planned_seasons_df, latest_loads_df, LEAGUE_KEY).filter(
        "loaded_at < newest_loaded_at"
    )
