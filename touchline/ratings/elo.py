"""Elo ratings, updated per matchweek and carried across seasons."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.operators.components import label_components
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.lineage import materialize
from touchline.ratings.kernels import (
    ELO_SCALE,
    ELO_INITIAL_RATING,
    ELO_K_FACTOR,
    play_elo,
)
from touchline.ratings.packing import MAX_ROWS_PER_TASK, solve_groups

_SCHEMA = "season_id bigint, team_id string, games bigint, rating double"


def compute_elo_ratings(
    results_df: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each team's game count and end-of-season Elo rating per season.

    All results in a matchweek use the ratings from before that matchweek. Matchweeks must be processed
    sequentially, but connected components of the match graph are independent, so they run in parallel.
    """
    grouped_results = results_df.filter("matchweek IS NOT NULL").groupBy(
        "season_id", "matchweek", *aliased_columns(a="home_team_id", b="away_team_id")
    )
    fixtures = materialize(
        grouped_results.agg(
            *aliased_columns(
                games="count(*)", score="sum(signum(home_score - away_score) + 1) / 2"
            )
        )
    )
    labeled_df = materialize(
        label_components(fixtures.selectExpr("*", "a AS node"), fixtures).drop("node")
    )
    return solve_groups(
        labeled_df,
        ["component"],
        play_elo,
        _SCHEMA,
        _compute_elo_distributed,
        max_rows_per_task,
    )


def _compute_elo_distributed(fixtures: DataFrame) -> DataFrame:
    """Compute Elo ratings with one Spark job per matchweek.

    Fixtures are materialized in matchweek order, so each job reads only its own matchweek.
    """
    fixtures = materialize(fixtures.orderBy("season_id", "matchweek", "a", "b"))
    appearances_df = fixtures.selectExpr(
        "season_id", "explode(array(a, b)) AS team_id", "games"
    )
    game_counts_df = appearances_df.groupBy("season_id", "team_id").agg(
        *aliased_columns(games="sum(games)")
    )
    ratings_df = materialize(
        appearances_df.selectExpr(
            "team_id", f"{ELO_INITIAL_RATING}D AS rating"
        ).distinct()
    )
    matchweeks = sorted(
        fixtures.selectExpr("season_id", "matchweek").distinct().collect()
    )
    season_dfs = []
    for season, weeks in groupby(matchweeks, key=lambda week: week.season_id):
        for week in weeks:
            matchweek_df = fixtures.filter(
                f"season_id = {season} AND matchweek = {week.matchweek}"
            )
            combined_df = union_by_name(
                [ratings_df, _compute_rating_deltas(matchweek_df, ratings_df)]
            )
            ratings_df = materialize(
                combined_df.groupBy("team_id").agg(
                    *aliased_columns(rating="sum(rating)")
                )
            )
        season_dfs.append(ratings_df.selectExpr(f"{season}L AS season_id", "*"))
    return game_counts_df.join(union_by_name(season_dfs), ["season_id", "team_id"])


def _compute_rating_deltas(matchweek_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        matchweek_df = null_safe_join(
            matchweek_df,
            ratings_df.selectExpr(f"team_id AS {side}", f"rating AS rating_{side}"),
            [side],
        )
    delta_expr = f"{ELO_K_FACTOR}D * (score - games / (1 + power(10, (rating_b - rating_a) / {ELO_SCALE}D)))"
    return matchweek_df.selectExpr(
        f"stack(2, a, {delta_expr}, b, -{delta_expr}) AS (team_id, rating)"
    )
