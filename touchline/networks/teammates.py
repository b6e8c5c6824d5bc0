"""Teammate pairs, squad similarity and distances in the teammate graph."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns, sql_string_literal
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.lineage import (
    delete_checkpoints,
    materialize,
    materialize_with_metrics,
)
from touchline.operators.overlap import find_shared_items
from touchline.schemas import TEAM_KEY

_SQUAD_KEY_EXPR = "struct(season_id, team_id)"


def longtime_teammates(memberships_df: DataFrame, min_seasons: int = 3) -> DataFrame:
    """Return the pairs of players who shared a squad in at least ``min_seasons`` distinct seasons."""
    season_counts_df = memberships_df.groupBy("player_id").agg(
        *aliased_columns(length="count(DISTINCT season_id)")
    )
    eligible_df = null_safe_join(
        memberships_df,
        season_counts_df.filter(f"length >= {min_seasons}"),
        ["player_id"],
    )
    careers_df = materialize(
        eligible_df.selectExpr("player_id AS owner", f"{_SQUAD_KEY_EXPR} AS item")
    )
    shared_squads_df = find_shared_items(
        careers_df, f"{min_seasons}", f"{min_seasons}", unit="item.season_id"
    )
    # Grouping on the existing pair columns with a single distinct count aggregates each pair in the task that compared it.
    pairs_df = shared_squads_df.groupBy("smaller", "larger").agg(
        *aliased_columns(
            seasons="bigint(size(collect_set(item.season_id)))",
            teams="count(DISTINCT item.team_id)",
            first_season="min(item.season_id)",
            last_season="max(item.season_id)",
        )
    )
    return pairs_df.filter(f"seasons >= {min_seasons}").selectExpr(
        "least(smaller, larger) AS player_a",
        "greatest(smaller, larger) AS player_b",
        "* EXCEPT (smaller, larger)",
    )


def similar_squads(memberships_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return all pairs of squads whose Jaccard similarity is at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    squads_df = materialize(
        memberships_df.selectExpr(f"{_SQUAD_KEY_EXPR} AS owner", "player_id AS item")
    )
    shared_players_df = find_shared_items(
        squads_df,
        needed_if_smaller=f"ceil(size * {2 * numerator} / {numerator + denominator})",
        needed_if_larger=f"ceil(size * {numerator} / {denominator})",
    )
    pair_cols = aliased_columns(
        a="least(smaller, larger)",
        b="greatest(smaller, larger)",
        entries="smaller_size + larger_size",
    )
    pairs_df = shared_players_df.groupBy(*pair_cols).agg(
        *aliased_columns(shared="count(*)")
    )
    return pairs_df.filter(
        f"shared * {denominator} >= (entries - shared) * {numerator}"
    ).selectExpr(
        "a.season_id AS season_a",
        "a.team_id AS team_a",
        "b.season_id AS season_b",
        "b.team_id AS team_b",
        "shared",
        "shared / (entries - shared) AS similarity",
    )


def compute_distances(memberships_df: DataFrame, team_id: str) -> DataFrame:
    """Return each player's shortest teammate distance to any past or present player of a club, or null if unreachable.

    Runs a breadth-first search over squads connected by shared players, so teammate pairs are never generated.
    The graph is undirected, so each frontier only needs checking against the previous two levels. Squads from
    earlier levels are pruned whenever they make up at least a quarter of the remaining search space.
    """
    members_df = materialize(memberships_df)
    squad_key = list(TEAM_KEY)
    levels = [
        members_df.filter(f"team_id = {sql_string_literal(team_id)}")
        .selectExpr(*squad_key)
        .distinct()
    ]
    remaining_df = members_df
    remaining_squad_count = members_df.select(*squad_key).distinct().count()
    visited_counts = []
    while True:
        reached_players_df = (
            null_safe_join(remaining_df, levels[-1], squad_key, "semi")
            .select("player_id")
            .distinct()
        )
        adjacent_squads_df = (
            null_safe_join(remaining_df, reached_players_df, ["player_id"], "semi")
            .selectExpr(*squad_key)
            .distinct()
        )
        frontier_df, metrics = materialize_with_metrics(
            adjacent_squads_df.join(union_by_name(levels[-2:]), squad_key, "anti")
        )
        if not metrics["rows"]:
            break
        if 4 * sum(visited_counts) >= remaining_squad_count:
            pruned_df = materialize(
                remaining_df.join(
                    union_by_name(levels[-len(visited_counts) - 1 :]), squad_key, "anti"
                )
            )
            if remaining_df is not members_df:
                delete_checkpoints(remaining_df)
            remaining_df = pruned_df
            remaining_squad_count = remaining_squad_count - sum(visited_counts)
            visited_counts = []
        levels.append(frontier_df)
        visited_counts.append(metrics["rows"])
    squad_distances_df = union_by_name(
        level_df.selectExpr("*", f"{depth} AS links")
        for depth, level_df in enumerate(levels)
    )
    return (
        null_safe_join(members_df, squad_distances_df, squad_key, "left")
        .groupBy("player_id")
        .agg(*aliased_columns(distance="min(links)"))
    )
