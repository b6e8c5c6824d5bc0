"""Team graphs whose edges are matches or player transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.analytics.players import find_arrivals_and_departures, infer_player_moves
from touchline.functions.columns import aliased_columns
from touchline.operators.components import connected_components
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.lineage import materialize, materialize_with_metrics
from touchline.operators.pagerank import page_rank

_PLAYER_SEASON_KEY = ["player_id", "season_id"]


def league_systems(results_df: DataFrame) -> DataFrame:
    """Assign each team to its connected component in the match graph, identified by the smallest team id."""
    edges_df = materialize(
        results_df.selectExpr("home_team_id AS a", "away_team_id AS b").distinct()
    )
    components_df = connected_components(
        edges_df.selectExpr("explode(array(a, b)) AS node"), edges_df
    )
    return components_df.selectExpr(
        "node AS team_id", "smallest AS system_id", "size AS system_teams"
    )


def transfer_rank(squads_df: DataFrame, max_direct_degree: int = 8) -> DataFrame:
    """Return each team's incoming and outgoing move counts and its PageRank in the transfer graph.

    A player id that leaves m teams and joins n in one season produces m x n moves. These become direct edges
    only if m or n is at most ``max_direct_degree``. Otherwise they are routed through one intermediate node,
    which yields the same scores.
    """
    changes_df = materialize(find_arrivals_and_departures(squads_df))
    degrees_df = changes_df.groupBy(*_PLAYER_SEASON_KEY).agg(
        *aliased_columns(
            arrivals="count_if(arrived)", departures="count_if(NOT arrived)"
        )
    )
    endpoints_df, metrics = materialize_with_metrics(
        null_safe_join(
            changes_df,
            degrees_df.filter("arrivals > 0 AND departures > 0"),
            _PLAYER_SEASON_KEY,
        ).selectExpr(
            "*", f"least(arrivals, departures) > {max_direct_degree} AS relayed"
        ),
        relayed="any(relayed)",
    )
    move_counts_df = endpoints_df.select(
        "team_id",
        *aliased_columns(
            moves_in="IF(arrived, departures, 0)", moves_out="IF(arrived, 0, arrivals)"
        ),
    )
    teams_df = materialize(
        union_by_name(
            [
                move_counts_df,
                changes_df.selectExpr("team_id", "0L AS moves_in", "0L AS moves_out"),
            ]
        )
        .groupBy(*aliased_columns(node="team_id"))
        .agg(*aliased_columns(moves_in="sum(moves_in)", moves_out="sum(moves_out)"))
    )
    scores_df = page_rank(
        teams_df, _build_transfer_hops(endpoints_df, teams_df, bool(metrics["relayed"]))
    )
    return teams_df.join(scores_df, "node").selectExpr(
        "node AS team_id", "moves_in", "moves_out", "score"
    )


def _build_transfer_hops(
    endpoints_df: DataFrame, teams_df: DataFrame, use_intermediate_nodes: bool
) -> list[DataFrame]:
    """Build a weighted edge list per hop. With intermediate nodes, direct moves get a pass-through second hop."""

    def normalize_weights(edge_counts_df: DataFrame) -> DataFrame:
        joined_df = null_safe_join(
            edge_counts_df,
            teams_df.selectExpr("node AS source", "moves_out"),
            ["source"],
        )
        return materialize(
            joined_df.selectExpr("source", "target", "count / moves_out AS share")
        )

    direct_edges_df = (
        infer_player_moves(endpoints_df.filter("NOT relayed"))
        .groupBy(*aliased_columns(source="from_team_id", target="to_team_id"))
        .count()
    )
    if not use_intermediate_nodes:
        return [normalize_weights(direct_edges_df)]
    intermediate_node_expr = "concat('via ', season_id, ' ', player_id)"
    first_hop_dfs = [
        direct_edges_df.selectExpr(
            "source", "concat('to ', target) AS target", "count"
        ),
        endpoints_df.filter("relayed AND NOT arrived").select(
            *aliased_columns(
                source="team_id", target=intermediate_node_expr, count="arrivals"
            )
        ),
    ]
    second_hop_dfs = [
        teams_df.select(
            *aliased_columns(source="concat('to ', node)", target="node", share="1D")
        ),
        endpoints_df.filter("relayed AND arrived").select(
            *aliased_columns(
                source=intermediate_node_expr, target="team_id", share="1 / arrivals"
            )
        ),
    ]
    return [
        normalize_weights(union_by_name(first_hop_dfs)),
        materialize(union_by_name(second_hop_dfs)),
    ]
