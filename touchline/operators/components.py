"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.operators.joins import null_safe_join
from touchline.operators.lineage import (
    delete_checkpoints,
    materialize,
    materialize_with_metrics,
)


def label_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``component`` column holding a representative node of each ``node``'s connected component.

    ``edges_df`` has undirected edges with endpoints ``a`` and ``b``. Each iteration merges nodes into their
    neighbours and removes a constant fraction of them, so even a long path takes O(log n) iterations.
    Adjacency lists are never collected, so high-degree nodes are safe.
    """
    edges_df, metrics = materialize_with_metrics(_deduplicate_edges(edges_df))
    mappings = []
    while metrics["rows"]:
        mappings.append(materialize(_select_leaders(edges_df, len(mappings))))
        contracted_df = previous_edges_df = edges_df
        for endpoint in ("a", "b"):
            relabelled_df = null_safe_join(
                contracted_df,
                mappings[-1].selectExpr(f"node AS {endpoint}", "component"),
                [endpoint],
            )
            contracted_df = relabelled_df.selectExpr(
                f"* EXCEPT ({endpoint}, component)", f"component AS {endpoint}"
            )
        edges_df, metrics = materialize_with_metrics(_deduplicate_edges(contracted_df))
        delete_checkpoints(previous_edges_df)

    # Propagate labels from the last mapping, which is the smallest table, back to the original nodes.
    labels_df, *earlier_mappings = reversed(
        [nodes_df.selectExpr("*", "node AS component"), *mappings]
    )
    for mapping_df in earlier_mappings:
        lookup_df = labels_df.selectExpr("node AS component", "component AS _onward")
        labels_df = null_safe_join(
            mapping_df, lookup_df, ["component"], "left"
        ).selectExpr(
            "* EXCEPT (component, _onward)", "coalesce(_onward, component) AS component"
        )
    return labels_df


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with the ``smallest`` node and the ``size`` of its connected component."""
    labels_df = materialize(
        label_components(nodes_df.select("node").distinct(), edges_df)
    )
    components_df = labels_df.groupBy("component").agg(
        *aliased_columns(smallest="min(node)", size="count(*)")
    )
    return null_safe_join(labels_df, components_df, ["component"]).drop("component")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours: by value in iteration 0, then by a reseeded hash."""

    def priority_expr(node_col: str) -> str:
        return f"named_struct('draw', {f'xxhash64({iteration}, {node_col})' if iteration else 0}, 'node', {node_col})"

    min_priority_expr = f"least({priority_expr('a')}, {priority_expr('b')})"
    endpoints_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"{min_priority_expr} AS best"
    )
    return endpoints_df.groupBy("node").agg(
        *aliased_columns(component="min(best).node")
    )
