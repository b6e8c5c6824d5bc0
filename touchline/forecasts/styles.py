"""Cluster team seasons by playing style using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from touchline.forecasts.fitting import with_feature_vector
from touchline.functions.columns import comma_separated, aliased_columns
from touchline.models import current
from touchline.operators.lineage import checkpoint, materialize_with_metrics

STYLE_FEATURES = {
    "scored": "avg(goals_for)",
    "conceded": "avg(goals_against)",
    "draw_share": "avg(int(outcome = 'D'))",
}

_CELLS_PER_STDDEV = 20
_CELL_PARTITIONS = 4


def cluster_team_styles(
    results: DataFrame, num_clusters: int = 4, min_games: int = 5, seed: int = 1
) -> DataFrame:
    """Return each team season's scoring, conceding and draw rates with its ``cluster`` (0 is the strongest).

    Standardised features are quantized to a fine grid, and k-means runs on the non-empty cells weighted by
    row count. Iteration cost is then nearly independent of data size, and the integer sums are deterministic.
    """
    team_seasons = (
        current.unpivot_sides(results)
        .groupBy("season_id", "team_id")
        .agg(*aliased_columns(**STYLE_FEATURES, games="count(*)"))
    )
    features_df, metrics = materialize_with_metrics(
        team_seasons.filter(f"games >= {min_games}").drop("games"),
        **{
            name: f"array(bround(avg({name}), 6), bround(stddev_pop({name}), 6))"
            for name in STYLE_FEATURES
        },
    )
    if not metrics["rows"]:
        return features_df.selectExpr("*", "0 AS cluster")
    scaled_exprs = [
        f"({name} - {mean}D) * {_CELLS_PER_STDDEV / stddev if stddev else 0}D"
        for name, (mean, stddev) in ((name, metrics[name]) for name in STYLE_FEATURES)
    ]
    grid_cells = features_df.groupBy(
        *aliased_columns(
            inputs=f"array({comma_separated(f'bround({expr})' for expr in scaled_exprs)})"
        )
    ).count()
    centers = sorted(
        _fit_cluster_centers(grid_cells, num_clusters, seed),
        key=lambda center: (center[1] - center[0], center),
    )
    distance_exprs = comma_separated(
        f"struct({' + '.join(f'pow({expr} - {coord}D, 2)' for expr, coord in zip(scaled_exprs, center))} AS gap, {cluster_id} AS cluster)"
        for cluster_id, center in enumerate(centers)
    )
    return features_df.selectExpr(
        "*", f"array_min(array({distance_exprs})).cluster AS cluster"
    )


def _fit_cluster_centers(
    grid_cells: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    sorted_cells = checkpoint(
        with_feature_vector(
            grid_cells.repartition(_CELL_PARTITIONS, "inputs").sortWithinPartitions(
                "inputs"
            )
        )
    )
    first_cells = sorted_cells.head(num_clusters + 1)
    if len(first_cells) <= num_clusters:
        return [cell.inputs for cell in first_cells]
    model = KMeans(
        k=num_clusters, seed=seed, weightCol="count", maxIter=50, tol=0.5
    ).fit(sorted_cells)
    return [center.tolist() for center in model.clusterCenters()]


def summarize_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return the size and mean feature values of each cluster."""
    mean_exprs = {name: f"avg({name})" for name in STYLE_FEATURES}
    return clustered_df.groupBy("cluster").agg(
        *aliased_columns(team_seasons="count(*)", **mean_exprs)
    )
