"""Jobs that fit a model on a data directory and publish its predictions with the model and baseline errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.dataset import Dataset
from touchline.forecasts import crowds, matches, odds, points, positions, styles
from touchline.forecasts.fitting import publish
from touchline.sources.warehouse import Warehouse


def match_outcome_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict home win, draw and away win probabilities for the latest season's matches."""
    predictions_df = matches.outcome_chances(Dataset(spark, data_dir).matches())
    return publish(
        warehouse or Warehouse.scratch(spark),
        "match_outcomes",
        "log_loss",
        predictions_df,
    )


def expected_goals_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict home and away expected goals for the latest season's matches."""
    predictions_df = matches.expected_goals(Dataset(spark, data_dir).matches())
    return publish(
        warehouse or Warehouse.scratch(spark),
        "expected_goals",
        "squared_error",
        predictions_df,
    )


def attendance_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict attendance for each match in the latest season."""
    dataset = Dataset(spark, data_dir)
    predictions_df = crowds.predict_attendance(dataset.matches(), dataset.teams())
    return publish(
        warehouse or Warehouse.scratch(spark),
        "expected_attendance",
        "absolute_error",
        predictions_df,
    )


def projected_points(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Project each team's points in the two latest seasons from the first half of each season."""
    predictions_df = points.projected_points(Dataset(spark, data_dir).results())
    return publish(
        warehouse or Warehouse.scratch(spark),
        "projected_points",
        "absolute_error",
        predictions_df,
    )


def season_odds(
    spark: SparkSession, data_dir: str, trials: int = odds.DEFAULT_TRIALS
) -> DataFrame:
    """Estimate each team's probability of finishing top or bottom of a league season with unplayed matches."""
    return odds.simulate_season_odds(Dataset(spark, data_dir).matches(), trials)


def fill_player_positions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict a position for every player in the latest season's squads."""
    predictions_df = positions.predict_positions(Dataset(spark, data_dir).squads())
    return publish(
        warehouse or Warehouse.scratch(spark),
        "player_positions",
        "miss_rate",
        predictions_df,
    )


def team_style_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster team seasons into four playing styles and write the cluster means to ``marts.team_style_profiles``."""
    clustered_df = styles.cluster_team_styles(Dataset(spark, data_dir).results())
    (warehouse or Warehouse.scratch(spark)).publish_table(
        styles.summarize_clusters(clustered_df), "team_style_profiles", "marts"
    )
    return clustered_df
