"""Jobs that compute team ratings from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.dataset import Dataset
from touchline.ratings import elo, margins


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating at the end of every season it played in."""
    return elo.compute_elo_ratings(Dataset(spark, data_dir).results())


def compute_schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team ratings based on goal margin, adjusted for strength of schedule."""
    return margins.compute_margin_ratings(Dataset(spark, data_dir).results())
