"""Graph jobs over the current squads and results in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.dataset import Dataset
from touchline.models.current import get_memberships
from touchline.networks import clubs, identities, teammates


def league_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into connected components of the match graph. Ratings are comparable only within a component."""
    return clubs.league_systems(Dataset(spark, data_dir).results())


def club_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score clubs by PageRank in the player transfer graph."""
    return clubs.transfer_rank(Dataset(spark, data_dir).squads())


def player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve player ids that refer to the same person, tolerating minor misspellings."""
    return identities.resolve_identities(Dataset(spark, data_dir).squads())


def teammate_distance(
    spark: SparkSession, data_dir: str, team_id: str = "3"
) -> DataFrame:
    """Compute each player's shortest distance to the given club's players in the teammate graph."""
    return teammates.compute_distances(
        get_memberships(Dataset(spark, data_dir).squads()), team_id
    )


def longtime_teammates(
    spark: SparkSession, data_dir: str, seasons: int = 3
) -> DataFrame:
    """Find pairs of players who shared a squad in at least ``seasons`` seasons."""
    return teammates.longtime_teammates(
        get_memberships(Dataset(spark, data_dir).squads()), seasons
    )


def similar_squads(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find squads with mostly the same players, such as stable teams or squads recorded under the wrong team."""
    return teammates.similar_squads(
        get_memberships(Dataset(spark, data_dir).squads()), threshold
    )
