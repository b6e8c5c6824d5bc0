"""Jobs for exploring the raw tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.dataset import Dataset
from touchline.explore import profiles
from touchline.functions.columns import sql_string_literal
from touchline.models import current
from touchline.operators.joins import union_by_name
from touchline.operators.ranking import ASC, top_n_rows, with_global_rank
from touchline.operators.sampling import sample_rows
from touchline.schemas import RAW_TABLES


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored data type and non-null count of every column in the raw tables."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        profiles.build_column_profile(
            spark.read.parquet(dataset.path(name))
        ).selectExpr(f"'{name}' AS table_name", "*")
        for name in RAW_TABLES
    )


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasons in each raw table, with their load counts and first and last load times."""
    return union_by_name(
        profiles.build_season_profile(raw_df).selectExpr(f"'{name}' AS table_name", "*")
        for name, raw_df in Dataset(spark, data_dir).raw_tables().items()
    )


def season_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct team ids listed for each competition and season."""
    teams = Dataset(spark, data_dir).read("raw_teams")
    return (
        teams.filter("team_id IS NOT NULL")
        .selectExpr("competition_id", "season_id", "team_id")
        .distinct()
    )


def loan_players(spark: SparkSession, data_dir: str, team_id: str = "3") -> DataFrame:
    """Return a team's loan players across all seasons."""
    raw_players = (
        Dataset(spark, data_dir)
        .read("raw_players")
        .filter(f"team_id = {sql_string_literal(team_id)}")
    )
    return (
        current.squads(raw_players)
        .filter("is_loan = 1")
        .selectExpr(
            "team_id",
            "season_id",
            "player_id",
            "display_name",
            "position",
            "shirt_num",
            "joined_club",
            "nationality",
            "loaded_at",
        )
    )


def teams_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams from all seasons, sorted and ranked by name and season."""
    teams = (
        Dataset(spark, data_dir)
        .teams()
        .selectExpr("team_id", "season_id", "team_name", "stadium_name")
    )
    return with_global_rank(teams, {"team_name": ASC, "season_id": ASC})


def preview_matches(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` current matches, ordered by season and matchweek."""
    order_by = {"season_id": ASC, "matchweek": ASC, "match_id": ASC}
    preview_columns = [
        *order_by,
        "kickoff",
        "status",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
    ]
    return top_n_rows(
        Dataset(spark, data_dir).matches().selectExpr(*preview_columns), order_by, count
    )


def sample_players(
    spark: SparkSession, data_dir: str, count: int = 10, seed: int = 0
) -> DataFrame:
    """Return a random sample of raw player rows. The sample is deterministic for a given seed and input."""
    return sample_rows(Dataset(spark, data_dir).read("raw_players"), count, seed)
