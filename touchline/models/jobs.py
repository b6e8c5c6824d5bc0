"""Jobs that each build one model from the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.dataset import Dataset
from touchline.functions.columns import identifier
from touchline.models import staging, standings
from touchline.sources.folders import Folder
from touchline.sources.warehouse import Warehouse


def _publish(
    model: staging.StagingModel,
    data: Dataset,
    warehouse: Warehouse | None,
    strict: bool,
) -> DataFrame:
    """Publish a view directly over the raw files. They are listed on each read, so appends are visible immediately."""
    warehouse = warehouse or Warehouse.scratch(data.spark)
    raw_uri = Folder(data.spark, data.path(model.raw_table)).uri
    warehouse.publish_view(
        model.query(f"parquet.{identifier(raw_uri)}", strict), model.name, "staging"
    )
    return warehouse.read(model.name, "staging")


def _load_staged_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.MATCHES.apply(Dataset(spark, data_dir).read("raw_matches"))


def stg_teams(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish a view of the latest row per team and season, with typed columns and a surrogate key."""
    return _publish(staging.TEAMS, Dataset(spark, data_dir), warehouse, strict)


def stg_team_squad(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish a view of the latest squad snapshot per team and season, with typed columns and a surrogate key."""
    return _publish(staging.SQUADS, Dataset(spark, data_dir), warehouse, strict)


def stg_matches(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish a view of the latest row per match and season, with typed columns and a surrogate key."""
    return _publish(staging.MATCHES, Dataset(spark, data_dir), warehouse, strict)


def current_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row of every match, without casts and including its competition."""
    return Dataset(spark, data_dir).matches()


def current_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of every team's latest squad, without casts and including their competition."""
    return Dataset(spark, data_dir).squads()


def completed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged matches that count towards the standings."""
    return standings.completed_matches(_load_staged_matches(spark, data_dir)).drop(
        "created_at"
    )


def match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points and a win, draw or loss label for both sides of every finished match."""
    return standings.match_points(_load_staged_matches(spark, data_dir))


def home_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home record, per season and spelling of its name."""
    return standings.venue_records(match_points(spark, data_dir), "home")


def away_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's away record, including the team names that are missing from the mart."""
    return standings.venue_records(match_points(spark, data_dir), "away")


def fact_standings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the standings mart: each season's home, away and overall record per team."""
    mart = standings.sort_standings(
        standings.fact_standings(_load_staged_matches(spark, data_dir))
    )
    return (warehouse or Warehouse.scratch(spark)).publish_table(
        mart, "fact_standings", "marts"
    )


def standings_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full standings mart with rows numbered in their published order."""
    return standings.with_standings_rank(
        standings.fact_standings(_load_staged_matches(spark, data_dir))
    )
