"""Reporting jobs over the current teams, squads and results in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import estimates, players, tables, teams
from touchline.dataset import Dataset
from touchline.sources.warehouse import Warehouse


def league_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a cleaned, ranked league table per competition and season."""
    league_table_df = tables.league_table(Dataset(spark, data_dir).results())
    return (warehouse or Warehouse.scratch(spark)).publish_table(
        league_table_df, "league_table", "marts"
    )


def table_by_matchweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league table after every matchweek, with each team's change in position."""
    return tables.table_by_matchweek(Dataset(spark, data_dir).results())


def title_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which teams can still win their league and which have clinched the title."""
    return tables.compute_title_race(Dataset(spark, data_dir).matches())


def results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home advantage, goals and attendance by competition and season, with subtotals."""
    return tables.build_results_rollup(Dataset(spark, data_dir).results())


def red_card_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare results for teams with more or fewer red cards than their opponents."""
    return tables.compute_red_card_effect(Dataset(spark, data_dir).results())


def league_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teams that entered, left or changed competition between seasons."""
    return tables.find_league_movements(Dataset(spark, data_dir).teams())


def team_form(spark: SparkSession, data_dir: str, games: int = 5) -> DataFrame:
    """Compute each team's rolling form over the ``games`` results before each match."""
    return teams.form(Dataset(spark, data_dir).results(), games)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks, and its current streak."""
    return teams.streaks(Dataset(spark, data_dir).results())


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time record for each pair of teams that have played each other."""
    return teams.compute_head_to_head(Dataset(spark, data_dir).results())


def halftime_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points each team gained when trailing or dropped when leading at half time."""
    return teams.compute_halftime_turnarounds(Dataset(spark, data_dir).results())


def stadium_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's home attendance with its stadium capacity per season."""
    dataset = Dataset(spark, data_dir)
    return teams.compute_stadium_occupancy(dataset.matches(), dataset.teams())


def fixture_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rest between matches and its busiest 30-day window per season."""
    return teams.compute_fixture_congestion(Dataset(spark, data_dir).results())


def team_season_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one wide row per team and season for dashboards."""
    dataset = Dataset(spark, data_dir)
    summary_df = teams.build_season_summary(
        dataset.teams(), dataset.squads(), dataset.results()
    )
    return (warehouse or Warehouse.scratch(spark)).publish_table(
        summary_df, "team_season_summary", "marts"
    )


def squad_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each current squad by size, positions, nationalities, age and height."""
    return players.build_squad_profiles(Dataset(spark, data_dir).squads())


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's career across squads and seasons."""
    return players.build_player_careers(Dataset(spark, data_dir).squads())


def player_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer player moves between clubs from the squads of consecutive seasons."""
    return players.infer_player_moves(
        players.find_arrivals_and_departures(Dataset(spark, data_dir).squads())
    )


def top_nationalities(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Rank the most common player nationalities per competition and season."""
    return players.rank_top_nationalities(Dataset(spark, data_dir).squads(), places)


def approx_distinct_players(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish mergeable player sketches per season and nationality, and return distinct-count estimates."""
    sketches_df = estimates.build_player_sketches(
        Dataset(spark, data_dir).read("raw_players")
    )
    published_df = (warehouse or Warehouse.scratch(spark)).publish_table(
        sketches_df, "player_sketches", "marts"
    )
    return estimates.estimate_distinct_players(published_df)


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate attendance quantiles per season and overall."""
    return estimates.estimate_attendance_quantiles(Dataset(spark, data_dir).matches())


def most_reloaded_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teams whose squad reloads account for the largest share of the raw player history."""
    return estimates.find_heavy_hitter_teams(
        Dataset(spark, data_dir).read("raw_players")
    )
