"""Bounded-size summaries of large tables: distinct-count sketches, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.columns import comma_separated, aliased_columns
from touchline.models import current
from touchline.operators.joins import union_by_name

# A sketch retains the 2**13 smallest hashes (at most 64 KB). It is exact below that many distinct
# players and has a standard error of about 1.1% above it.
_SKETCH_BITS = 13
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 10_000


def build_player_sketches(raw_players_df: DataFrame) -> DataFrame:
    """Build a theta sketch of player ids and a row count per season and nationality.

    Unlike Spark's HLL sketch, the estimate is unaffected by row order or duplicates.
    """
    grouped = raw_players_df.filter("player_id IS NOT NULL").groupBy(
        "season_id", "nationality"
    )
    return grouped.agg(
        *aliased_columns(
            row_count="count(*)",
            sketch=f"theta_sketch_agg(xxhash64(player_id), {_SKETCH_BITS})",
        )
    )


def estimate_distinct_players(sketches_df: DataFrame) -> DataFrame:
    """Merge ``build_player_sketches`` outputs into estimates per season and nationality, per nationality and overall."""
    rollup_df = sketches_df.rollup("nationality", "season_id").agg(
        *aliased_columns(
            level="CASE grouping_id() WHEN 0 THEN 'season_nationality' WHEN 1 THEN 'nationality' ELSE 'all' END",
            row_count="sum(row_count)",
            players=f"theta_sketch_estimate(theta_union_agg(sketch, {_SKETCH_BITS}))",
        )
    )
    return rollup_df.selectExpr(
        "level", "season_id", "nationality", "row_count", "players"
    )


def estimate_attendance_quantiles(matches_df: DataFrame) -> DataFrame:
    """Return approximate attendance quantiles per season, plus an overall row with a null ``season_id``."""
    attendance_df = matches_df.filter(current.HAS_ATTENDANCE).selectExpr(
        "explode(array(season_id, NULL)) AS season_id", "attendance"
    )
    overall_placeholder_df = matches_df.sparkSession.sql(
        "SELECT bigint(NULL) AS season_id"
    )
    probabilities = comma_separated(
        f"{probability}D" for probability in _QUANTILES.values()
    )
    quantiles_expr = (
        f"percentile_approx(attendance, array({probabilities}), {_QUANTILE_ACCURACY})"
    )
    return (
        union_by_name([attendance_df, overall_placeholder_df])
        .groupBy("season_id")
        .agg(*aliased_columns(games="count(attendance)", spread=quantiles_expr))
        .selectExpr(
            "season_id",
            "games",
            *(f"spread[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitter_teams(
    raw_players_df: DataFrame, threshold_divisor: int = 1_000
) -> DataFrame:
    """Return the teams that account for at least ``1 / threshold_divisor`` of the raw player rows.

    The counts read one column and are partially aggregated before the shuffle, so they are exact yet as cheap as a sketch.
    """
    players_df = raw_players_df.filter("team_id IS NOT NULL")
    counts_df = players_df.groupBy("team_id").agg(
        *aliased_columns(row_estimate="count(*)")
    )
    total_rows = players_df.selectExpr("count(*)").scalar()
    return counts_df.withColumn("total_rows", total_rows).filter(
        f"row_estimate * {threshold_divisor} >= total_rows"
    )
