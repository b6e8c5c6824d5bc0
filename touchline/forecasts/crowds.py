"""Predict attendance for the latest season's matches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.models import current
from touchline.operators.joins import null_safe_join
from touchline.operators.lineage import materialize, materialize_with_metrics

_HOME_TEAM_KEY = ["home_team_id"]


def _approx_median(value_expr: str) -> str:
    """Return SQL for the median of a positive value to within 0.1%. Rounding bounds the memory used per group."""
    return f"exp(median(bround(ln({value_expr}), 3)))"


def predict_attendance(matches_df: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Predict attendance as capacity x home occupancy rate x away team factor, scored by absolute error.

    The factors are medians, which minimise absolute error and are robust to mistyped attendance values. Missing
    home team statistics fall back to the competition's, and then to the median of all training matches.
    """
    stadiums_df = teams_df.filter("capacity > 0 AND team_id IS NOT NULL").selectExpr(
        "team_id AS home_team_id", "season_id", "capacity"
    )
    attendance_df = matches_df.selectExpr(
        "season_id",
        "match_id",
        "competition_id",
        "home_team_id",
        "away_team_id",
        f"IF({current.HAS_ATTENDANCE}, attendance, NULL) AS crowd",
    )
    attendance_df, metrics = materialize_with_metrics(
        null_safe_join(
            attendance_df, stadiums_df, [*_HOME_TEAM_KEY, "season_id"], "left"
        ),
        season="max(season_id)",
    )
    latest_season = metrics["season"] or 0
    training_df = attendance_df.filter(
        f"season_id < {latest_season} AND crowd IS NOT NULL"
    )

    def build_median_aggregates(prefix: str) -> list:
        return aliased_columns(
            **{
                f"{prefix}_crowd": _approx_median("crowd"),
                f"{prefix}_fill": _approx_median("crowd / capacity"),
            }
        )

    home_factors_df = materialize(
        training_df.filter("home_team_id IS NOT NULL")
        .groupBy(*_HOME_TEAM_KEY)
        .agg(*build_median_aggregates("host"))
    )
    league_factors_df = training_df.groupBy("competition_id").agg(
        *build_median_aggregates("league")
    )
    global_median = training_df.selectExpr(
        f"coalesce({_approx_median('crowd')}, 0)"
    ).first()[0]
    home_estimate_expr = "coalesce(capacity * host_fill, host_crowd)"
    grouped_by_away_team = null_safe_join(
        training_df.filter("away_team_id IS NOT NULL"), home_factors_df, _HOME_TEAM_KEY
    ).groupBy("away_team_id")
    away_factors_df = grouped_by_away_team.agg(
        *aliased_columns(
            draw=f"pow({_approx_median(f'crowd / {home_estimate_expr}')}, count(*) / (count(*) + 5))"
        )
    )

    latest_df = attendance_df.filter(f"season_id = {latest_season}")
    for factors_df, join_key in (
        (home_factors_df, _HOME_TEAM_KEY),
        (league_factors_df, ["competition_id"]),
        (away_factors_df, ["away_team_id"]),
    ):
        latest_df = null_safe_join(latest_df, factors_df, join_key, "left")
    prediction_expr = f"coalesce({home_estimate_expr}, capacity * league_fill, league_crowd, {global_median}D) * coalesce(draw, 1)"
    return latest_df.selectExpr(
        "season_id",
        "match_id",
        "home_team_id",
        f"{prediction_expr} AS predicted_attendance",
        f"abs(crowd - {prediction_expr}) AS _error",
        f"abs(crowd - {global_median}D) AS _baseline_error",
    )
