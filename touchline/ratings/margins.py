"""Goal margin ratings, adjusted for strength of schedule.

Ratings are fitted per competition and season by ridge regression, minimising the squared errors of
"margin = team rating - opponent rating" plus the squared ratings. The normal equation for each team is
(games + 1) * rating - sum of its opponents' ratings = sum of its margins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.models import current
from touchline.operators.joins import null_safe_join
from touchline.operators.lineage import materialize, materialize_with_metrics
from touchline.ratings.kernels import RESIDUAL_TOLERANCE, solve_margins
from touchline.ratings.packing import MAX_ROWS_PER_TASK, solve_groups
from touchline.schemas import LEAGUE_KEY, RECORD_KEY

_SCHEMA = """competition_id bigint, season_id bigint, team_id string,
    games bigint, rating double, schedule_strength double"""


def compute_margin_ratings(
    results_df: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each team's ``rating`` and ``schedule_strength`` (the mean rating of its opponents)."""
    grouped_results = current.unpivot_sides(results_df).groupBy(
        *RECORD_KEY, "opponent_id"
    )
    meetings = materialize(
        grouped_results.agg(
            *aliased_columns(
                games="count(*)", margin="sum(double(goals_for - goals_against))"
            )
        )
    )
    return solve_groups(
        meetings,
        LEAGUE_KEY,
        solve_margins,
        _SCHEMA,
        _solve_distributed,
        max_rows_per_task,
    )


def _solve_distributed(meetings: DataFrame) -> DataFrame:
    """Run preconditioned conjugate gradient with one row per team, collecting only scalars to the driver."""
    meetings = materialize(meetings)
    totals_df = meetings.groupBy(*RECORD_KEY).agg(
        *aliased_columns(games="sum(games)", residual="sum(margin)")
    )
    state_df = materialize(totals_df.selectExpr("*", "0D AS rating", "0D AS direction"))
    prev_sq_norm = 1.0
    while True:
        max_residual, sq_norm = state_df.selectExpr(
            "max(abs(residual))", "sum(residual * residual / (games + 1))"
        ).first()
        if max_residual <= RESIDUAL_TOLERANCE:
            break
        direction_df = state_df.selectExpr(
            "* EXCEPT (direction)",
            f"residual / (games + 1) + {sq_norm / prev_sq_norm}D * direction AS direction",
        )
        matvec_df, metrics = materialize_with_metrics(
            _with_opponent_sum(direction_df, meetings, "direction").selectExpr(
                "*", "(games + 1) * direction - faced AS effect"
            ),
            curvature="sum(direction * effect)",
        )
        step_size = sq_norm / metrics["curvature"]
        prev_sq_norm = sq_norm
        state_df = matvec_df.selectExpr(
            *RECORD_KEY,
            "games",
            f"residual - {step_size}D * effect AS residual",
            f"rating + {step_size}D * direction AS rating",
            "direction",
        )
    return _with_opponent_sum(state_df, meetings, "rating").selectExpr(
        *RECORD_KEY, "games", "rating", "faced / games AS schedule_strength"
    )


def _with_opponent_sum(
    teams_df: DataFrame, meetings: DataFrame, value_col: str
) -> DataFrame:
    """Add a ``faced`` column with the sum of the opponent's ``value_col`` over each team's games."""
    opponents_df = teams_df.selectExpr(
        *LEAGUE_KEY, "team_id AS opponent_id", f"{value_col} AS theirs"
    )
    joined_df = null_safe_join(meetings, opponents_df, [*LEAGUE_KEY, "opponent_id"])
    return teams_df.join(
        joined_df.groupBy(*RECORD_KEY).agg(
            *aliased_columns(faced="sum(games * theirs)")
        ),
        list(RECORD_KEY),
    )
