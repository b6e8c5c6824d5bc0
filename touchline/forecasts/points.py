"""Project season point totals from the first half of the matchweeks."""

from __future__ import annotations

from itertools import product

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from touchline.forecasts.fitting import (
    linear,
    quantize_feature,
    aggregate_training_examples,
)
from touchline.functions.columns import comma_separated, aliased_columns
from touchline.functions.scoring import WIN_POINTS
from touchline.models import current
from touchline.operators.joins import null_safe_join
from touchline.operators.lineage import materialize, materialize_with_metrics
from touchline.schemas import LEAGUE_KEY, RECORD_KEY

# Smoothing prior: add this many pseudo-games per team, at roughly the average points per game.
_PRIOR_GAMES = 10
_PRIOR_POINTS_PER_GAME = 1.37

_LOG_MARGIN_EXPR = (
    "signum(goals_for - goals_against) * log1p(abs(goals_for - goals_against))"
)


def projected_points(results: DataFrame, tested_seasons: int = 2) -> DataFrame:
    """Project totals for the latest seasons as first-half points plus a regression estimate for the rest.

    Features are first-half points and goal margins, and the margins of the previous two seasons. Margins
    are log-scaled to limit the influence of a single lopsided result. The metric is absolute error, and
    the baseline extrapolates first-half points per game.
    """
    grouped_by_week = current.unpivot_sides(
        results.filter("matchweek IS NOT NULL")
    ).groupBy(*RECORD_KEY, "matchweek")
    weekly_stats, metrics = materialize_with_metrics(
        grouped_by_week.agg(
            *aliased_columns(
                games="count(*)",
                points="sum(points)",
                margin=f"sum({_LOG_MARGIN_EXPR})",
            )
        ),
        seasons="collect_set(season_id)",
    )
    first_test_season = min(sorted(metrics["seasons"])[-tested_seasons:], default=0)
    features_df = materialize(_build_half_season_features(weekly_stats))

    training_df = features_df.filter(
        f"season_id < {first_test_season} AND later_games > 0"
    ).selectExpr(
        "inputs",
        f"{quantize_feature('later_points / later_games', 0.1)} AS label",
        "later_games AS weight",
    )
    aggregated_df = aggregate_training_examples(
        training_df,
        [(corner, _PRIOR_POINTS_PER_GAME) for corner in product([-1, 1], repeat=3)],
    )
    model = LinearRegression(solver="normal", weightCol="weight").fit(aggregated_df)

    points_per_game_expr = f"greatest(least({linear(model.intercept, model.coefficients)}, {WIN_POINTS}), 0)"
    projection_expr = f"early_points + later_games * {points_per_game_expr}"
    return features_df.filter(f"season_id >= {first_test_season}").selectExpr(
        *RECORD_KEY,
        "early_games",
        "early_points",
        "later_games",
        f"{projection_expr} AS projected_points",
        f"abs({projection_expr} - early_points - later_points) AS _error",
        "abs(early_points / early_games * later_games - later_points) AS _baseline_error",
    )


def _build_half_season_features(weekly_stats: DataFrame) -> DataFrame:
    season_lengths = weekly_stats.groupBy(*LEAGUE_KEY).agg(
        *aliased_columns(last_week="max(matchweek)")
    )
    is_first_half = "matchweek <= last_week / 2"
    sum_exprs = {
        f"{half}_{name}": f"sum(IF({condition}, {name}, 0))"
        for half, condition in (
            ("early", is_first_half),
            ("later", f"NOT {is_first_half}"),
        )
        for name in ("games", "points", "margin")
    }
    team_seasons = (
        null_safe_join(weekly_stats, season_lengths, LEAGUE_KEY)
        .groupBy(*RECORD_KEY)
        .agg(*aliased_columns(**sum_exprs))
    )
    prior_seasons_window = "PARTITION BY team_id ORDER BY season_id RANGE BETWEEN 2 PRECEDING AND 1 PRECEDING"
    rate_exprs = (
        f"(early_points - {_PRIOR_POINTS_PER_GAME}D * early_games) / (early_games + {_PRIOR_GAMES})",
        f"early_margin / (early_games + {_PRIOR_GAMES})",
        f"""coalesce(sum(early_margin + later_margin) OVER ({prior_seasons_window})
            / (sum(early_games + later_games) OVER ({prior_seasons_window}) + {_PRIOR_GAMES}), 0)""",
    )
    features_expr = f"array({comma_separated(quantize_feature(rate, 0.05) for rate in rate_exprs)}) AS inputs"
    return team_seasons.selectExpr("*", features_expr).filter("early_games > 0")
