"""Predict outcomes and goals for the latest season's matches.

Both models use each team's pre-match attack and defence ratings as features: its goals scored and conceded in
earlier matchweeks and seasons, relative to the average team. Scores are log1p-transformed for these ratings,
so a single outlier cannot dominate them. No score is clipped or excluded.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Row

from touchline.forecasts.fitting import (
    linear,
    quantize_feature,
    fit_poisson_regression,
    aggregate_training_examples,
)
from touchline.functions.columns import comma_separated, aliased_columns
from touchline.models import current
from touchline.operators.joins import null_safe_join
from touchline.operators.lineage import materialize, materialize_with_metrics

# Weights for games one, two and three seasons ago, and the number of average games added to each team as a prior.
_RECENCY_WEIGHTS = (0.6, 0.3, 0.15)
_PRIOR_GAMES = 8

# Light L2 regularization keeps weights finite for extreme scores. The floor keeps every probability above zero.
_RIDGE_PENALTY = 5e-4
_MIN_PROBABILITY = 1e-9

_WEEK_KEY = ["season_id", "matchweek"]
_OUTPUT_COLUMNS = ("season_id", "match_id", "home_team_id", "away_team_id")

# 0 for a home win, 1 for a draw, 2 for an away win; null without a result.
_OUTCOME_LABEL_EXPR = "int(1 - signum(home_score - away_score))"


@dataclass(frozen=True)
class _FixtureDataset:
    """Fixtures with team strengths, split into training and latest-season sets, plus the training averages."""

    training: DataFrame
    latest: DataFrame
    averages: Row


def outcome_chances(matches: DataFrame) -> DataFrame:
    """Predict home, draw and away probabilities with multinomial logistic regression, scored by log loss."""
    fixtures = _prepare_fixtures(matches)
    strength_diff_expr = quantize_feature(
        "home_attack - home_leak - away_attack + away_leak", 0.01
    )
    column_exprs = (
        "*",
        f"array({strength_diff_expr}) AS inputs",
        f"{_OUTCOME_LABEL_EXPR} AS label",
        "1L AS weight",
    )
    training_df = aggregate_training_examples(
        fixtures.training.selectExpr(*column_exprs), product([[-1], [1]], range(3))
    )
    model = LogisticRegression(family="multinomial", weightCol="weight", tol=1e-4).fit(
        training_df
    )
    logit_exprs = comma_separated(
        map(linear, model.interceptVector, model.coefficientMatrix.toArray())
    )
    odds_exprs = comma_separated(
        f"exp(logits[{label}] - array_max(logits))" for label in range(3)
    )
    probability_expr = f"{_MIN_PROBABILITY}D + {1 - 3 * _MIN_PROBABILITY}D * own / (odds[0] + odds[1] + odds[2])"
    scored_df = fixtures.latest.selectExpr(
        *column_exprs, f"array({logit_exprs}) AS logits", f"array({odds_exprs}) AS odds"
    )
    return scored_df.selectExpr(
        "*", f"transform(odds, own -> {probability_expr}) AS chances"
    ).selectExpr(
        *_OUTPUT_COLUMNS,
        "chances[0] AS p_home",
        "chances[1] AS p_draw",
        "chances[2] AS p_away",
        "-ln(get(chances, label)) AS _error",
        f"-ln(get(array({comma_separated(f'{share}D' for share in fixtures.averages.shares)}), label)) AS _baseline_error",
    )


def expected_goals(matches: DataFrame) -> DataFrame:
    """Predict home and away goals with Poisson regression on attack, defence and venue, scored by squared error."""
    fixtures = _prepare_fixtures(matches)
    features_by_venue = {
        venue: [
            quantize_feature(f"{venue}_attack", 0.03),
            quantize_feature(f"{opponent}_leak", 0.03),
            f"{int(venue == 'home')}D",
        ]
        for venue, opponent in (("home", "away"), ("away", "home"))
    }
    stack_args = comma_separated(
        f"array({comma_separated(features_by_venue[venue])}), {venue}_score"
        for venue in features_by_venue
    )
    examples_df = fixtures.training.selectExpr(
        f"stack(2, {stack_args}) AS (inputs, label)", "1L AS weight"
    )
    training_df = aggregate_training_examples(
        examples_df, [(prior_inputs, 1) for prior_inputs in product([0, 1], repeat=3)]
    )
    intercept, weights = fit_poisson_regression(training_df, 3, _RIDGE_PENALTY)

    def build_goals_expr(venue: str) -> str:
        return f"exp({linear(intercept, weights, f'array({comma_separated(features_by_venue[venue])})')}) AS {venue}_goals"

    def build_mse_expr(home_prediction: str, away_prediction: str) -> str:
        return f"(pow(home_score - {home_prediction}, 2) + pow(away_score - {away_prediction}, 2)) / 2"

    return fixtures.latest.selectExpr(
        "*", build_goals_expr("home"), build_goals_expr("away")
    ).selectExpr(
        *_OUTPUT_COLUMNS,
        "home_goals",
        "away_goals",
        f"{build_mse_expr('home_goals', 'away_goals')} AS _error",
        f"{build_mse_expr(f'{fixtures.averages.home_goals}D', f'{fixtures.averages.away_goals}D')} AS _baseline_error",
    )


def _prepare_fixtures(matches: DataFrame) -> _FixtureDataset:
    """Materialize the fixtures, with null scores where there is no result, and join the team strengths."""
    score_exprs = (
        f"IF({current.IS_RESULT}, {venue}_score, NULL) AS {venue}_score"
        for venue in ("home", "away")
    )
    materialized_df, metrics = materialize_with_metrics(
        matches.selectExpr(*_OUTPUT_COLUMNS, "matchweek", *score_exprs),
        season="max(season_id)",
    )
    fixtures_df = materialized_df.filter(current.IS_FIXTURE)
    latest_season = metrics["season"] or 0
    training_filter = f"season_id < {latest_season} AND home_score IS NOT NULL"
    averages = _compute_training_averages(fixtures_df.filter(training_filter))
    strengths_df = materialize(_compute_team_strengths(fixtures_df, averages.goals))
    for venue in ("home", "away"):
        venue_strengths_df = strengths_df.withColumnsRenamed(
            {name: f"{venue}_{name}" for name in ("team_id", "attack", "leak")}
        )
        fixtures_df = null_safe_join(
            fixtures_df, venue_strengths_df, [*_WEEK_KEY, f"{venue}_team_id"]
        )
    return _FixtureDataset(
        fixtures_df.filter(training_filter),
        fixtures_df.filter(f"season_id = {latest_season}"),
        averages,
    )


def _compute_training_averages(training_df: DataFrame) -> Row:
    """Compute mean goals per venue, mean log1p ``goals`` and outcome ``shares``, with defaults for missing data."""
    share_exprs = (
        f"coalesce(nullifzero(avg(int({_OUTCOME_LABEL_EXPR} = {label}))), 1 / (count(*) + 3))"
        for label in range(3)
    )
    return training_df.agg(
        *aliased_columns(
            home_goals="coalesce(avg(home_score), 1)",
            away_goals="coalesce(avg(away_score), 1)",
            goals="coalesce(nullifzero(avg(log1p(home_score) + log1p(away_score))) / 2, 1)",
            shares=f"array({comma_separated(share_exprs)})",
        )
    ).first()


def _compute_team_strengths(fixtures_df: DataFrame, mean_log_goals: float) -> DataFrame:
    """Compute log ratios of goals scored (``attack``) and conceded (``leak``) before each of a team's matchweeks."""
    agg_exprs = {
        "games": "count(goals_for)",
        "scored": "sum(log1p(coalesce(goals_for, 0)))",
        "conceded": "sum(log1p(coalesce(goals_against, 0)))",
    }
    weekly_df = (
        current.unpivot_sides(fixtures_df)
        .groupBy("team_id", *_WEEK_KEY)
        .agg(*aliased_columns(**agg_exprs))
    )
    previous_weeks_window = "PARTITION BY team_id, season_id ORDER BY matchweek ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    def build_weighted_history_expr(column: str) -> str:
        season_terms = (
            f"""{weight}D * coalesce(sum({column}) OVER (
                PARTITION BY team_id ORDER BY season_id RANGE BETWEEN {lag} PRECEDING AND {lag} PRECEDING), 0)"""
            for lag, weight in enumerate(_RECENCY_WEIGHTS, start=1)
        )
        return f"{' + '.join(season_terms)} AS earlier_{column}"

    def build_running_total_expr(column: str) -> str:
        return f"(earlier_{column} + coalesce(sum(IF(matchweek IS NULL, 0, {column})) OVER ({previous_weeks_window}), 0))"

    def build_log_ratio_expr(column: str) -> str:
        return f"ln(({build_running_total_expr(column)} / {mean_log_goals}D + {_PRIOR_GAMES}) / ({build_running_total_expr('games')} + {_PRIOR_GAMES}))"

    return weekly_df.selectExpr(
        "*", *map(build_weighted_history_expr, agg_exprs)
    ).selectExpr(
        "team_id",
        *_WEEK_KEY,
        f"{build_log_ratio_expr('scored')} AS attack",
        f"{build_log_ratio_expr('conceded')} AS leak",
    )
