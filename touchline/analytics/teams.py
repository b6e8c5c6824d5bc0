"""Team-level and head-to-head reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions import scoring
from touchline.functions.columns import aliased_columns
from touchline.models import current
from touchline.operators.joins import null_safe_join
from touchline.operators.lineage import materialize
from touchline.operators.sequences import (
    HOT_KEY_ROWS,
    apply_per_sequence,
    collapse_consecutive_duplicates,
    with_lag_array,
)
from touchline.schemas import TEAM_KEY

SHORT_REST_DAYS = 3


def form(results: DataFrame, games: int = 5, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return each team's previous ``games`` outcomes in the season, for every result with a kickoff time."""
    team_results = current.unpivot_sides(current.with_kickoff_time(results)).selectExpr(
        "season_id", "match_id", "team_id", "kickoff_at", "venue", "outcome"
    )
    order_by = ["kickoff_at", "match_id"]

    def with_previous_outcomes(df: DataFrame, chunk_col: str | None) -> DataFrame:
        return with_lag_array(df, TEAM_KEY, order_by, "outcome", games, chunk_col)

    return apply_per_sequence(
        materialize(team_results), TEAM_KEY, order_by, with_previous_outcomes, hot_rows
    ).selectExpr(
        "* EXCEPT (previous)",
        "array_join(previous, '') AS form",
        f"aggregate(previous, 0L, (earned, label) -> earned + {scoring.points_for_outcome('label')}) AS form_points",
    )


def streaks(results: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks across all seasons, and its current streak."""
    order_by = ["kickoff_at", "season_id", "match_id"]
    team_results = current.unpivot_sides(current.with_kickoff_time(results)).selectExpr(
        "team_id", *order_by, "outcome"
    )

    def collapse_into_streaks(df: DataFrame, chunk_col: str | None) -> DataFrame:
        streak_types_expr = "stack(2, true, outcome, false, IF(outcome = 'L', 'beaten', 'unbeaten')) AS (exact, run)"
        return collapse_consecutive_duplicates(
            df.selectExpr("*", streak_types_expr),
            ["team_id", "exact"],
            order_by,
            ["run"],
            chunk_col,
        )

    team_streaks = apply_per_sequence(
        materialize(team_results),
        ["team_id"],
        order_by,
        collapse_into_streaks,
        hot_rows,
    )
    current_streak_expr = (
        "max(struct(exact, kickoff_at, season_id, match_id, run, run_length))"
    )
    return team_streaks.groupBy("team_id").agg(
        *aliased_columns(
            games="sum(IF(exact, run_length, 0))",
            longest_winning="max(IF(run = 'W', run_length, 0))",
            longest_unbeaten="max(IF(run = 'unbeaten', run_length, 0))",
            longest_losing="max(IF(run = 'L', run_length, 0))",
            last_outcome=f"{current_streak_expr}.run",
            last_run=f"{current_streak_expr}.run_length",
        )
    )


def compute_head_to_head(results: DataFrame) -> DataFrame:
    """Return the all-time record for each pair of teams that have met, with the smaller id as ``team_a``."""
    meetings = current.unpivot_sides(results).filter("team_id < opponent_id")
    return meetings.groupBy(
        *aliased_columns(team_a="team_id", team_b="opponent_id")
    ).agg(
        *aliased_columns(
            meetings="count(*)",
            a_wins="count_if(outcome = 'W')",
            draws="count_if(outcome = 'D')",
            b_wins="count_if(outcome = 'L')",
            a_goals="sum(goals_for)",
            b_goals="sum(goals_against)",
            first_season="min(season_id)",
            last_season="max(season_id)",
        )
    )


def compute_halftime_turnarounds(results: DataFrame) -> DataFrame:
    """Sum the points won after trailing and dropped after leading at half time, ignoring invalid half-time scores."""
    valid_results = results.filter(
        "home_score_ht BETWEEN 0 AND home_score AND away_score_ht BETWEEN 0 AND away_score"
    )
    was_leading = "halftime_for > halftime_against"
    was_trailing = "halftime_for < halftime_against"
    return (
        current.unpivot_sides(valid_results)
        .groupBy("season_id", "team_id")
        .agg(
            *aliased_columns(
                led=f"count_if({was_leading})",
                level="count_if(halftime_for = halftime_against)",
                trailed=f"count_if({was_trailing})",
                comeback_wins=f"count_if({was_trailing} AND outcome = 'W')",
                points_rescued=f"sum(IF({was_trailing}, points, 0))",
                points_dropped=f"sum(IF({was_leading}, {scoring.WIN_POINTS} - points, 0))",
            )
        )
    )


def compute_stadium_occupancy(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Compare each team's home attendance with its stadium capacity, per season."""
    home_attendance = matches.filter(
        f"{current.HAS_ATTENDANCE} AND home_team_id IS NOT NULL"
    ).selectExpr("season_id", "home_team_id AS team_id", "attendance")
    stadiums = teams.filter("capacity > 0").selectExpr(*TEAM_KEY, "capacity")
    return (
        null_safe_join(home_attendance, stadiums, TEAM_KEY, "left")
        .groupBy("season_id", "team_id")
        .agg(
            *aliased_columns(
                games="count(*)",
                total_attendance="sum(attendance)",
                peak_attendance="max(attendance)",
                capacity="max(capacity)",
                occupancy="sum(attendance) / (count(*) * double(max(capacity)))",
                games_over_capacity="sum(int(attendance > capacity))",
            )
        )
    )


def compute_fixture_congestion(results: DataFrame) -> DataFrame:
    """Return each team's rest days between matches and its peak game count in a rolling 30 days, per season.

    Games are pre-aggregated by date, so a window partition holds at most one row per calendar day.
    """
    by_day = current.unpivot_sides(current.with_kickoff_time(results)).groupBy(
        *TEAM_KEY, *aliased_columns(day="unix_date(date(kickoff_at))")
    )
    day_window = "PARTITION BY team_id, season_id ORDER BY day"
    daily_stats = by_day.agg(*aliased_columns(that_day="count(*)")).selectExpr(
        "*",
        f"day - lag(day) OVER ({day_window}) AS rest",
        f"sum(that_day) OVER ({day_window} RANGE BETWEEN 29 PRECEDING AND CURRENT ROW) AS in_30_days",
    )
    return daily_stats.groupBy("season_id", "team_id").agg(
        *aliased_columns(
            games="sum(that_day)",
            least_rest="min(IF(that_day > 1, 0, rest))",
            mean_rest="try_divide(max(day) - min(day), sum(that_day) - 1)",
            short_rests=f"sum(that_day - 1) + count_if(rest <= {SHORT_REST_DAYS})",
            busiest_30_days="max(in_30_days)",
        )
    )


def build_season_summary(
    teams: DataFrame, squads: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one wide row per listed team and season with squad size, points and season-over-season points change."""
    members = (
        squads.filter(current.IS_MEMBER)
        .groupBy(*TEAM_KEY, "player_id")
        .agg(*aliased_columns(loan="bool_or(is_loan = 1)"))
    )
    squad_sizes = members.groupBy(*TEAM_KEY).agg(
        *aliased_columns(players="count(*)", loan_players="count_if(loan)")
    )
    records = (
        current.unpivot_sides(results)
        .groupBy(*TEAM_KEY)
        .agg(*aliased_columns(played="count(*)", points="sum(points)"))
    )
    listed_teams = teams.filter("team_id IS NOT NULL")
    joined = listed_teams.join(squad_sizes, list(TEAM_KEY), "left").join(
        records, list(TEAM_KEY), "left"
    )
    previous_season_window = "PARTITION BY team_id ORDER BY season_id RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return joined.selectExpr(
        *TEAM_KEY,
        "competition_id",
        "team_name",
        "capacity",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("players", "loan_players", "played", "points")
        ),
    ).selectExpr(
        "*", f"points - max(points) OVER ({previous_season_window}) AS points_change"
    )
