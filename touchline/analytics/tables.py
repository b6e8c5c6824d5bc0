"""League tables and league-wide summaries built from match results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from touchline.functions import scoring
from touchline.functions.columns import comma_separated, aliased_columns
from touchline.models import current
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.lineage import materialize
from touchline.operators.ranking import (
    DESC,
    SortOrder,
    with_rank,
    with_place_in_large_groups,
)
from touchline.operators.sequences import HOT_KEY_ROWS, split_hot_keys
from touchline.schemas import LEAGUE_KEY, RECORD_KEY

STANDINGS_ORDER = {"points": DESC, "goal_difference": DESC, "goals_for": DESC}

_WEEKLY_MEASURES = ("played", *STANDINGS_ORDER)
_TEAM_WEEK_WINDOW = (
    f"PARTITION BY {comma_separated(RECORD_KEY)} ORDER BY matchweek NULLS FIRST"
)


def league_table(results: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return one ranked row per team, competition and season, using the team's most frequent name."""
    records_by_name = (
        current.unpivot_sides(results)
        .groupBy(*RECORD_KEY, "team_name")
        .agg(*current.record_aggregates())
    )
    sum_exprs = {name: f"sum({name})" for name in current.RECORD_MEASURE_EXPRS}
    records = records_by_name.groupBy(*RECORD_KEY).agg(
        *aliased_columns(team_name=current.most_common_name("played"), **sum_exprs)
    )
    ranked = union_by_name(
        rank_fn(leagues, LEAGUE_KEY, STANDINGS_ORDER)
        for leagues, rank_fn in _split_by_league_size(records, hot_rows)
    )
    return ranked.selectExpr("* EXCEPT (place)", "int(place) AS place")


def table_by_matchweek(results: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return the league tables after each matchweek that has a result, with the places each team gained."""
    by_week = current.unpivot_sides(results.filter("matchweek IS NOT NULL")).groupBy(
        *RECORD_KEY, "matchweek"
    )
    weekly_records = by_week.agg(*current.record_aggregates(_WEEKLY_MEASURES))
    places_gained_expr = (
        f"int(lag(place) OVER ({_TEAM_WEEK_WINDOW}) - place) AS places_gained"
    )
    return union_by_name(
        rank_fn(
            _compute_cumulative_weekly_totals(leagues),
            [*LEAGUE_KEY, "matchweek"],
            STANDINGS_ORDER,
        ).selectExpr("* EXCEPT (place)", "int(place) AS place", places_gained_expr)
        for leagues, rank_fn in _split_by_league_size(weekly_records, hot_rows)
    )


def _split_by_league_size(
    df: DataFrame, hot_rows: int
) -> list[tuple[DataFrame, Callable]]:
    """Split rows into regular and oversized leagues, pairing each subset with its ranking function."""

    def rank_per_league(
        standings: DataFrame, partition_by: Sequence[str], order_by: SortOrder
    ) -> DataFrame:
        return with_rank(standings.repartition(*LEAGUE_KEY), partition_by, order_by)

    regular, oversized = split_hot_keys(materialize(df), LEAGUE_KEY, hot_rows)
    splits = [(regular, rank_per_league), (oversized, with_place_in_large_groups)]
    return [(leagues, rank_fn) for leagues, rank_fn in splits if leagues is not None]


def _compute_cumulative_weekly_totals(weekly_records: DataFrame) -> DataFrame:
    """Return each team's running totals per matchweek, forward-filled between games and zero before the first.

    Only the set of matchweek numbers is collected per league.
    """
    league_weeks = weekly_records.groupBy(*LEAGUE_KEY).agg(
        *aliased_columns(weeks="collect_set(matchweek)")
    )
    initial_totals = weekly_records.selectExpr(
        *RECORD_KEY, *(f"0L AS {name}" for name in _WEEKLY_MEASURES)
    ).distinct()
    running_totals = union_by_name([weekly_records, initial_totals]).selectExpr(
        *RECORD_KEY,
        "matchweek AS since",
        f"lead(matchweek) OVER ({_TEAM_WEEK_WINDOW}) AS until",
        *(
            f"sum({name}) OVER ({_TEAM_WEEK_WINDOW}) AS {name}"
            for name in _WEEKLY_MEASURES
        ),
    )
    weeks_in_range_expr = "filter(weeks, week -> (since IS NULL OR week >= since) AND (until IS NULL OR week < until))"
    return null_safe_join(running_totals, league_weeks, LEAGUE_KEY).selectExpr(
        *LEAGUE_KEY,
        f"explode({weeks_in_range_expr}) AS matchweek",
        "team_id",
        *_WEEKLY_MEASURES,
    )


def compute_title_race(matches: DataFrame) -> DataFrame:
    """Determine which teams can still win each league season, based on each team's own unfinished fixtures.

    A team is ``out`` if its best case ranks below another team's worst case, and ``champion`` if all others are
    out. One game can change goal difference and goals by any amount, so they only break ties between teams with
    no games left. If all contenders have finished, they are tied on every criterion and the title is ``shared``.
    """
    fixtures = matches.filter(current.IS_FIXTURE).selectExpr(
        "*", f"{current.IS_RESULT} AS counted"
    )
    sum_exprs = {
        name: f"sum(IF(counted, {current.RECORD_MEASURE_EXPRS[name]}, 0))"
        for name in STANDINGS_ORDER
    }
    by_team = current.unpivot_sides(fixtures).groupBy(*RECORD_KEY)

    def build_sort_key(points_expr: str, tiebreak_sign: int) -> str:
        tiebreak_expr = f"IF(remaining > 0, {tiebreak_sign}, 0)"
        return f"struct({points_expr} AS points, {tiebreak_expr} AS unsettled, goal_difference, goals_for)"

    teams = materialize(
        by_team.agg(
            *aliased_columns(
                **sum_exprs, remaining=f"count_if(NOT {scoring.is_finished()})"
            )
        )
    ).select(
        "*",
        *aliased_columns(
            best=build_sort_key(f"points + {scoring.WIN_POINTS} * remaining", 1),
            worst=build_sort_key("points", -1),
        ),
    )
    with_threshold = null_safe_join(
        teams,
        teams.groupBy(*LEAGUE_KEY).agg(*aliased_columns(to_beat="max(worst)")),
        LEAGUE_KEY,
    )
    contenders_by_league = with_threshold.filter("best >= to_beat").groupBy(*LEAGUE_KEY)
    state_expr = """CASE WHEN best < to_beat THEN 'out' WHEN contenders = 1 THEN 'champion'
        WHEN to_play = 0 THEN 'shared' ELSE 'open' END"""
    return null_safe_join(
        with_threshold,
        contenders_by_league.agg(
            *aliased_columns(contenders="count(*)", to_play="sum(remaining)")
        ),
        LEAGUE_KEY,
    ).select(
        *RECORD_KEY,
        "points",
        "remaining",
        *aliased_columns(
            most_points="best.points",
            points_behind="to_beat.points - points",
            state=state_expr,
        ),
    )


def build_results_rollup(results: DataFrame) -> DataFrame:
    """Aggregate home advantage, goals and attendance by competition and season, with all subtotals.

    The cube multiplies its input rows, so they are pre-aggregated per team, counting each match for its home team.
    """
    is_home = "venue = 'home'"
    has_home_attendance = "venue = 'home' AND attendance > 0"
    team_totals = (
        current.unpivot_sides(results)
        .groupBy(*RECORD_KEY)
        .agg(
            *aliased_columns(
                matches=f"count_if({is_home})",
                home_wins=f"count_if({is_home} AND outcome = 'W')",
                draws=f"count_if({is_home} AND outcome = 'D')",
                away_wins=f"count_if({is_home} AND outcome = 'L')",
                goals="sum(double(goals_for))",
                crowds=f"count_if({has_home_attendance})",
                spectators=f"sum(double(attendance)) FILTER (WHERE {has_home_attendance})",
            )
        )
    )
    totals = team_totals.cube(*LEAGUE_KEY).agg(
        *aliased_columns(
            level="elt(int(grouping_id()) + 1, 'competition_season', 'competition', 'season', 'all')",
            **{
                name: f"sum({name})"
                for name in ("matches", "home_wins", "draws", "away_wins")
            },
            teams="count(DISTINCT team_id)",
            goals_per_match="sum(goals) / sum(matches)",
            mean_attendance="try_divide(sum(spectators), sum(crowds))",
        )
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


def compute_red_card_effect(results: DataFrame) -> DataFrame:
    """Compare the results of teams with more, equal or fewer red cards than their opponents, by season and venue."""
    team_results = current.unpivot_sides(
        results.filter("home_redcard IS NOT NULL AND away_redcard IS NOT NULL")
    )
    card_category_expr = "IF(cards_for = cards_against, 'equal', IF(cards_for > cards_against, 'more', 'fewer'))"
    return team_results.groupBy(
        "season_id", "venue", *aliased_columns(cards=card_category_expr)
    ).agg(
        *aliased_columns(
            games="count(*)",
            wins="count_if(outcome = 'W')",
            points_per_game="avg(points)",
            goal_margin="avg(goals_for - goals_against)",
        )
    )


def find_league_movements(teams: DataFrame) -> DataFrame:
    """Find teams that entered, left or changed competition between consecutive seasons that both have teams."""
    entries = teams.filter("team_id IS NOT NULL").selectExpr(
        "team_id",
        "stack(2, season_id, NULL, competition_id, season_id + 1, competition_id, NULL) AS (season_id, earlier, later)",
    )
    competition_aggs = aliased_columns(
        from_competition="max(earlier)", to_competition="max(later)"
    )
    comparable_seasons = entries.groupBy("season_id").agg(*competition_aggs).dropna()
    changed_teams = (
        entries.groupBy("season_id", "team_id")
        .agg(*competition_aggs)
        .filter("NOT from_competition <=> to_competition")
    )
    return changed_teams.join(
        comparable_seasons.select("season_id"), "season_id"
    ).selectExpr(
        "season_id",
        "team_id",
        """CASE WHEN from_competition IS NULL THEN 'entered' WHEN to_competition IS NULL THEN 'left'
            ELSE 'moved' END AS movement""",
        "from_competition",
        "to_competition",
    )
