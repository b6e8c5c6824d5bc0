"""Estimate each team's probability of finishing top or bottom of an unfinished league season.

A Monte Carlo simulation samples the unplayed matches and counts the final standings. Each sample is a hash of the
match and trial number, so both teams get the same outcome and reruns are deterministic. Trials run in blocks,
with one row per team and block. A typical league is simulated and counted within one task, so only its input rows
are shuffled. Larger leagues shuffle their trial results as arrays and are never collected into a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from touchline.functions import scoring
from touchline.functions.columns import comma_separated, aliased_columns
from touchline.models import current
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.lineage import materialize, materialize_with_metrics
from touchline.operators.ranking import ASC, with_place_in_large_groups
from touchline.schemas import LEAGUE_KEY, RECORD_KEY

# With this many trials, the standard error of a probability is at most 0.0056.
DEFAULT_TRIALS = 8_000
_TRIALS_PER_BLOCK = 40
# Input rows simulated per task, counting one per team and two per unplayed match.
_ENTRIES_PER_TASK = 2_500


def simulate_season_odds(
    matches_df: DataFrame,
    trials: int = DEFAULT_TRIALS,
    task_entries: int = _ENTRIES_PER_TASK,
) -> DataFrame:
    """Return each team's points, remaining games, expected final points and probabilities of finishing top or bottom.

    Teams are ranked by final points, then by current goal difference and goals scored. Tied teams all count as
    top or bottom. ``task_entries`` affects performance only.
    """
    fixture_columns = (
        *LEAGUE_KEY,
        "match_id",
        "status",
        "home_team_id",
        "away_team_id",
        "home_score",
        "away_score",
    )
    fixtures_df = materialize(
        matches_df.filter(current.IS_FIXTURE).select(*fixture_columns)
    )
    unplayed_df = fixtures_df.filter("status = 'PreMatch'")
    played_df = current.unpivot_sides(
        current.results(
            null_safe_join(
                fixtures_df, unplayed_df.select(*LEAGUE_KEY).distinct(), LEAGUE_KEY
            )
        )
    )
    records_df = materialize(
        played_df.groupBy(*RECORD_KEY, "venue").agg(*current.record_aggregates())
    )
    remaining_games_df = materialize(_build_remaining_games(unplayed_df, records_df))

    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("points", "goal_difference", "goals_for", "to_expect")
    }
    teams_df = materialize(
        union_by_name([records_df, remaining_games_df])
        .groupBy(*RECORD_KEY)
        .agg(*aliased_columns(**sum_exprs, open_games="count(seed)"))
    )
    num_blocks = -(-trials // _TRIALS_PER_BLOCK)
    return teams_df.join(
        _count_finishes(teams_df, remaining_games_df, num_blocks, task_entries),
        list(RECORD_KEY),
    ).selectExpr(
        *RECORD_KEY,
        "points",
        "open_games",
        "points + to_expect AS expected_points",
        f"top / {num_blocks * _TRIALS_PER_BLOCK} AS p_top",
        f"bottom / {num_blocks * _TRIALS_PER_BLOCK} AS p_bottom",
    )


def _build_remaining_games(unplayed_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Build one row per team and unplayed match, with the probability thresholds used to sample its outcome.

    A sample below ``home_ends`` is a home win, and one at or above ``away_starts`` is an away win. Each outcome's
    weight is 1 plus its count in the home team's home games and the away team's away games.
    """
    for venue in ("home", "away"):
        prefixed_columns = (
            f"{name} AS {venue}_{name}" for name in ("team_id", "won", "drawn", "lost")
        )
        venue_records_df = records_df.filter(f"venue = '{venue}'").selectExpr(
            *LEAGUE_KEY, *prefixed_columns
        )
        unplayed_df = null_safe_join(
            unplayed_df, venue_records_df, [*LEAGUE_KEY, f"{venue}_team_id"], "left"
        )
    weighted_df = unplayed_df.fillna(0).selectExpr(
        "*",
        "1 + home_won + away_lost AS home",
        "1 + home_drawn + away_drawn AS level",
        "1 + home_lost + away_won AS away",
    )
    weighted_points_expr = f"{scoring.WIN_POINTS} * IF(venue = 'home', home, away) + {scoring.DRAW_POINTS} * level"
    return current.unpivot_sides(weighted_df).selectExpr(
        *RECORD_KEY,
        "shiftright(xxhash64(match_id, season_id), 1) AS seed",
        "home / (home + level + away) AS home_ends",
        "(home + level) / (home + level + away) AS away_starts",
        f"IF(venue = 'home', {scoring.WIN_POINTS}, 0) AS if_home_wins",
        f"({weighted_points_expr}) / (home + level + away) AS to_expect",
    )


def _count_finishes(
    teams_df: DataFrame,
    remaining_games_df: DataFrame,
    num_blocks: int,
    task_entries: int,
) -> DataFrame:
    """Count the trials in which each team finishes ``top`` and ``bottom``.

    ``finish`` is a packed sort key, with points in the high 32 bits and the current tie-break rank in the low 32.
    """
    tie_break_order = {"goal_difference": ASC, "goals_for": ASC}
    standings_df = with_place_in_large_groups(
        teams_df, LEAGUE_KEY, tie_break_order
    ).selectExpr(*RECORD_KEY, "shiftleft(points, 32) + place AS finish")
    fits_in_task = f"entries <= {task_entries}"
    league_sizes_df, metrics = materialize_with_metrics(
        teams_df.groupBy(*LEAGUE_KEY).agg(
            *aliased_columns(entries="sum(1 + open_games)")
        ),
        fitting=f"sum(IF({fits_in_task}, entries, 0))",
        oversized=f"count_if(NOT {fits_in_task})",
    )
    entries_df = union_by_name([standings_df, remaining_games_df])
    num_partitions = math.ceil((metrics["fitting"] or 1) / task_entries)
    if not metrics["oversized"]:
        return _count_finishes_within_partitions(entries_df, num_blocks, num_partitions)
    regular_df, oversized_df = (
        null_safe_join(
            entries_df, league_sizes_df.filter(f"NOT {fits_in_task}"), LEAGUE_KEY, how
        )
        for how in ("anti", "semi")
    )
    return materialize(
        union_by_name(
            [
                _count_finishes_within_partitions(
                    regular_df, num_blocks, num_partitions
                ),
                _count_finishes_across_partitions(oversized_df, num_blocks),
            ]
        )
    )


def _simulate_final_scores(entries_df: DataFrame, num_blocks: int) -> DataFrame:
    """Return one row per team and ``block``, with the final sort key for each trial in ``final_<trial>``."""
    grouped_by_block = entries_df.selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
    ).groupBy(*RECORD_KEY, "block")
    sample_template = f"shiftrightunsigned(xxhash64(seed + block * {_TRIALS_PER_BLOCK} + {{trial}}), 11) / {2**53}D"
    points_template = f"""CASE WHEN {sample_template} < home_ends THEN if_home_wins WHEN {sample_template} < away_starts THEN {scoring.DRAW_POINTS}
        ELSE {scoring.WIN_POINTS} - if_home_wins END"""
    final_score_template = (
        f"sum(coalesce(finish, shiftleft(bigint({points_template}), 32)))"
    )
    return grouped_by_block.agg(
        *aliased_columns(
            **{
                f"final_{trial}": final_score_template.format(trial=trial)
                for trial in range(_TRIALS_PER_BLOCK)
            }
        )
    )


def _count_finishes_within_partitions(
    entries_df: DataFrame, num_blocks: int, num_partitions: int
) -> DataFrame:
    """Count finishes for leagues that fit in one task. Every grouping includes the league key, avoiding more shuffles."""
    num_partitions = max(
        num_partitions, entries_df.sparkSession.sparkContext.defaultParallelism
    )
    league_window = f"OVER (PARTITION BY {comma_separated(LEAGUE_KEY)}, block)"
    agg_by_position = {"top": "max", "bottom": "min"}
    extrema_exprs = (
        f"{agg_by_position[position]}(final_{trial}) {league_window} AS {position}_{trial}"
        for position in agg_by_position
        for trial in range(_TRIALS_PER_BLOCK)
    )
    with_extrema_df = _simulate_final_scores(
        entries_df.repartition(num_partitions, *LEAGUE_KEY), num_blocks
    ).selectExpr("*", *extrema_exprs)
    count_exprs = {
        position: _unroll_trials(f"int(final_{{trial}} = {position}_{{trial}})", " + ")
        for position in agg_by_position
    }
    return with_extrema_df.groupBy(*RECORD_KEY).agg(
        *aliased_columns(
            **{position: f"sum({expr})" for position, expr in count_exprs.items()}
        )
    )


def _count_finishes_across_partitions(
    entries_df: DataFrame, num_blocks: int
) -> DataFrame:
    """Count finishes for leagues of any size."""
    # Range partitioning colocates a team's games for partial aggregation before the shuffle, but still splits skewed teams.
    num_partitions = int(
        entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    simulated_df = _simulate_final_scores(
        entries_df.repartitionByRange(num_partitions, *RECORD_KEY, "seed"), num_blocks
    )
    final_scores_df = materialize(
        simulated_df.selectExpr(
            *RECORD_KEY, "block", f"array({_unroll_trials('final_{trial}')}) AS finals"
        )
    )

    league_block_key = [*LEAGUE_KEY, "block"]
    top_expr, bottom_expr = (
        f"array({_unroll_trials(agg_name + '(finals[{trial}])')})"
        for agg_name in ("max", "min")
    )
    with_extrema_df = null_safe_join(
        final_scores_df,
        final_scores_df.groupBy(*league_block_key).agg(
            *aliased_columns(top=top_expr, bottom=bottom_expr)
        ),
        league_block_key,
    )
    count_exprs = {
        position: _unroll_trials(
            f"int(finals[{{trial}}] = {position}[{{trial}}])", " + "
        )
        for position in ("top", "bottom")
    }
    return with_extrema_df.groupBy(*RECORD_KEY).agg(
        *aliased_columns(
            **{position: f"sum({expr})" for position, expr in count_exprs.items()}
        )
    )


def _unroll_trials(template: str, separator: str = ", ") -> str:
    """Repeat a SQL template for each ``{trial}`` in a block. Unrolling keeps the work in Spark's generated code."""
    return separator.join(
        template.format(trial=trial) for trial in range(_TRIALS_PER_BLOCK)
    )
