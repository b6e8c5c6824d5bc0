"""Version histories and change logs derived from repeated loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from touchline.functions.columns import comma_separated, aliased_columns
from touchline.functions.scoring import is_finished
from touchline.models import current
from touchline.operators import sequences
from touchline.operators.joins import null_safe_join
from touchline.operators.latest import latest_row
from touchline.schemas import (
    LEAGUE_KEY,
    MATCH_KEY,
    RAW_MATCHES,
    RECORD_KEY,
    TEAM_KEY,
    drop_columns,
)

_VERSIONED_COLUMNS = ("team_name", "stadium_name", "capacity")
_NOW_FINISHED = is_finished()
_WAS_FINISHED = is_finished("before.status")
_MATCH_CHANGE_CONDITIONS = {
    "finished": f"{_NOW_FINISHED} AND NOT {_WAS_FINISHED}",
    "withdrawn": f"{_WAS_FINISHED} AND NOT {_NOW_FINISHED}",
    "corrected": f"""{_NOW_FINISHED} AND {_WAS_FINISHED}
        AND NOT (home_score <=> before.home_score AND away_score <=> before.away_score)""",
    "rescheduled": "NOT kickoff <=> before.kickoff",
}


def _apply_over_load_history(
    raw_df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, str | None], DataFrame],
    hot_rows: int,
) -> DataFrame:
    """Deduplicate to one row per key and load, then apply ``transform(df, chunk)`` to each key's history.

    Regular keys are shuffled once and processed whole. Hot keys are deduplicated before the shuffle and
    processed in chunks.
    """
    return sequences.apply_per_sequence(
        raw_df,
        keys,
        ["loaded_at"],
        transform,
        hot_rows,
        partial(latest_row, keys=[*keys, "loaded_at"]),
    )


def compact_matches(
    raw_matches: DataFrame, hot_rows: int = sequences.HOT_KEY_ROWS
) -> DataFrame:
    """Collapse consecutive unchanged loads into their last row, adding ``first_loaded_at`` and ``loads``."""
    tracked_columns = list(drop_columns(RAW_MATCHES, *MATCH_KEY, "loaded_at"))

    def collapse_unchanged(loads: DataFrame, chunk: str | None) -> DataFrame:
        return sequences.collapse_consecutive_duplicates(
            loads, MATCH_KEY, ["loaded_at"], tracked_columns, chunk
        )

    collapsed = _apply_over_load_history(
        raw_matches, MATCH_KEY, collapse_unchanged, hot_rows
    )
    return collapsed.selectExpr(
        *RAW_MATCHES, "run_start AS first_loaded_at", "run_length AS loads"
    )


def team_versions(
    raw_teams: DataFrame, hot_rows: int = sequences.HOT_KEY_ROWS
) -> DataFrame:
    """Build an SCD Type 2 team dimension with one row per period of unchanged name, stadium and capacity."""

    def build_versions(loads: DataFrame, chunk: str | None) -> DataFrame:
        versions = sequences.collapse_consecutive_duplicates(
            loads, TEAM_KEY, ["loaded_at"], _VERSIONED_COLUMNS, chunk
        )
        return sequences.with_periods(versions, TEAM_KEY, "run_start", chunk)

    return _apply_over_load_history(
        raw_teams.filter("team_id IS NOT NULL"), TEAM_KEY, build_versions, hot_rows
    ).selectExpr(
        *TEAM_KEY,
        "int(period) AS version",
        *_VERSIONED_COLUMNS,
        "run_start AS valid_from",
        "period_end AS valid_to",
        "run_length AS loads",
    )


def match_changes(
    raw_matches: DataFrame, hot_rows: int = sequences.HOT_KEY_ROWS
) -> DataFrame:
    """Return one row each time a reload shows a match as finished, withdrawn, corrected or rescheduled."""

    def add_previous_load(loads: DataFrame, chunk: str | None) -> DataFrame:
        tracked_struct = "struct(loaded_at, status, home_score, away_score, kickoff)"
        return sequences.with_lag_array(
            loads, MATCH_KEY, ["loaded_at"], tracked_struct, chunk=chunk
        )

    lagged = _apply_over_load_history(
        raw_matches.filter("match_id IS NOT NULL"),
        MATCH_KEY,
        add_previous_load,
        hot_rows,
    )
    reloads = lagged.selectExpr("*", "previous[0] AS before").filter(
        "before IS NOT NULL"
    )
    change_exprs = comma_separated(
        f"IF({condition}, '{change_type}', NULL)"
        for change_type, condition in _MATCH_CHANGE_CONDITIONS.items()
    )
    return reloads.selectExpr(
        *MATCH_KEY,
        "loaded_at",
        f"explode(array_compact(array({change_exprs}))) AS change",
        "before.loaded_at AS previous_loaded_at",
        "before.home_score AS old_home_score",
        "before.away_score AS old_away_score",
        "home_score AS new_home_score",
        "away_score AS new_away_score",
        "before.kickoff AS old_kickoff",
        "kickoff AS new_kickoff",
    )


def squad_changes(
    raw_players: DataFrame, hot_rows: int = sequences.HOT_KEY_ROWS
) -> DataFrame:
    """Return the players who joined or left a squad between consecutive loads.

    For each pair of consecutive snapshots, a player counts +1 in the later one and -1 in the earlier one,
    so players present in both net to zero.
    """
    memberships = raw_players.filter("team_id IS NOT NULL").selectExpr(
        *TEAM_KEY, "loaded_at AS snapshot", "player_id"
    )

    def add_previous_snapshot(snapshots: DataFrame, chunk: str | None) -> DataFrame:
        return sequences.with_lag_array(
            snapshots, TEAM_KEY, ["snapshot"], "snapshot", chunk=chunk
        )

    lagged = sequences.apply_per_sequence(
        memberships.drop("player_id").distinct(),
        TEAM_KEY,
        ["snapshot"],
        add_previous_snapshot,
        hot_rows,
    )
    signed_snapshots = (
        lagged.selectExpr(
            *TEAM_KEY, "snapshot AS loaded_at", "previous[0] AS previous_loaded_at"
        )
        .filter("previous_loaded_at IS NOT NULL")
        .selectExpr(
            "*", "stack(2, loaded_at, 1, previous_loaded_at, -1) AS (snapshot, sign)"
        )
    )
    signed_memberships = null_safe_join(
        memberships.filter("player_id IS NOT NULL"),
        signed_snapshots,
        [*TEAM_KEY, "snapshot"],
    )
    net_changes = signed_memberships.groupBy(
        *TEAM_KEY, "loaded_at", "previous_loaded_at", "player_id"
    ).agg(*aliased_columns(net="min(sign) + max(sign)"))
    return net_changes.filter("net <> 0").selectExpr(
        *TEAM_KEY,
        "loaded_at",
        "player_id",
        "IF(net > 0, 'joined', 'left') AS change",
        "previous_loaded_at",
    )


def compute_monthly_standings(raw_matches: DataFrame) -> DataFrame:
    """Compute the standings as of the end of each month in which a league season was loaded.

    The history is read once rather than once per month. A match's latest version in a month is added in that
    month and retracted in the month of its next version; cumulative sums then give the standings. Window
    partitions and arrays hold at most one entry per calendar month.
    """
    loads_with_month = raw_matches.selectExpr(
        "*", "trunc(date(loaded_at), 'MONTH') AS load_month"
    )
    versions = latest_row(loads_with_month, [*MATCH_KEY, "load_month"]).selectExpr(
        "*",
        f"lead(load_month) OVER (PARTITION BY {comma_separated(MATCH_KEY)} ORDER BY load_month) AS replaced_in",
    )
    signed_results = current.unpivot_sides(current.results(versions)).selectExpr(
        "*", "stack(2, load_month, 1, replaced_in, -1) AS (since, sign)"
    )
    measures = ("played", "points", "goal_difference")
    grouped_deltas = signed_results.filter("since IS NOT NULL").groupBy(
        *RECORD_KEY, "since"
    )
    window_spec = f"PARTITION BY {comma_separated(RECORD_KEY)} ORDER BY since"
    running_totals = grouped_deltas.agg(
        *current.record_aggregates(measures, weight="sign")
    ).selectExpr(
        *RECORD_KEY,
        "since",
        f"lead(since) OVER ({window_spec}) AS until",
        *(f"sum({name}) OVER ({window_spec}) AS {name}" for name in measures),
    )
    months_by_league = (
        loads_with_month.selectExpr(*LEAGUE_KEY, "load_month")
        .distinct()
        .groupBy(*LEAGUE_KEY)
    )
    totals_with_months = null_safe_join(
        running_totals.filter("played > 0"),
        months_by_league.agg(*aliased_columns(months="collect_list(load_month)")),
        LEAGUE_KEY,
    )
    valid_months_expr = (
        "filter(months, month -> month >= since AND (until IS NULL OR month < until))"
    )
    return totals_with_months.selectExpr(
        *LEAGUE_KEY, f"explode({valid_months_expr}) AS load_month", "team_id", *measures
    )
