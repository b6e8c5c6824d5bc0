"""Pipelines that maintain current-state tables from out-of-order streams of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.columns import comma_separated, aliased_columns
from touchline.functions.scoring import is_finished
from touchline.history.merges import MATCH_VERSION_EXPR
from touchline.history.running_standings import RunningStandings
from touchline.models import current
from touchline.operators.latest import latest_snapshot_sql
from touchline.schemas import MATCH_KEY, TEAM_KEY
from touchline.sources.running import MergeOnReadTable
from touchline.sources.warehouse import Warehouse
from touchline.streaming import sinks

_SERVING_COLUMNS = (
    "status",
    "kickoff",
    "home_team_id",
    "away_team_id",
    "home_score",
    "away_score",
    "loaded_at",
)

# Squads are stored as one row per player with a row count, so partial snapshots can be merged in any order.
_SQUAD_ENTRY_KEY = (*TEAM_KEY, "loaded_at", "player_id")
_LATEST_ENTRIES_SQL = f"""SELECT {comma_separated(_SQUAD_ENTRY_KEY)}, sum(row_count) AS row_count
    FROM ({latest_snapshot_sql('pieces', [*_SQUAD_ENTRY_KEY, 'row_count'], TEAM_KEY)}) GROUP BY {comma_separated(_SQUAD_ENTRY_KEY)}"""
_SQUADS_SQL = f"""SELECT {comma_separated(TEAM_KEY)}, loaded_at, sum(row_count) AS row_count, count(player_id) AS players,
    array_join(sort_array(collect_list(player_id)), ',') AS player_ids
    FROM combined GROUP BY {comma_separated(TEAM_KEY)}, loaded_at"""


def live_matches(raw_matches: DataFrame, warehouse: Warehouse) -> sinks.Flow:
    """Maintain ``staging.live_matches``: each match's latest state, and when it was first loaded and first finished."""
    match_states_df = raw_matches.groupBy(*MATCH_KEY).agg(
        *aliased_columns(
            latest=f"max({MATCH_VERSION_EXPR})",
            first_loaded_at="min(loaded_at)",
            first_finished_at=f"min(IF({is_finished()}, loaded_at, NULL))",
        )
    )
    serving_df = match_states_df.selectExpr(
        *MATCH_KEY,
        *(f"latest.{name}" for name in _SERVING_COLUMNS),
        "first_loaded_at",
        "first_finished_at",
    )
    return sinks.upsert(serving_df, warehouse, "live_matches", "staging", MATCH_KEY)


def live_squads(raw_players: DataFrame, warehouse: Warehouse) -> sinks.Flow:
    """Maintain ``staging.live_squads``: each team's latest squad, even if it arrives late or spans micro-batches."""
    table = MergeOnReadTable(
        warehouse, "live_squads", "staging", _LATEST_ENTRIES_SQL, _SQUADS_SQL
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            current.squads(batch_df)
            .groupBy(*_SQUAD_ENTRY_KEY)
            .agg(*aliased_columns(row_count="count(*)")),
            sinks.label(batch_id),
        )

    return sinks.Flow(
        sinks.create_batch_writer(
            raw_players.selectExpr(*_SQUAD_ENTRY_KEY),
            warehouse,
            table.name,
            write_batch,
        ),
        table,
    )


def live_standings(raw_matches: DataFrame, warehouse: Warehouse) -> sinks.Flow:
    """Maintain ``marts.live_standings``, retracting results that are corrected or withdrawn."""
    standings = RunningStandings(warehouse, "live_standings")
    writer = sinks.create_batch_writer(
        raw_matches,
        warehouse,
        "live_standings",
        lambda batch_df, _: standings.apply(batch_df),
    )
    return sinks.Flow(writer, standings.records)
