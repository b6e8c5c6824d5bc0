"""Jobs that process the load history of a data directory."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.dataset import Dataset
from touchline.feed import extract
from touchline.functions.times import loaded_before
from touchline.history import changes, known, merges
from touchline.history.running_standings import RunningStandings
from touchline.operators.concurrency import run_concurrently
from touchline.operators.lineage import delete_checkpoints, materialize
from touchline.sources.running import MergeOnReadTable
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _merge_in_batches(
    target: MergeOnReadTable,
    merge: Callable[[MergeOnReadTable, DataFrame], object],
    history: DataFrame,
    responses: DataFrame,
    flatten: Callable[[DataFrame], DataFrame],
    batches: int,
) -> DataFrame:
    """Bootstrap the target from the history if it is missing, merge the flattened responses, and return its rows.

    Whole runs are assigned to batches round-robin, starting with run 1.
    """
    response_batches = [
        responses.filter(f"pmod(run_id, {batches}) = {(batch_index + 1) % batches}")
        for batch_index in range(batches)
    ]
    tasks = [
        partial(materialize, flatten(response_batch))
        for response_batch in response_batches
    ]
    if not target.pieces.exists():
        tasks.append(partial(merge, target, history))
    for batch in run_concurrently(target.spark, *tasks)[:batches]:
        merge(target, batch)
        delete_checkpoints(batch)
    return target.read()


def upsert_current_matches(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = 2,
) -> DataFrame:
    """Bootstrap the current matches table if needed, then upsert the fetched runs in batches."""
    dataset = Dataset(spark, data_dir)
    target = merges.get_match_target(warehouse or Warehouse.scratch(spark))
    history = dataset.read("raw_matches")
    responses = dataset.responses("matches")
    return _merge_in_batches(
        target, merges.merge_matches, history, responses, extract.matches, batches
    )


def merge_current_squads(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = 2,
) -> DataFrame:
    """Bootstrap the current squads table if needed, then merge the fetched runs in batches."""
    dataset = Dataset(spark, data_dir)
    target = merges.get_squad_target(warehouse or Warehouse.scratch(spark))
    history = dataset.read("raw_players")
    responses = dataset.responses("teams", "squads")
    return _merge_in_batches(
        target, merges.merge_squads, history, responses, extract.squads, batches
    )


def refresh_standings(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: str = "2026-02-01",
) -> DataFrame:
    """Incrementally update the standings as of ``cutoff`` with later loads, and return the change log."""
    loads = Dataset(spark, data_dir).read("raw_matches")
    warehouse = warehouse or Warehouse.scratch(spark)
    standings = RunningStandings(warehouse, "team_records")
    if not standings.exists():
        standings.apply(loads.filter(loaded_before(cutoff)))
    change_log = warehouse.table("team_record_changes", "marts")
    standings.apply(loads.filter(f"NOT {loaded_before(cutoff)}"), change_log)
    return change_log.read()


def standings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings as of the end of each load month."""
    return changes.compute_monthly_standings(
        Dataset(spark, data_dir).read("raw_matches")
    )


def teams_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams in each match, with their squad and stadium as of kickoff."""
    return known.join_teams_as_of_kickoff(**Dataset(spark, data_dir).raw_tables())


def compact_match_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the match history with unchanged reloads removed. The current state of each match is preserved."""
    history = Dataset(spark, data_dir).read("raw_matches")
    table = (warehouse or Warehouse.scratch(spark)).table("compact_matches", "raw")
    write_result = table.replace(changes.compact_matches(history))
    log.info(
        "match history compacted from %d to %d rows", history.count(), write_result.rows
    )
    return table.read()


def team_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write an SCD Type 2 team dimension tracking name, stadium and capacity."""
    versions = changes.team_versions(Dataset(spark, data_dir).read("raw_teams"))
    return (warehouse or Warehouse.scratch(spark)).publish_table(
        versions, "team_versions", "marts"
    )


def match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of finished, withdrawn, corrected and rescheduled matches."""
    return changes.match_changes(Dataset(spark, data_dir).read("raw_matches"))


def squad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players who joined or left a squad between consecutive loads."""
    return changes.squad_changes(Dataset(spark, data_dir).read("raw_players"))
