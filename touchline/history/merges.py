"""Incrementally merge new loads into current-state tables without rescanning the history.

A merge reads only the stored pages around its batch's keys and appends, in a single write, the rows that supersede
the stored ones. Merges are therefore idempotent: replaying a batch writes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.functions.columns import comma_separated, aliased_columns
from touchline.models import current
from touchline.operators.joins import null_safe_join, filter_by_group, union_by_name
from touchline.operators.latest import (
    latest_row_sql,
    latest_snapshot_sql,
    precedence_columns,
)
from touchline.operators.lineage import delete_checkpoints, materialize
from touchline.schemas import MATCH_KEY, RAW_MATCHES, RAW_PLAYERS, TEAM_KEY, Schema
from touchline.sources.key_order import read_merge_candidates
from touchline.sources.running import MergeOnReadTable
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A struct of a match's non-key columns, ordered so that the current version compares greatest.
MATCH_VERSION_EXPR = (
    f"struct({comma_separated(precedence_columns(RAW_MATCHES, MATCH_KEY))})"
)
_SQUAD_VERSION_KEY = (*TEAM_KEY, "loaded_at")


@dataclass(frozen=True)
class Merged:
    """The number of matches inserted and updated by a merge."""

    inserted: int
    updated: int


def get_match_target(warehouse: Warehouse) -> MergeOnReadTable:
    """Return ``staging.current_matches``, the target table for ``merge_matches``."""
    return _build_merge_target(
        warehouse, "current_matches", RAW_MATCHES, MATCH_KEY, latest_row_sql
    )


def get_squad_target(warehouse: Warehouse) -> MergeOnReadTable:
    """Return ``staging.current_squads``, the target table for ``merge_squads``."""
    return _build_merge_target(
        warehouse, "current_squads", RAW_PLAYERS, TEAM_KEY, latest_snapshot_sql
    )


def merge_matches(target: MergeOnReadTable, loads: DataFrame) -> Merged:
    """Upsert matches. A newer version replaces the entire stored row, even where its values are null."""
    count_exprs = {"inserted": "count_if(_new)", "updated": "count_if(NOT _new)"}
    upserts = get_newer_match_versions(loads, target.pieces).selectExpr(
        "* EXCEPT (_replaced)", "_replaced IS NULL AS _new"
    )
    result = Merged(**target.add(upserts, **count_exprs).measures)
    log.info(
        "%s: %d matches inserted, %d updated",
        target.name,
        result.inserted,
        result.updated,
    )
    return result


def merge_squads(target: MergeOnReadTable, loads: DataFrame) -> int:
    """Replace entire squads with strictly newer snapshots, removing departed players. Return the written row count.

    The latest versions are selected from one narrow row per squad version before the player rows are filtered.
    """
    incoming = loads.selectExpr(*RAW_PLAYERS)
    versions = materialize(incoming.select(*_SQUAD_VERSION_KEY).distinct())
    latest_versions = current.squads(versions)
    if target.pieces.exists():
        stored_versions = (
            read_merge_candidates(target.pieces, versions, "team_id")
            .groupBy(*TEAM_KEY)
            .agg(*aliased_columns(stored_at="max(loaded_at)"))
        )
        latest_versions = null_safe_join(
            latest_versions, stored_versions, TEAM_KEY, "left"
        ).filter("stored_at IS NULL OR loaded_at > stored_at")
    flagged_versions = materialize(
        null_safe_join(
            versions,
            latest_versions.selectExpr(*_SQUAD_VERSION_KEY, "true AS wins"),
            _SQUAD_VERSION_KEY,
            "left",
        )
    )
    write_result = target.add(
        filter_by_group(incoming, flagged_versions, _SQUAD_VERSION_KEY, "wins")
    )
    delete_checkpoints(versions, flagged_versions)
    return write_result.rows


def get_newer_match_versions(loads: DataFrame, stored_table: Table) -> DataFrame:
    """Return the match versions that supersede all stored ones, with the previous version, if any, in ``_replaced``.

    Incoming and stored versions are compared in one aggregation rather than a join, so they are shuffled once, and
    partial aggregation reduces a frequently reloaded match to one row per input task.
    """
    incoming = loads.selectExpr(*RAW_MATCHES)
    if not stored_table.exists():
        return current.matches(incoming).selectExpr(
            "*", f"IF(false, {MATCH_VERSION_EXPR}, NULL) AS _replaced"
        )
    sources = {
        "_offered": incoming,
        "_replaced": read_merge_candidates(stored_table, loads, "match_id"),
    }
    versions = union_by_name(
        df.selectExpr(*MATCH_KEY, f"{MATCH_VERSION_EXPR} AS {alias}")
        for alias, df in sources.items()
    )
    latest_versions = versions.groupBy(*MATCH_KEY).agg(
        *aliased_columns(**{alias: f"max({alias})" for alias in sources})
    )
    newer_versions = latest_versions.filter(
        "_offered IS NOT NULL AND (_replaced IS NULL OR _offered > _replaced)"
    )
    return newer_versions.selectExpr(
        *(name if name in MATCH_KEY else f"_offered.{name}" for name in RAW_MATCHES),
        "_replaced",
    )


def _build_merge_target(
    warehouse: Warehouse,
    name: str,
    schema: Schema,
    keys: Sequence[str],
    build_latest_sql: Callable,
) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse,
        name,
        "staging",
        build_latest_sql("pieces", list(schema), keys),
        ordered_by=keys[0],
    )
