"""Standings maintained incrementally by adding and retracting individual match results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.columns import comma_separated
from touchline.history.merges import MATCH_VERSION_EXPR, get_newer_match_versions
from touchline.models import current
from touchline.operators.joins import null_safe_join
from touchline.schemas import PARTITION_COLUMN, RECORD_KEY
from touchline.sources.key_order import (
    SMALL_PAGE_OPTIONS,
    cluster_by_key,
    read_merge_candidates,
)
from touchline.sources.running import COMPACTION_THRESHOLD, MergeOnReadTable
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse

_AGGREGATE_SQL = f"""SELECT {comma_separated(RECORD_KEY)}, {comma_separated(f'sum({name}) AS {name}' for name in current.RECORD_MEASURE_EXPRS)}
    FROM pieces GROUP BY {comma_separated(RECORD_KEY)} HAVING sum(pieces.played) > 0"""
_VIEW_SQL = "SELECT * EXCEPT (goal_difference) FROM combined"

# Measures included in the change log.
_PUBLISHED_COLUMNS = ("played", "points", "goal_difference")


class RunningStandings:
    """Each team's record per competition and season, exposed as ``marts.<name>``.

    A version log stores every match version that was current on arrival, along with the one it replaced. Each
    log batch is converted to record deltas exactly once, so teams with no changed results are untouched,
    late or duplicate loads are safe, and an interrupted update is completed by the next one.
    The log and records are clustered by key, so an update reads only the pages around its own matches and teams.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, compact_after: int = COMPACTION_THRESHOLD
    ):
        self.records = MergeOnReadTable(
            warehouse,
            name,
            "marts",
            _AGGREGATE_SQL,
            _VIEW_SQL,
            compact_after,
            ordered_by="team_id",
        )
        state_dir = warehouse.state_folder(f"{name}_matches")
        self._versions = Table(
            warehouse.spark, state_dir, PARTITION_COLUMN, options=SMALL_PAGE_OPTIONS
        )
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether any loads have been applied."""
        return self.records.pieces.exists()

    def apply(self, loads: DataFrame, change_log: Table | None = None) -> None:
        """Apply raw match rows. Changed records are appended to ``change_log`` with their old and new values."""
        self._catch_up(change_log)
        if self._versions.is_fragmented(self._compact_after):
            self._versions.replace(
                cluster_by_key(current.matches(self._versions.read()), "match_id")
            )
        self._versions.append(
            cluster_by_key(get_newer_match_versions(loads, self._versions), "match_id")
        )
        self._catch_up(change_log)

    def _catch_up(self, change_log: Table | None) -> None:
        """Apply any pending log batch. Only the latest can be pending, because this runs before every write."""
        for batch in self._versions.batches()[-1:]:
            batch_label = f"versions_{batch.number}"
            delta_table = self.records.pieces
            if batch.mode == "append" and not delta_table.has(batch_label):
                deltas = _compute_record_deltas(self._versions.read_batches([batch]))
                if change_log is not None:
                    existing_rows = (
                        read_merge_candidates(delta_table, deltas, "team_id")
                        if self.exists()
                        else deltas.limit(0)
                    )
                    change_log.append_once(
                        _build_change_feed(
                            self.records.combined(existing_rows), deltas
                        ),
                        batch_label,
                    )
                self.records.add(deltas, batch_label)


def _compute_record_deltas(versions: DataFrame) -> DataFrame:
    """Compute each record's delta: the contribution of the new versions minus that of the replaced ones."""
    signed_versions = versions.selectExpr(
        "season_id",
        f"inline(array(struct({MATCH_VERSION_EXPR} AS row, 1 AS sign), struct(_replaced AS row, -1 AS sign)))",
    )
    signed_results = current.unpivot_sides(
        current.results(signed_versions.selectExpr("season_id", "row.*", "sign"))
    )
    deltas = signed_results.groupBy(*RECORD_KEY).agg(
        *current.record_aggregates(weight="sign")
    )
    return deltas.filter(
        " OR ".join(f"{name} <> 0" for name in current.RECORD_MEASURE_EXPRS)
    )


def _build_change_feed(records: DataFrame, deltas: DataFrame) -> DataFrame:
    published_deltas = deltas.selectExpr(
        *RECORD_KEY, *(f"{name} AS more_{name}" for name in _PUBLISHED_COLUMNS)
    )
    old_records = records.selectExpr(
        *RECORD_KEY, *(f"{name} AS old_{name}" for name in _PUBLISHED_COLUMNS)
    )
    joined = null_safe_join(
        published_deltas.filter(
            " OR ".join(f"more_{name} <> 0" for name in _PUBLISHED_COLUMNS)
        ),
        old_records,
        RECORD_KEY,
        "left",
    )
    is_deleted = "old_played + more_played = 0"
    old_and_new_exprs = [
        column
        for name in _PUBLISHED_COLUMNS
        for column in (
            f"old_{name}",
            f"IF({is_deleted}, NULL, coalesce(old_{name}, 0) + more_{name}) AS new_{name}",
        )
    ]
    change_type_expr = f"CASE WHEN old_played IS NULL THEN 'insert' WHEN {is_deleted} THEN 'delete' ELSE 'update' END"
    return joined.selectExpr(
        *RECORD_KEY, f"{change_type_expr} AS change", *old_and_new_exprs
    )
