"""Merge-on-read tables for frequent small updates, whose cost scales with update size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.operators.latest import latest_row_sql
from touchline.schemas import PARTITION_COLUMN
from touchline.sources.key_order import SMALL_PAGE_OPTIONS, cluster_by_key
from touchline.sources.tables import WriteResult
from touchline.sources.warehouse import Warehouse

COMPACTION_THRESHOLD = 16

_DEFAULT_VIEW_SQL = "SELECT * FROM combined"


class MergeOnReadTable:
    """A table that appends updates as deltas to ``<name>_pieces`` and merges them in the view ``<name>``.

    ``merge_sql`` is a query over ``pieces`` that preserves their schema, so compaction can replace the
    deltas with its result. Compaction runs after at least ``compact_after`` updates, once they are large
    enough. ``present`` is a query over ``combined`` that defines the view's output. If ``ordered_by`` is
    set, rows are partitioned by season and sorted by that key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        layer: str,
        merge_sql: str,
        present: str = _DEFAULT_VIEW_SQL,
        compact_after: int = COMPACTION_THRESHOLD,
        ordered_by: str | None = None,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.name = name
        self.layer = layer
        self.pieces = warehouse.table(
            f"{name}_pieces",
            layer,
            *((PARTITION_COLUMN, SMALL_PAGE_OPTIONS) if ordered_by else ()),
        )
        self._arrange = lambda rows: (
            cluster_by_key(rows, ordered_by) if ordered_by else rows
        )
        self._combine = merge_sql
        self._present = present
        self._compact_after = compact_after

    @classmethod
    def keyed(
        cls,
        warehouse: Warehouse,
        name: str,
        layer: str,
        columns: Sequence[str],
        keys: Sequence[str],
    ) -> MergeOnReadTable:
        """Create a table with upsert semantics, keeping the row with the highest ``step`` for each key."""
        merge_sql = latest_row_sql("pieces", [*columns, "step"], keys, "step")
        return cls(
            warehouse, name, layer, merge_sql, "SELECT * EXCEPT (step) FROM combined"
        )

    def add(
        self, rows: DataFrame, label: str | None = None, **metrics: str
    ) -> WriteResult | None:
        """Append an update. ``label`` is an optional idempotency key: if already applied, the write is skipped."""
        if label and self.pieces.has(label):
            self.publish()
            return None
        if self.pieces.is_fragmented(self._compact_after):
            self.pieces.replace(self._arrange(self.combined()))
        result = self.pieces.append(self._arrange(rows), label or "update", **metrics)
        if not self.spark.catalog.tableExists(
            self.warehouse.qualified(self.name, self.layer)
        ):
            self._publish_view()
        return result

    def publish(self) -> None:
        """Register the underlying table and the view in the catalog, if any deltas have been written."""
        if self.pieces.exists():
            self.pieces.publish()
            self._publish_view()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later updates do not affect the returned DataFrame."""
        return self.spark.sql(
            self._query("{stored}", self._present), stored=self.pieces.read()
        )

    def combined(self, deltas_df: DataFrame | None = None) -> DataFrame:
        """Merge all stored deltas, or only the rows in ``deltas_df``, without applying the ``present`` query."""
        stored_df = self.pieces.read() if deltas_df is None else deltas_df
        return self.spark.sql(
            self._query("{stored}", _DEFAULT_VIEW_SQL), stored=stored_df
        )

    def _publish_view(self) -> None:
        # During compaction, the catalog briefly lists both the old deltas and the compacted batch.
        last_compaction_sql = f"SELECT coalesce(max(batch), '') FROM {self.pieces.name} WHERE batch LIKE '%-replace-all'"
        active_deltas_sql = f"(SELECT * EXCEPT (batch) FROM {self.pieces.name} WHERE batch >= ({last_compaction_sql}))"
        self.warehouse.publish_view(
            self._query(active_deltas_sql, self._present), self.name, self.layer
        )

    def _query(self, source_sql: str, select_sql: str) -> str:
        return f"WITH pieces AS (SELECT * FROM {source_sql}), combined AS ({self._combine}) {select_sql}"
