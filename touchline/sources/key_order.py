"""Key-sorted storage, so that the cost of looking up a batch of keys is proportional to the batch size.

Parquet stores min/max statistics for every row group and page. When those ranges do not overlap, a pushed-down
range filter on the key lets the reader skip all but the few matching pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import comma_separated, sql_string_literal
from touchline.operators.joins import null_safe_join
from touchline.operators.key_ranges import covering_ranges
from touchline.schemas import PARTITION_COLUMN
from touchline.sources.tables import Table

# A lookup reads whole pages and their row groups' dictionaries, so keep these small.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": str(64 << 10),
    "parquet.block.size": str(4 << 20),
}
# Up to this table size, a full scan is faster than computing a batch's key ranges.
READ_WHOLE_BYTES = 8 << 20
_MAX_KEY_RANGES = 512


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort rows for a season-partitioned write, so that each file holds one key range.

    A hot key is split across multiple files.
    """
    partitioned_df = rows.repartitionByRange(
        PARTITION_COLUMN, key, F.xxhash64(*rows.columns)
    )
    return partitioned_df.sortWithinPartitions(PARTITION_COLUMN, key)


def read_merge_candidates(table: Table, incoming_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the stored rows that match ``incoming_df`` on season and key, using null-safe equality.

    The caller evaluates ``incoming_df`` again, so it must be deterministic.
    """
    if table.size() <= READ_WHOLE_BYTES:
        return table.read()
    keys_df = incoming_df.select(PARTITION_COLUMN, key)
    seasons, has_null = keys_df.selectExpr(
        f"collect_set({PARTITION_COLUMN})", f"any({key} IS NULL)"
    ).first()
    ranges = sorted(
        {
            (lower[1], upper[1])
            for lower, upper, _ in covering_ranges(
                keys_df, *keys_df.columns, _MAX_KEY_RANGES
            )
        }
    )
    key_predicate = f"{_build_range_predicate(key, ranges) if ranges else 'false'} OR {bool(has_null)} AND {key} IS NULL"
    stored_df = table.read().filter(
        f"{PARTITION_COLUMN} IN ({comma_separated(map(str, seasons)) or 'NULL'}) AND ({key_predicate})"
    )
    return null_safe_join(stored_df, keys_df.distinct(), keys_df.columns, "semi")


def _build_range_predicate(key: str, ranges: Sequence[tuple[str, str]]) -> str:
    """Build a SQL predicate for sorted key ranges, nested like a binary search to limit comparisons per row."""
    bounds = f"{key} >= {sql_string_literal(ranges[0][0])} AND {key} <= {sql_string_literal(max(upper for _, upper in ranges))}"
    mid = len(ranges) // 2
    return (
        f"{bounds} AND ({_build_range_predicate(key, ranges[:mid])} OR {_build_range_predicate(key, ranges[mid:])})"
        if mid
        else bounds
    )
