"""Ranking with ties (1, 2, 2, 4), including for groups or tables too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import comma_separated, aliased_columns
from touchline.operators.joins import null_safe_join
from touchline.operators.lineage import materialize

# Null sorts as the greatest value in both directions.
ASC = "ASC NULLS LAST"
DESC = "DESC NULLS FIRST"

SortOrder = Mapping[str, str]


def sort_columns(order: SortOrder) -> list:
    """Convert a mapping of column name to ``ASC`` or ``DESC`` into ``orderBy`` arguments."""
    sort_functions = {ASC: F.asc_nulls_last, DESC: F.desc_nulls_first}
    return [sort_functions[direction](name) for name, direction in order.items()]


def _order_by_clause(order: SortOrder) -> str:
    return "ORDER BY " + comma_separated(
        f"{name} {direction}" for name, direction in order.items()
    )


def _count_preceding_rows(
    rows: DataFrame, within: Sequence[str], order: SortOrder
) -> DataFrame:
    """Count the rows that sort before each distinct sort key within its group."""
    tie_counts_df = rows.groupBy(*within, *order).agg(
        *aliased_columns(_tied="count(*)")
    )
    window_spec = f"PARTITION BY {comma_separated(within)} {_order_by_clause(order)} ROWS UNBOUNDED PRECEDING"
    return tie_counts_df.selectExpr(
        *within, *order, f"sum(_tied) OVER ({window_spec}) - _tied AS _ahead"
    )


def with_rank(rows: DataFrame, within: Sequence[str], order: SortOrder) -> DataFrame:
    """Add each row's ``rank()`` within its group as ``place``. Each group must fit in one task."""
    return rows.selectExpr(
        "*",
        f"bigint(rank() OVER (PARTITION BY {comma_separated(within)} {_order_by_clause(order)})) AS place",
    )


def with_place_in_large_groups(
    rows: DataFrame, within: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add ``place`` as ``with_rank`` does, for groups of any size.

    Intended for low-cardinality sort keys, such as points and goals. The window processes one row per
    distinct sort key, regardless of group size.
    """
    ranks_df = _count_preceding_rows(rows, within, order).selectExpr(
        *within, *order, "_ahead + 1 AS place"
    )
    return null_safe_join(rows, ranks_df, [*within, *order])


def with_global_rank(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort the whole table and add each row's global rank as the first column, ``place``.

    Rows are range partitioned, ranked within each partition, and offset by the sizes of the preceding
    partitions. The partitions are materialized because Spark resamples the range bounds on every evaluation.
    """
    repartitioned_df = rows.repartitionByRange(
        *sort_columns(order), F.expr(f"xxhash64({comma_separated(rows.columns)})")
    )
    ranges_df = materialize(
        repartitioned_df.selectExpr("*", "spark_partition_id() AS _range")
    )
    # Safe to collect: there is at most one row per shuffle partition.
    partition_sizes = dict(ranges_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    rank_expr = f"min(_ahead + array({comma_separated(f'{offset}L' for offset in offsets)})[_range])"
    ranks_df = (
        _count_preceding_rows(ranges_df, ["_range"], order)
        .groupBy(*order)
        .agg(*aliased_columns(place=rank_expr))
    )
    ranked_df = null_safe_join(ranges_df, ranks_df, list(order)).selectExpr(
        "place", *rows.columns
    )
    return ranked_df.orderBy(*ranked_df.columns)


def top_n_rows(rows: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``place``. Each task emits only its local top ``n``."""
    top_df = rows.orderBy(*sort_columns(order)).limit(n)
    return top_df.selectExpr(
        f"row_number() OVER ({_order_by_clause(order)}) AS place", "*"
    )
