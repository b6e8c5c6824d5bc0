"""Select the latest version of each key in an append-only history, as DataFrames or as SQL for views.

Null keys form one group. A null version counts as the latest, as in a PostgreSQL descending sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import comma_separated
from touchline.schemas import PARTITION_COLUMN


def precedence_columns(
    columns: Iterable[str], keys: Sequence[str], version: str = "loaded_at"
) -> list[str]:
    """Return the deduplication sort columns: the version, then the other non-key columns as tie-breakers, in order."""
    return [
        version,
        *(name for name in columns if name != version and name not in keys),
    ]


def latest_row(
    rows: DataFrame,
    keys: Sequence[str],
    version: str = "loaded_at",
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate to the latest row per key, breaking ties by the other columns in descending order, nulls last.

    Spark also applies the top-1 limit before the shuffle, so a hot key shuffles one row per input task. It cannot
    prune tie-breaker columns, so pass the output columns as ``wanted``: tie-breakers after the last one are not read.
    """
    order_cols = precedence_columns(rows.columns, keys, version)
    wanted = rows.columns if wanted is None else wanted
    while len(order_cols) > 1 and order_cols[-1] not in wanted:
        order_cols.pop()
    order_by = comma_separated(
        [
            f"{version} DESC NULLS FIRST",
            *(f"{name} DESC NULLS LAST" for name in order_cols[1:]),
        ]
    )
    ranked_df = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {comma_separated(keys)} ORDER BY {order_by}) AS _position",
    )
    return ranked_df.filter("_position = 1").selectExpr(*wanted)


def latest_row_sql(
    source: str, columns: Sequence[str], keys: Sequence[str], version: str = "loaded_at"
) -> str:
    """Return the SQL equivalent of ``latest_row`` for a named relation.

    The columns read from a view are not known in advance. Using an aggregate lets Spark prune the whole
    tie-breaker for queries that need only the keys and the version, such as counts and key checks.
    """
    latest_row_expr = f"max(struct({version} IS NULL, {comma_separated(precedence_columns(columns, keys, version))}))"
    latest_query = f"SELECT {comma_separated(keys)}, {_latest_version_expr(version)}, {latest_row_expr} AS _row FROM {source} GROUP BY {comma_separated(keys)}"
    return f"SELECT {comma_separated(name if name in (*keys, version) else f'_row.{name}' for name in columns)} FROM ({latest_query})"


def latest_snapshot(
    rows: DataFrame, keys: Sequence[str], version: str = "loaded_at"
) -> DataFrame:
    """Return all rows of each key's latest version, including duplicates.

    A rank window would sort a whole snapshot in one task. Instead, the latest versions come from an aggregate over
    just the keys and version, and joining on the version spreads a frequently reloaded key across partitions.
    """
    latest_versions_df = (
        rows.groupBy(*keys).agg(F.expr(_latest_version_expr(version))).alias("newest")
    )
    return rows.alias("history").join(
        latest_versions_df, F.expr(_latest_version_condition(keys, version)), "semi"
    )


def latest_snapshot_sql(
    source: str, columns: Sequence[str], keys: Sequence[str], version: str = "loaded_at"
) -> str:
    """Return the SQL equivalent of ``latest_snapshot`` for a named relation."""
    latest_query = f"SELECT {comma_separated(keys)}, {_latest_version_expr(version)} FROM {source} GROUP BY {comma_separated(keys)}"
    return f"""SELECT {comma_separated(columns)} FROM {source} AS history
        LEFT SEMI JOIN ({latest_query}) AS newest ON {_latest_version_condition(keys, version)}"""


def _latest_version_expr(version: str) -> str:
    return f"IF(any({version} IS NULL), NULL, max({version})) AS {version}"


def _latest_version_condition(keys: Sequence[str], version: str) -> str:
    """Build a null-safe join condition. The partition column uses ``=`` so partition pruning applies to both sides."""
    return " AND ".join(
        f"history.{name} {'=' if name == PARTITION_COLUMN else '<=>'} newest.{name}"
        for name in [*keys, version]
    )
