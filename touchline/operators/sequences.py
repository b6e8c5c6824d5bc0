"""Window operators over each key's ordered rows, with optional chunking to handle skew.

``chunk`` is an expression that is non-decreasing in the sort order; ``apply_per_sequence`` supplies
one for hot keys. Chunks are processed independently, and only their few boundary rows are combined
across the chunks of a key. Without ``chunk``, a single regular window is used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import comma_separated, aliased_columns
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.operators.lineage import materialize_with_metrics

HOT_KEY_ROWS = 20_000

# Chunk boundary rows share one window partition per key; all other rows stay partitioned by chunk.
_BOUNDARY_PARTITION_KEYS = ("_edge", "IF(_edge, NULL, _chunk)")


def _window(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {comma_separated(keys)} ORDER BY {comma_separated(order_by)}"


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows into regular keys and hot keys (over ``hot_rows`` rows), or None if no key is hot."""
    hot_keys_df, metrics = materialize_with_metrics(
        df.groupBy(*keys).count().filter(f"count > {hot_rows}")
    )
    if not metrics["rows"]:
        return df, None
    return null_safe_join(df, hot_keys_df, keys, "anti"), null_safe_join(
        df, hot_keys_df, keys, "semi"
    )


def apply_per_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform_fn: Callable[[DataFrame, str | None], DataFrame],
    hot_rows: int = HOT_KEY_ROWS,
    resolve_ties: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform_fn(df, chunk)`` to each key's sequence, chunking only the hot keys.

    ``order_by`` must be unique within each key after ``resolve_ties`` has been applied.
    """
    regular_df, hot_df = split_hot_keys(df, keys, hot_rows)
    results = [transform_fn(resolve_ties(regular_df.repartition(*keys)), None)]
    if hot_df is not None:
        results.append(
            transform_fn(
                _assign_chunks(resolve_ties(hot_df), [*keys, *order_by]), "_stretch"
            ).drop("_stretch")
        )
    return union_by_name(results)


def _assign_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the chunk id ``_stretch``, splitting n sorted rows into chunks of sqrt(n) regardless of skew.

    This keeps both the chunk size and the total number of boundary rows small. Row positions are
    materialized because Spark resamples the range partition bounds on every evaluation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df, metrics = materialize_with_metrics(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    return indexed_df.selectExpr(
        "* EXCEPT (_place)", f"_place DIV {math.isqrt(metrics['rows']) + 1} AS _stretch"
    )


def with_lag_array(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    depth: int = 1,
    chunk: str | None = None,
) -> DataFrame:
    """Add ``previous``, an array of ``value`` from the preceding ``depth`` rows, oldest first.

    Positions before the start of the sequence are null.
    """

    def lag_array_expr(window: str) -> str:
        return f"array({comma_separated(f'lag({value}, {offset}) OVER ({window})' for offset in range(depth, 0, -1))})"

    if chunk is None:
        return df.selectExpr(
            "*", f"{lag_array_expr(_window(keys, order_by))} AS previous"
        )
    chunk_window = _window([*keys, "_chunk"], order_by)
    chunk_lags_df = df.selectExpr("*", f"{chunk} AS _chunk").selectExpr(
        "*",
        f"{lag_array_expr(chunk_window)} AS _local",
        f"row_number() OVER ({chunk_window}) <= {depth} AS _head",
        f"lead(false, {depth}, true) OVER ({chunk_window}) AS _tail",
    )
    boundary_lags_expr = lag_array_expr(
        _window([*keys, *_BOUNDARY_PARTITION_KEYS], order_by)
    )
    return chunk_lags_df.selectExpr("*", "_head OR _tail AS _edge").selectExpr(
        *df.columns, f"IF(_head, {boundary_lags_expr}, _local) AS previous"
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    chunk: str | None = None,
) -> DataFrame:
    """Fill nulls in ``columns`` with the last preceding non-null value in the sequence, if any."""

    def last_non_null(name: str, window: str, frame_end: str = "CURRENT ROW") -> str:
        return f"last({name}, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    if chunk is None:
        return df.withColumns(
            {
                name: F.expr(last_non_null(name, _window(keys, order_by)))
                for name in columns
            }
        )
    chunked_df = df.selectExpr("*", f"{chunk} AS _chunk")
    chunk_window = _window([*keys, "_chunk"], order_by)
    last_value_exprs = {
        name: f"max_by({name}, struct({comma_separated(order_by)})) FILTER (WHERE {name} IS NOT NULL)"
        for name in columns
    }
    carryover_exprs = (
        f"{last_non_null(name, _window(keys, ['_chunk']), '1 PRECEDING')} AS _before_{name}"
        for name in columns
    )
    carryover_df = (
        chunked_df.groupBy(*keys, "_chunk")
        .agg(*aliased_columns(**last_value_exprs))
        .selectExpr(*keys, "_chunk", *carryover_exprs)
    )
    filled_columns = {
        name: F.expr(f"coalesce({last_non_null(name, chunk_window)}, _before_{name})")
        for name in columns
    }
    return (
        null_safe_join(chunked_df, carryover_df, [*keys, "_chunk"])
        .withColumns(filled_columns)
        .selectExpr(*df.columns)
    )


def collapse_consecutive_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_columns: Sequence[str],
    chunk: str | None = None,
) -> DataFrame:
    """Return one row per run of consecutive rows with equal ``state_columns`` (null-safe).

    Keeps the last row of each run and adds ``run_length`` and ``run_start``, the value of the first
    ``order_by`` column in the run's first row. The ordering must have no ties.
    """
    runs_df = df.selectExpr(
        "*",
        f"{order_by[0]} AS run_start",
        "1L AS run_length",
        f"struct({comma_separated(state_columns)}) AS _state",
    )
    if chunk is None:
        return _merge_adjacent_runs(runs_df, _window(keys, order_by)).drop("_state")
    chunk_window = _window([*keys, "_chunk"], order_by)
    boundary_window = _window([*keys, *_BOUNDARY_PARTITION_KEYS], order_by)
    chunk_runs_df = _merge_adjacent_runs(
        runs_df.selectExpr("*", f"{chunk} AS _chunk"), chunk_window
    ).selectExpr(
        "*",
        f"lag(false, 1, true) OVER ({chunk_window}) OR lead(false, 1, true) OVER ({chunk_window}) AS _edge",
    )
    merged_df = _merge_adjacent_runs(
        chunk_runs_df,
        boundary_window,
        apart=f"lead(_chunk) OVER ({boundary_window}) <=> _chunk",
    )
    return merged_df.drop("_state", "_chunk", "_edge")


def _merge_adjacent_runs(
    runs_df: DataFrame, window: str, apart: str = "false"
) -> DataFrame:
    """Merge each run with the next if their states are equal, unless the ``apart`` condition is true."""
    cumulative_window = f"{window} ROWS UNBOUNDED PRECEDING"
    run_ends_df = runs_df.selectExpr(
        "* EXCEPT (run_start, run_length)",
        f"NOT lead(_state) OVER ({window}) <=> _state OR {apart} AS _ends",
        f"sum(run_length) OVER ({cumulative_window}) AS _total",
        f"first(run_start) OVER ({cumulative_window}) AS _first_start",
        f"lead(run_start) OVER ({window}) AS _next_start",
    ).filter("_ends")
    return run_ends_df.selectExpr(
        "* EXCEPT (_ends, _total, _first_start, _next_start)",
        f"coalesce(lag(_next_start) OVER ({window}), _first_start) AS run_start",
        f"_total - lag(_total, 1, 0) OVER ({window}) AS run_length",
    )


def with_periods(
    df: DataFrame, keys: Sequence[str], start_column: str, chunk: str | None = None
) -> DataFrame:
    """Add ``period``, the 1-based row number per key by ``start_column``, and ``period_end``, the next row's start."""
    if chunk is None:
        window = _window(keys, [start_column])
        return df.selectExpr(
            "*",
            f"bigint(row_number() OVER ({window})) AS period",
            f"lead({start_column}) OVER ({window}) AS period_end",
        )
    chunked_df = df.selectExpr("*", f"{chunk} AS _chunk")
    chunk_window = _window([*keys, "_chunk"], [start_column])
    cross_chunk_window = _window(keys, ["_chunk"])
    chunk_stats_df = chunked_df.groupBy(*keys, "_chunk").agg(
        *aliased_columns(_size="count(*)", _start=f"min({start_column})")
    )
    chunk_offsets_df = chunk_stats_df.selectExpr(
        *keys,
        "_chunk",
        f"sum(_size) OVER ({cross_chunk_window}) - _size AS _earlier",
        f"lead(_start) OVER ({cross_chunk_window}) AS _later",
    )
    return null_safe_join(chunked_df, chunk_offsets_df, [*keys, "_chunk"]).selectExpr(
        *df.columns,
        f"_earlier + row_number() OVER ({chunk_window}) AS period",
        f"coalesce(lead({start_column}) OVER ({chunk_window}), _later) AS period_end",
    )
