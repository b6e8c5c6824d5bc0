"""As-of joins: match each event to the latest version of its key at the event time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from touchline.functions.columns import comma_separated
from touchline.operators import sequences
from touchline.operators.joins import union_by_name
from touchline.operators.lineage import materialize

_ORDER_COLUMNS = ("_time", "_is_event", "_spread")


def as_of_join(
    events_df: DataFrame,
    histories: Mapping[str, DataFrame],
    keys: Sequence[str],
    event_time_col: str,
    version_time_col: str = "loaded_at",
    hot_rows: int = sequences.HOT_KEY_ROWS,
) -> DataFrame:
    """Add a struct column per history with its latest matching row at or before the event time, or null.

    Each history must have one row per key and timestamp. Null keys and timestamps never match, and all events are
    kept. Events and versions are unioned, sorted per key and forward-filled, which avoids join fan-out and lets all
    histories share one shuffle. Hot keys are processed in chunks.
    """
    version_dfs = [
        history_df.dropna(subset=[*keys, version_time_col]).selectExpr(
            *keys,
            f"{version_time_col} AS _time",
            "false AS _is_event",
            f"struct({comma_separated(history_df.drop(*keys).columns)}) AS {name}",
        )
        for name, history_df in histories.items()
    ]
    tagged_events_df = events_df.selectExpr(
        "*", f"{event_time_col} AS _time", "true AS _is_event", "xxhash64(*) AS _spread"
    )

    def fill_versions(df: DataFrame, chunk: str | None) -> DataFrame:
        return sequences.forward_fill(df, keys, _ORDER_COLUMNS, list(histories), chunk)

    filled_df = sequences.apply_per_sequence(
        materialize(union_by_name([tagged_events_df, *version_dfs])),
        keys,
        _ORDER_COLUMNS,
        fill_versions,
        hot_rows,
    )
    return filled_df.filter("_is_event").selectExpr(*events_df.columns, *histories)
