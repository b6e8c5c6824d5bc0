"""Column-level and season-level data profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.columns import (
    identifier,
    comma_separated,
    aliased_columns,
    sql_string_literal,
)


def build_column_profile(df: DataFrame) -> DataFrame:
    """Compute the ordinal position, data type and non-null count of every column in a single pass."""
    column_structs = comma_separated(
        f"""named_struct('column_name', {sql_string_literal(name)}, 'ordinal', {ordinal}, 'data_type', {sql_string_literal(data_type)},
            'row_count', count(*), 'non_null', count({identifier(name)}))"""
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({column_structs}) AS entries").selectExpr(
        "inline(entries)"
    )


def build_season_profile(raw_df: DataFrame) -> DataFrame:
    """Return a raw table's row, competition and load counts per season, with the first and last load times."""
    rows_per_load = raw_df.groupBy("season_id", "competition_id", "loaded_at").count()
    return rows_per_load.groupBy("season_id").agg(
        *aliased_columns(
            row_count="sum(count)",
            competitions="count(DISTINCT competition_id)",
            loads="count(DISTINCT loaded_at)",
            first_loaded_at="min(loaded_at)",
            last_loaded_at="max(loaded_at)",
        )
    )
