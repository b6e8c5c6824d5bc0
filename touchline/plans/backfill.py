"""Incrementally backfill the raw tables for a range of seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.feed.responses import filter_by_endpoint, deduplicate_responses
from touchline.functions.columns import comma_separated, aliased_columns
from touchline.operators.joins import union_by_name
from touchline.plans.ingest import ingest
from touchline.schemas import RAW_IDS
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse


def get_completed_seasons(warehouse: Warehouse) -> set[int]:
    """Return the seasons that previous backfills completed in all three raw tables."""
    progress_table = _get_progress_table(warehouse)
    return (
        {row.season_id for row in progress_table.read().collect()}
        if progress_table.exists()
        else set()
    )


def backfill(
    warehouse: Warehouse,
    responses: DataFrame,
    first_season: int,
    last_season: int,
    seasons_per_step: int = 5,
) -> list[int]:
    """Load and return the pending seasons from ``first_season`` to ``last_season``, inclusive.

    Each step scans the responses once, then records its seasons as completed. An interrupted step is
    rerun and appends only the rows it had not yet written.
    """
    completed_seasons = get_completed_seasons(warehouse)
    pending_seasons = [
        season
        for season in range(first_season, last_season + 1)
        if season not in completed_seasons
    ]
    in_range_df = responses.filter(
        f"season_id BETWEEN {first_season} AND {last_season}"
    )
    # A failed team page invalidates its run across the whole range, so every step must include it.
    failed_team_pages_df = (
        deduplicate_responses(filter_by_endpoint(in_range_df, "teams"))
        .filter("reason IS NOT NULL")
        .select(*in_range_df.columns)
    )
    for start in range(0, len(pending_seasons), seasons_per_step):
        season_ids_sql = comma_separated(
            f"{season}L" for season in pending_seasons[start : start + seasons_per_step]
        )
        ingest(
            warehouse,
            union_by_name(
                [
                    in_range_df.filter(f"season_id IN ({season_ids_sql})"),
                    failed_team_pages_df,
                ]
            ),
        )
        progress_query = f"SELECT explode(array({season_ids_sql})) AS season_id, current_timestamp() AS finished_at"
        _get_progress_table(warehouse).append(warehouse.spark.sql(progress_query))
    return pending_seasons


def summarize_seasons(
    warehouse: Warehouse, first_season: int, last_season: int
) -> DataFrame:
    """Count rows, distinct ids and loads per raw table and season in the range, including zero counts."""
    tables = {name: warehouse.raw(name) for name in RAW_IDS}
    raw_dfs = [
        table.read()
        .filter(f"season_id BETWEEN {first_season} AND {last_season}")
        .selectExpr(
            f"'{name}' AS table_name",
            "season_id",
            f"{RAW_IDS[name]} AS entity",
            "loaded_at",
        )
        for name, table in tables.items()
        if table.exists()
    ]
    return (
        union_by_name(
            [
                _season_placeholder_rows(warehouse.spark, first_season, last_season),
                *raw_dfs,
            ]
        )
        .groupBy("table_name", "season_id")
        .agg(
            *aliased_columns(
                row_count="count(loaded_at)",
                entities="count(DISTINCT entity)",
                loads="count(DISTINCT loaded_at)",
            )
        )
    )


def _season_placeholder_rows(
    spark: SparkSession, first_season: int, last_season: int
) -> DataFrame:
    table_names_sql = comma_separated(f"'{name}'" for name in RAW_IDS)
    seasons_df = spark.range(first_season, last_season + 1, numPartitions=1)
    return seasons_df.selectExpr(
        f"explode(array({table_names_sql})) AS table_name",
        "id AS season_id",
        "NULL AS entity",
        "NULL AS loaded_at",
    )


def _get_progress_table(warehouse: Warehouse) -> Table:
    return warehouse.table("backfilled_seasons", "audit")
