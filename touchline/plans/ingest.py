"""Ingest stored responses into the raw tables exactly once.

Every appended row records its source request, and appends are atomic. The tables therefore track
their own load state, which makes ingestion idempotent: a restart, a rerun, or a run with additional
responses appends only the missing rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from touchline.feed.extract import EXTRACTORS
from touchline.feed.responses import (
    discarded_runs,
    get_failed_responses,
    filter_since_earliest_load,
)
from touchline.functions.columns import aliased_columns
from touchline.operators.concurrency import run_concurrently
from touchline.operators.joins import union_by_name
from touchline.operators.lineage import materialize
from touchline.schemas import RAW_TABLES
from touchline.sources.tables import Batch, Table, WriteResult
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Label prefixes for batches appended from responses. Only these batches have a ``_request`` column.
ORIGIN_FEED = "feed"
ORIGIN_STREAM = "stream"

_FILE_VERSION = """concat_ws(' ', _metadata.file_path, _metadata.file_size,
    unix_millis(_metadata.file_modification_time))"""


def import_raw(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], label: str = "history"
) -> None:
    """Copy existing raw rows into the raw layer, skipping those already imported under this ``label``."""
    tasks = [
        partial(import_rows, warehouse.raw(name), df, label)
        for name, df in tables.items()
    ]
    run_concurrently(warehouse.spark, *tasks)


def get_response_batches(
    table: Table, origins: tuple[str, ...] = (ORIGIN_FEED, ORIGIN_STREAM)
) -> list[Batch]:
    """Return the live batches from ``origins``, whose rows have a ``_request`` column."""
    return [batch for batch in table.live_batches() if batch.label.startswith(origins)]


def get_loaded_requests(
    table: Table,
    responses: DataFrame,
    origins: tuple[str, ...] = (ORIGIN_FEED, ORIGIN_STREAM),
) -> DataFrame | None:
    """Return the ``_request`` values loaded from ``origins`` that may overlap ``responses``, or None if no batch exists."""
    batches = get_response_batches(table, origins)
    return (
        filter_since_earliest_load(table.read_batches(batches), responses)
        .select("_request")
        .distinct()
        if batches
        else None
    )


def quarantine_failures(warehouse: Warehouse, responses: DataFrame) -> Table:
    """Append each failed response, with its body and failure reason, to ``quarantine.failed_responses``."""
    table = warehouse.table("failed_responses", "quarantine")
    if added_count := table.append(
        get_failed_responses(responses, get_loaded_requests(table, responses)),
        ORIGIN_FEED,
    ).rows:
        log.warning("%d failed responses were skipped; see %s", added_count, table.name)
    return table


def report_discarded_runs(warehouse: Warehouse, responses: DataFrame) -> Table:
    """Record runs with a failed team page, and the seasons that failed, in ``quarantine.discarded_runs``."""
    table = warehouse.table("discarded_runs", "quarantine")
    discarded_df = discarded_runs(responses)
    if added_count := table.append(
        discarded_df.subtract(table.read()) if table.exists() else discarded_df
    ).rows:
        log.warning(
            "%d runs had a failed team page and yield no teams or squads; see %s",
            added_count,
            table.name,
        )
    return table


def ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    tables: Iterable[str] = tuple(RAW_TABLES),
    label: str = ORIGIN_FEED,
) -> dict[str, WriteResult]:
    """Flatten the responses, append them to the given raw tables and quarantine the failures.

    Missing tables are created. If a write fails, its error is raised after the other writes finish.
    ``label`` must start with ``ORIGIN_FEED``.
    """
    tables = list(tables)
    tasks = [
        partial(_append_extract, warehouse, name, responses, label) for name in tables
    ]
    tasks.append(partial(quarantine_failures, warehouse, responses))
    if "raw_teams" in tables:
        tasks.append(partial(report_discarded_runs, warehouse, responses))
    return dict(zip(tables, run_concurrently(warehouse.spark, *tasks)))


def summarize_table_growth(
    warehouse: Warehouse, label: str, tables: Iterable[str] = tuple(RAW_TABLES)
) -> DataFrame:
    """Count loads, and rows excluding and including the ``label`` writes, per raw table, competition and season."""

    def read_load_metadata(name: str) -> DataFrame:
        table = warehouse.raw(name)
        return table.read_batches(table.live_batches()).selectExpr(
            f"'{name}' AS table_name",
            "competition_id",
            "season_id",
            "loaded_at",
            f"endswith(batch, '-{label}') AS added",
        )

    return (
        union_by_name(map(read_load_metadata, tables))
        .groupBy("table_name", "competition_id", "season_id")
        .agg(
            *aliased_columns(
                rows_before="count_if(NOT added)",
                rows_added="count_if(added)",
                rows_after="count(*)",
                loads="count(DISTINCT loaded_at)",
                last_loaded_at="max(loaded_at)",
            )
        )
    )


def _append_extract(
    warehouse: Warehouse, name: str, responses: DataFrame, label: str
) -> WriteResult:
    table = warehouse.raw(name)
    return table.append(
        EXTRACTORS[name](responses, get_loaded_requests(table, responses)), label
    )


def import_rows(table: Table, rows: DataFrame, label: str = "history") -> None:
    """Incrementally import rows into one table, tracking each row's source file in ``_file``.

    As long as files are only added, only the new files are copied. If a file has been rewritten or moved,
    or the input is not file-based, the rows are diffed against those already imported instead. Raw history
    is append-only, so rows removed from the input are retained.
    """
    new_df = rows.selectExpr(
        "*", f"{_FILE_VERSION if rows.inputFiles() else 'string(NULL)'} AS _file"
    )
    if previous_batches := table.labelled(label):
        imported_df = table.read_batches(previous_batches)
        imported_files_df, input_files_df = (
            df.select("_file").distinct() for df in (imported_df, new_df)
        )
        if imported_files_df.join(input_files_df, "_file", "anti").isEmpty():
            new_df = new_df.join(materialize(imported_files_df), "_file", "anti")
        else:
            new_df = rows.exceptAll(imported_df.select(*rows.columns)).selectExpr(
                "*", "string(NULL) AS _file"
            )
    table.append(new_df, label)
