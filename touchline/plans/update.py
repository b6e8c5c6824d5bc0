"""End-to-end warehouse updates from the feed: run new loads and resume incomplete ones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from touchline.feed import fetch, requests
from touchline.feed.fetch import Feed
from touchline.feed.pages import PAGE_SPECS, PageSpec
from touchline.feed.responses import (
    FAILURE_REASON_EXPR,
    RUN_ID_FROM_REQUEST_EXPR,
    filter_since_earliest_load,
)
from touchline.functions.columns import comma_separated, aliased_columns
from touchline.operators.joins import union_by_name
from touchline.plans.ingest import ORIGIN_FEED, get_response_batches, ingest
from touchline.plans.transform import transform_and_check
from touchline.quality.keys import CheckResults
from touchline.schemas import RAW_IDS
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RUN_ENDPOINT = ["run_id", "endpoint"]


def get_planned_runs_table(warehouse: Warehouse) -> Table:
    """Return the table that records the runs planned by ``ingest_seasons``."""
    return warehouse.table("fetch_runs", "landing")


def update_from_feed(
    warehouse: Warehouse, runs: DataFrame, feed: Feed
) -> tuple[DataFrame, CheckResults]:
    """Fetch the runs, append them to the raw tables and rebuild. Returns the mart and the key check results.

    A rerun with the same runs fetches and appends only what is still missing after an interruption.
    """
    ingest(warehouse, fetch.fetch_runs(runs, feed, fetch.get_landing_table(warehouse)))
    return transform_and_check(warehouse)


def ingest_seasons(
    warehouse: Warehouse,
    competitions: DataFrame,
    first_season: int,
    last_season: int,
    matchweeks: int,
    feed: Feed,
) -> DataFrame:
    """Plan one timestamped run per ``competition_id``, fetch the runs and append them to the raw tables.

    Every completed call creates a full new load. An interrupted call reuses its runs and load timestamp
    when retried with the same arguments. Returns request and row counts per competition and table.
    """
    competition_ids_df = competitions.selectExpr(
        "bigint(competition_id) AS competition_id"
    ).distinct()
    fingerprint = competition_ids_df.selectExpr(
        f"hex(bit_xor(xxhash64(competition_id, {first_season}, {last_season}, {matchweeks})))"
    ).first()[0]
    with warehouse.attempt(f"seasons_{fingerprint}") as attempt:
        runs_table = get_planned_runs_table(warehouse)
        label = f"{ORIGIN_FEED}_{attempt}"
        runs_table.append_once(
            requests.plan_runs(
                competition_ids_df, first_season, last_season, matchweeks
            ),
            attempt,
        )
        runs = runs_table.read_batches(runs_table.labelled(attempt))
        responses = fetch.fetch_runs(runs, feed, fetch.get_landing_table(warehouse))
        ingest(warehouse, responses, label=label)

    request_counts_df = responses.groupBy(*_RUN_ENDPOINT).agg(
        *aliased_columns(requests="count(*)", failed=f"count({FAILURE_REASON_EXPR})")
    )
    grouped_rows = _read_feed_rows_since(warehouse, runs).groupBy(*_RUN_ENDPOINT)
    counts_df = _fill_endpoint_counts(
        runs,
        request_counts_df,
        grouped_rows.agg(
            *aliased_columns(row_count="count(*)", entities="count(DISTINCT entity)")
        ),
    )
    return counts_df.select(
        "competition_id",
        "table_name",
        "requests",
        "failed",
        "row_count",
        "entities",
        "loaded_at",
    )


def resume_runs(
    warehouse: Warehouse, runs: DataFrame, responses: DataFrame, feed: Feed
) -> DataFrame:
    """Ingest the responses, retry their runs' pending requests, and append the recovered rows.

    Requests that remain pending are written to ``audit.owed_requests``. Returns, per run and endpoint, the
    number of requests retried (``asked``) and ``recovered``, and the row counts before and after. Counts
    after a restart include the work of the interrupted call.
    """
    retry_table = fetch.get_retry_table(warehouse)
    with warehouse.attempt("resume") as attempt:
        label = f"{ORIGIN_FEED}_{attempt}"
        ingest(warehouse, responses)
        updated_responses = fetch.resume(runs, responses, feed, retry_table, attempt)
        ingest(warehouse, updated_responses, label=label)
        pending_table = warehouse.table("owed_requests", "audit")
        if pending_count := pending_table.replace(
            requests.get_pending_requests(runs, updated_responses)
        ).rows:
            log.warning(
                "%d requests are still owed; see %s", pending_count, pending_table.name
            )

    grouped_retries = retry_table.read_batches(retry_table.labelled(attempt)).groupBy(
        *_RUN_ENDPOINT
    )
    grouped_rows = _read_feed_rows_since(warehouse, updated_responses).groupBy(
        *_RUN_ENDPOINT
    )
    counts_df = _fill_endpoint_counts(
        runs,
        grouped_retries.agg(
            *aliased_columns(
                asked="count(*)", recovered=f"count_if({FAILURE_REASON_EXPR} IS NULL)"
            )
        ),
        grouped_rows.agg(
            *aliased_columns(
                rows_before=f"count_if(NOT endswith(batch, '-{label}'))",
                rows_after="count(*)",
            )
        ),
    )
    return counts_df.select(
        *_RUN_ENDPOINT, "asked", "recovered", "rows_before", "rows_after"
    )


def _read_feed_rows_since(warehouse: Warehouse, loads_df: DataFrame) -> DataFrame:
    """Return the run, endpoint, entity id and batch of raw feed rows since the earliest load in ``loads_df``."""

    def read_endpoint_rows(page_spec: PageSpec) -> DataFrame:
        table = warehouse.raw(page_spec.raw_table)
        recent_df = filter_since_earliest_load(
            table.read_batches(get_response_batches(table)), loads_df
        )
        columns = aliased_columns(
            run_id=RUN_ID_FROM_REQUEST_EXPR,
            endpoint=f"'{page_spec.endpoint}'",
            entity=RAW_IDS[page_spec.raw_table],
        )
        return recent_df.select(*columns, "batch")

    return union_by_name(map(read_endpoint_rows, PAGE_SPECS))


def _fill_endpoint_counts(runs: DataFrame, *count_dfs: DataFrame) -> DataFrame:
    """Left-join the counts onto one row per run and endpoint, filling missing counts with zero."""
    endpoints_sql = comma_separated(
        f"'{page_spec.endpoint}', '{page_spec.raw_table}'" for page_spec in PAGE_SPECS
    )
    result_df = runs.selectExpr(
        "*", f"stack({len(PAGE_SPECS)}, {endpoints_sql}) AS (endpoint, table_name)"
    )
    for count_df in count_dfs:
        result_df = result_df.join(count_df, _RUN_ENDPOINT, "left")
    return result_df.fillna(0)
