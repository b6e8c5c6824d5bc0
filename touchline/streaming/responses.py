"""Streaming ingestion and monitoring of feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.feed import pages
from touchline.feed.responses import (
    FAILURE_REASON_EXPR,
    deduplicate_response_stream,
    filter_by_endpoint,
)
from touchline.functions.columns import aliased_columns
from touchline.functions.times import hour_start
from touchline.operators.joins import union_by_name
from touchline.operators.lineage import cached
from touchline.plans.ingest import ORIGIN_FEED, get_loaded_requests
from touchline.schemas import REQUEST_KEY
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse
from touchline.streaming import sinks

_SQUAD_KEY = ("run_id", "season_id", "team_id")


def ingest_matches(responses: DataFrame, warehouse: Warehouse) -> sinks.Flow:
    """Append each match page to ``raw.raw_matches`` exactly once, and quarantine failed responses.

    The state store holds one request key per response, never the body. Pages loaded by a batch ingest are skipped.
    """
    raw_table = warehouse.raw("raw_matches")
    quarantine_table = warehouse.table("failed_responses", "quarantine")

    def exclude_loaded(table: Table, batch_df: DataFrame) -> DataFrame:
        loaded_df = get_loaded_requests(table, batch_df, (ORIGIN_FEED,))
        return (
            batch_df
            if loaded_df is None
            else batch_df.join(loaded_df, "_request", "anti")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if raw_table.has(sinks.label(batch_id)):
                sinks.drain(batch_df)
            quarantine_table.append_once(
                exclude_loaded(quarantine_table, batch_df).filter("reason IS NOT NULL"),
                sinks.label(batch_id),
            )
            raw_table.append_once(
                pages.MATCHES_PAGE.flatten(
                    exclude_loaded(raw_table, batch_df), "_request"
                ),
                sinks.label(batch_id),
            )

    deduplicated_df = deduplicate_response_stream(
        filter_by_endpoint(responses, "matches")
    )
    return sinks.Flow(
        sinks.create_batch_writer(
            deduplicated_df, warehouse, "match_pages", write_batch
        ),
        raw_table,
    )


def fetch_health(responses: DataFrame, warehouse: Warehouse) -> sinks.Flow:
    """Maintain ``audit.fetch_health``: request, failure and byte counts per endpoint and clock hour."""
    request_metrics_df = responses.selectExpr(
        *REQUEST_KEY,
        f"{hour_start('fetched_at')} AS hour_start",
        f"{FAILURE_REASON_EXPR} AS reason",
        "coalesce(octet_length(body), 0) AS size",
    )
    hourly_groups = deduplicate_response_stream(request_metrics_df).groupBy(
        "endpoint", "hour_start"
    )
    counts_df = hourly_groups.agg(
        *aliased_columns(
            requests="count(*)", failures="count(reason)", body_bytes="sum(size)"
        )
    )
    return sinks.upsert(
        counts_df, warehouse, "fetch_health", "audit", ["endpoint", "hour_start"]
    )


def squad_arrivals(
    responses: DataFrame, warehouse: Warehouse, within_minutes: int = 10
) -> sinks.Flow:
    """Maintain ``audit.squad_arrivals``: whether each listed team's squad page arrived on time after its team page.

    A stream-stream outer join requires a watermark and would drop late pages. Aggregating over the union of
    both page types pairs them just as well, and updates a team's row when its squad page arrives.
    """
    listings_df = pages.TEAMS_PAGE.flatten(
        filter_by_endpoint(responses, "teams"), "run_id", "fetched_at AS listed_at"
    )
    squads_df = filter_by_endpoint(responses, "squads").filter(
        f"{FAILURE_REASON_EXPR} IS NULL"
    )
    events_df = union_by_name(
        [
            listings_df.filter("team_id IS NOT NULL").selectExpr(
                *_SQUAD_KEY, "listed_at"
            ),
            squads_df.selectExpr(*_SQUAD_KEY, "fetched_at"),
        ]
    )
    paired_df = events_df.groupBy(*_SQUAD_KEY).agg(
        *aliased_columns(listed_at="min(listed_at)", fetched_at="min(fetched_at)")
    )
    on_time_expr = f"coalesce(fetched_at BETWEEN listed_at AND listed_at + INTERVAL {within_minutes} MINUTES, false)"
    arrivals_df = paired_df.filter("listed_at IS NOT NULL").selectExpr(
        *_SQUAD_KEY,
        "listed_at",
        f"IF({on_time_expr}, fetched_at, NULL) AS squad_at",
        f"{on_time_expr} AS arrived",
    )
    return sinks.upsert(arrivals_df, warehouse, "squad_arrivals", "audit", _SQUAD_KEY)
