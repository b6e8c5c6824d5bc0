"""Combine and deduplicate stored feed responses, and classify their failures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns
from touchline.functions.payloads import is_json_object
from touchline.operators.joins import union_by_name
from touchline.schemas import RESPONSES, drop_columns

# The failure reason, or null on success. A valid page with no records is not a failure.
FAILURE_REASON_EXPR = f"""CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error'
    WHEN NOT {is_json_object('body')} THEN 'bad_json' END"""

# The free-text team ID comes last so that distinct keys cannot collide when concatenated.
REQUEST_ID_EXPR = "concat_ws('/', string(run_id), endpoint, string(season_id), string(matchweek), team_id)"
PAGE_ID_EXPR = "concat_ws('/', string(competition_id), endpoint, string(season_id), string(matchweek), team_id)"
RUN_ID_FROM_REQUEST_EXPR = "bigint(substring_index(_request, '/', 1))"


def union_responses(dfs_by_endpoint: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-endpoint responses into a single batch or streaming DataFrame."""

    def align_schema(endpoint: str, df: DataFrame) -> DataFrame:
        existing_columns = set(df.columns)
        column_exprs = (
            name if name in existing_columns else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in drop_columns(RESPONSES, "endpoint").items()
        )
        return df.selectExpr(f"'{endpoint}' AS endpoint", *column_exprs)

    return union_by_name(
        align_schema(endpoint, df) for endpoint, df in dfs_by_endpoint.items()
    )


def filter_by_endpoint(responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Return the responses for the given endpoint."""
    return responses_df.filter(f"endpoint = '{endpoint}'")


def filter_since_earliest_load(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the stored rows loaded at or after the earliest ``loaded_at`` in ``incoming_df``.

    All rows of a run share one timestamp, so older rows belong to other runs and the scan can skip their files.
    """
    return stored_df.filter(
        F.col("loaded_at") >= incoming_df.selectExpr("min(loaded_at)").scalar()
    )


def with_request_id(df: DataFrame) -> DataFrame:
    """Add ``_request``, the request key concatenated into a single string."""
    return df.selectExpr("*", f"{REQUEST_ID_EXPR} AS _request")


def with_failure_reason(responses_df: DataFrame) -> DataFrame:
    """Add ``reason`` from ``FAILURE_REASON_EXPR`` unless it already exists, since computing it parses the body."""
    return (
        responses_df
        if "reason" in responses_df.columns
        else responses_df.selectExpr("*", f"{FAILURE_REASON_EXPR} AS reason")
    )


def deduplicate_responses(
    responses_df: DataFrame, exclude_df: DataFrame | None = None
) -> DataFrame:
    """Return one response per request, with ``_request`` and ``reason``, omitting requests in ``exclude_df``.

    A request is retried only after a failure, so its successful responses are duplicates and supersede the
    failed ones. Joins on ``_request`` reuse this partitioning, so each body is shuffled only once.
    """
    candidates_df = (
        with_request_id(responses_df)
        if exclude_df is None
        else with_request_id(responses_df).join(exclude_df, "_request", "anti")
    )
    row_number_expr = "row_number() OVER (PARTITION BY _request ORDER BY reason NULLS FIRST) AS _position"
    return (
        with_failure_reason(candidates_df)
        .selectExpr("*", row_number_expr)
        .filter("_position = 1")
        .drop("_position")
    )


def deduplicate_response_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a response stream, keeping the first failed and first successful response per request."""
    flagged_df = with_request_id(with_failure_reason(stream_df)).selectExpr(
        "*", "reason IS NULL AS _good"
    )
    return flagged_df.dropDuplicates(["_request", "_good"]).drop("_good")


def disable_broadcast(pages_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Bodies compress so well that Spark badly underestimates their size."""
    return pages_df.hint("merge")


def get_failed_responses(
    responses_df: DataFrame, exclude_df: DataFrame | None = None
) -> DataFrame:
    """Return deduplicated failed responses with their ``reason``. Successful ones are dropped before the shuffle."""
    return deduplicate_responses(
        with_failure_reason(responses_df).filter("reason IS NOT NULL"), exclude_df
    )


def discarded_runs(responses_df: DataFrame) -> DataFrame:
    """Return the runs whose team data is unreliable because a team page failed, with their ``failed_seasons``."""
    failures_df = deduplicate_responses(
        filter_by_endpoint(responses_df, "teams")
    ).filter("reason IS NOT NULL")
    return failures_df.groupBy("run_id").agg(
        *aliased_columns(
            competition_id="min(competition_id)",
            loaded_at="min(loaded_at)",
            failed_seasons="array_sort(collect_set(season_id))",
        )
    )
