"""Schema drift checks on the feed's payloads, including fields that the page specs do not declare."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.feed.pages import MATCHES_PAGE, PAGE_SPECS, TEAMS_PAGE, PageSpec
from touchline.feed.requests import PAGE_LIMIT
from touchline.feed.responses import filter_by_endpoint, deduplicate_responses
from touchline.functions.columns import comma_separated, aliased_columns
from touchline.functions.payloads import json_type, get_variant_type
from touchline.operators.joins import union_by_name
from touchline.schemas import RAW_TABLES

_RECORDS_TYPE = "array<map<string, variant>>"


def build_field_inventory(responses: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times for each endpoint, field and JSON type."""
    fields = union_by_name(
        _explode_record_fields(responses, page_spec) for page_spec in PAGE_SPECS
    )
    return fields.groupBy("endpoint", "field", "json_type").agg(
        *aliased_columns(
            records="count(*)",
            first_seen="min(fetched_at)",
            last_seen="max(fetched_at)",
        )
    )


def find_unparseable_numbers(responses: DataFrame) -> DataFrame:
    """Count the values in successful responses that flattening turns into null because the numeric cast fails."""

    def unpivot_cast_failures(page_spec: PageSpec) -> DataFrame:
        numeric_columns = [
            name
            for name in page_spec.record_paths
            if RAW_TABLES[page_spec.raw_table][name] != "string"
        ]
        stack_args = comma_separated(
            f"'{name}', IF({page_spec.value(name)} IS NULL, {page_spec.text(name)}, NULL)"
            for name in numeric_columns
        )
        records = page_spec.each_record(
            deduplicate_responses(filter_by_endpoint(responses, page_spec.endpoint))
        )
        return records.selectExpr(
            "endpoint",
            f"stack({len(numeric_columns)}, {stack_args}) AS (column_name, bad_value)",
        )

    cast_failures = union_by_name(map(unpivot_cast_failures, PAGE_SPECS)).filter(
        "bad_value IS NOT NULL"
    )
    return cast_failures.groupBy("endpoint", "column_name", "bad_value").agg(
        *aliased_columns(records="count(*)")
    )


def find_pages_at_limit(responses: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Find team and match pages that reached the record limit. The feed is not paginated, so they may be truncated."""

    def count_records_per_request(page_spec: PageSpec) -> DataFrame:
        records = page_spec.each_record(
            deduplicate_responses(filter_by_endpoint(responses, page_spec.endpoint))
        )
        request_columns = (
            "run_id",
            "endpoint",
            "competition_id",
            "season_id",
            "matchweek",
        )
        return (
            records.groupBy("_request", *request_columns)
            .agg(*aliased_columns(records="count(*)"))
            .drop("_request")
        )

    return union_by_name(
        map(count_records_per_request, (TEAMS_PAGE, MATCHES_PAGE))
    ).filter(f"records >= {limit}")


def _explode_record_fields(responses: DataFrame, page_spec: PageSpec) -> DataFrame:
    # Both parsers are needed: try_parse_json fails on duplicate keys, and from_json on non-object elements.
    records_expr = f"""coalesce(try_variant_get(try_parse_json(body), '$.{page_spec.records}', '{_RECORDS_TYPE}'),
        from_json(body, '{page_spec.records} {_RECORDS_TYPE}').{page_spec.records})"""
    return (
        deduplicate_responses(filter_by_endpoint(responses, page_spec.endpoint))
        .selectExpr(
            "endpoint",
            "fetched_at",
            f"explode(IF(reason IS NULL, {records_expr}, NULL)) AS record",
        )
        .selectExpr("endpoint", "fetched_at", "explode(record) AS (field, value)")
        .selectExpr("*", f"{get_variant_type('value')} AS kind")
        .selectExpr(
            "endpoint", "field", f"{json_type('kind')} AS json_type", "fetched_at"
        )
    )
