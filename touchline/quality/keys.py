"""Uniqueness and not-null checks on the staging models' keys."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_columns
from touchline.functions.keys import surrogate_key
from touchline.models import staging
from touchline.operators.joins import union_by_name
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Staging DataFrames keyed by model name.
Models = Mapping[str, DataFrame]


class ChecksFailedError(RuntimeError):
    """Raised when a required key check fails."""


@dataclass(frozen=True)
class KeyCheck:
    """A key column that must be unique and non-null, plus the columns used to trace failing rows."""

    model: str
    column: str
    team: str
    label: str


# Matches are deduplicated per season but checked on match_id alone, so an ID reused across seasons fails.
KEY_CHECKS = (
    KeyCheck(staging.MATCHES.name, "match_id", team="home_team_id", label="home_team"),
    KeyCheck(staging.TEAMS.name, staging.TEAMS.key, team="team_id", label="team_name"),
    KeyCheck(
        staging.SQUADS.name, staging.SQUADS.key, team="team_id", label="display_name"
    ),
)


@dataclass(frozen=True)
class CheckResults:
    """The overall pass/fail status and the saved per-check report."""

    passed: bool
    report: DataFrame

    def require(self) -> None:
        """Raise ``ChecksFailedError`` listing the failed checks, if there are any."""
        if not self.passed:
            failed_checks = sorted(self.report.filter("NOT passed").collect())
            raise ChecksFailedError(
                "; ".join(
                    f"{row.model} {row.check_name}: {row.failures}"
                    for row in failed_checks
                )
            )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value as ``key_value``, with its count as ``n_records``."""
    counts_df = df.groupBy(*aliased_columns(key_value=column)).agg(
        *aliased_columns(n_records="count(*)")
    )
    return counts_df.filter("key_value IS NOT NULL AND n_records > 1")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(f"{column} IS NULL")


def count_failures(df: DataFrame, column: str) -> DataFrame:
    """Count the uniqueness and not-null ``failures`` for one column in a single pass."""
    counts_df = df.groupBy(*aliased_columns(key_value=column)).count()
    totals_df = counts_df.selectExpr(
        "count_if(key_value IS NOT NULL AND count > 1) AS repeated",
        "coalesce(sum(count) FILTER (WHERE key_value IS NULL), 0) AS missing",
    )
    return totals_df.selectExpr(
        "stack(2, 'unique', repeated, 'not_null', missing) AS (check_name, failures)"
    )


def report(models: Models) -> DataFrame:
    """Return one row per key column and check, with its failure count and ``passed`` flag."""
    return union_by_name(
        count_failures(models[check.model], check.column).selectExpr(
            f"'{check.model}' AS model",
            f"'{check.column}' AS column_name",
            "*",
            "failures = 0 AS passed",
        )
        for check in KEY_CHECKS
    )


def run_checks(warehouse: Warehouse, models: Models) -> CheckResults:
    """Run all checks without stopping on failure, and save the report to ``audit.key_checks``."""
    table = warehouse.table("key_checks", "audit")
    result = table.replace(report(models), failed="count_if(NOT passed)")
    if result.measures["failed"]:
        log.warning(
            "%d of %d key checks failed; see %s",
            result.measures["failed"],
            result.rows,
            table.name,
        )
    return CheckResults(not result.measures["failed"], table.read())


def duplicates(models: Models) -> DataFrame:
    """Return the key values that fail the uniqueness checks, per model."""
    return union_by_name(
        check_unique(models[check.model], check.column).selectExpr(
            f"'{check.model}' AS model", "*"
        )
        for check in KEY_CHECKS
    )


def null_rows(models: Models) -> DataFrame:
    """Return the rows that fail the not-null checks, per model."""
    return union_by_name(
        check_not_null(models[check.model], check.column).selectExpr(
            f"'{check.model}' AS model",
            "season_id",
            f"{check.team} AS team_id",
            f"{check.label} AS label",
            "loaded_at",
        )
        for check in KEY_CHECKS
    )


def collisions(memberships_df: DataFrame) -> DataFrame:
    """Return distinct memberships with colliding surrogate keys, with the count per key in ``sharers``.

    Colliding rows are different three-way splits of the same short string, so window partitions are always small.
    """
    keyed_df = memberships_df.selectExpr(
        "*", f"{surrogate_key(*staging.SQUADS.key_parts)} AS {staging.SQUADS.key}"
    )
    return keyed_df.selectExpr(
        "*", f"count(*) OVER (PARTITION BY {staging.SQUADS.key}) AS sharers"
    ).filter("sharers > 1")
