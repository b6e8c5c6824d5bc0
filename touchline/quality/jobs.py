"""Data quality jobs for the raw tables in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.dataset import Dataset
from touchline.functions.columns import aliased_columns
from touchline.models import current, staging, standings
from touchline.operators.concurrency import run_concurrently
from touchline.operators.joins import union_by_name
from touchline.operators.lineage import cached
from touchline.quality import consistency, keys, values
from touchline.sources.warehouse import Warehouse


def _load_staging_keys(spark: SparkSession, data_dir: str) -> keys.Models:
    dataset = Dataset(spark, data_dir)
    return {
        model.name: model.keys(dataset.read(model.raw_table))
        for model in staging.MODELS
    }


def build_quality_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Run the six key checks on the staging models, then save and return the pass/fail report.

    Failures are logged. With ``must_pass``, they also raise an error after the report is saved.
    """
    results = keys.run_checks(
        warehouse or Warehouse.scratch(spark), _load_staging_keys(spark, data_dir)
    )
    if must_pass:
        results.require()
    return results.report


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key values that fail the uniqueness checks, with their row counts."""
    return keys.duplicates(_load_staging_keys(spark, data_dir))


def find_null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that fail the not-null checks, with enough detail to trace them."""
    dataset = Dataset(spark, data_dir)
    return keys.null_rows(
        {
            model.name: model.apply(dataset.read(model.raw_table))
            for model in staging.MODELS
        }
    )


def find_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct squad memberships that hash to the same surrogate key."""
    return keys.collisions(current.get_memberships(Dataset(spark, data_dir).squads()))


def quarantine_cast_failures(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine raw rows that would fail casting in strict staging, and return a count per invalid value."""
    dataset, warehouse = Dataset(spark, data_dir), warehouse or Warehouse.scratch(spark)

    def quarantine(model: staging.StagingModel) -> DataFrame:
        invalid_df = values.find_cast_failures(model, dataset.read(model.raw_table))
        quarantined_df = warehouse.publish_table(
            invalid_df, f"unreadable_{model.raw_table}", "quarantine"
        )
        return quarantined_df.selectExpr(
            f"'{model.raw_table}' AS table_name", "inline(bad_values)"
        )

    failures_df = union_by_name(
        run_concurrently(
            spark, *(partial(quarantine, model) for model in staging.MODELS)
        )
    )
    return failures_df.groupBy("table_name", "column_name", "bad_value").agg(
        *aliased_columns(row_count="count(*)")
    )


def validate_matches(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split the current matches into accepted and quarantine tables, and return one row per rule violation."""
    warehouse = warehouse or Warehouse.scratch(spark)
    with cached(
        values.with_rule_violations(Dataset(spark, data_dir).matches())
    ) as checked_df:
        rejected_df = warehouse.publish_table(
            checked_df.filter("size(broken_rules) > 0"),
            "rejected_matches",
            "quarantine",
        )
        accepted_df = checked_df.filter("size(broken_rules) = 0").drop("broken_rules")
        warehouse.publish_table(accepted_df, "accepted_matches", "staging")
    return rejected_df.selectExpr(
        "match_id", "season_id", "explode(broken_rules) AS rule", "loaded_at"
    )


def orphan_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team IDs referenced by matches or squads but missing from the season's team list."""
    dataset = Dataset(spark, data_dir)
    return consistency.find_orphan_teams(
        dataset.read("raw_teams"), dataset.matches(), dataset.read("raw_players")
    )


def stale_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams whose squad is missing or older than their latest team load."""
    dataset = Dataset(spark, data_dir)
    return consistency.find_stale_squads(
        dataset.read("raw_teams"), dataset.read("raw_players")
    )


def find_team_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams with multiple name spellings in a season, which causes row fan-out in the mart."""
    return consistency.find_name_conflicts(Dataset(spark, data_dir).matches())


def fixture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each league season with a full schedule to detect missing pages and duplicate fixtures."""
    dataset = Dataset(spark, data_dir)
    return consistency.check_fixture_completeness(
        dataset.read("raw_teams"), dataset.matches()
    )


def reconcile_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the standings mart with its source matches for each season."""
    staged_df = staging.MATCHES.apply(Dataset(spark, data_dir).read("raw_matches"))
    return consistency.reconcile_standings(
        standings.match_points(staged_df), standings.fact_standings(staged_df)
    )


def late_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetch runs older than the data already loaded, whose rows may therefore never become current."""
    dataset = Dataset(spark, data_dir)
    return consistency.find_late_runs(
        dataset.read("fetch_runs"), dataset.raw_tables().values()
    )
