"""Build the staging views and standings mart from the raw layer, and run the key checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from touchline.functions.columns import comma_separated, aliased_columns
from touchline.models import staging, standings
from touchline.operators.concurrency import run_concurrently
from touchline.operators.joins import union_by_name
from touchline.quality import keys
from touchline.schemas import RAW_TABLES
from touchline.sources.warehouse import Warehouse

# Maps each relation to its layer, in dependency order.
RELATIONS = {
    **dict.fromkeys(RAW_TABLES, "raw"),
    **{model.name: "staging" for model in staging.MODELS},
    "fact_standings": "marts",
}


def publish_staging(
    warehouse: Warehouse, strict: bool = False, replace: bool = True
) -> None:
    """Publish the staging models as views on the raw tables. The views reflect later appends automatically."""
    for model in staging.MODELS:
        query = model.query(warehouse.qualified(model.raw_table, "raw"), strict)
        warehouse.publish_view(query, model.name, RELATIONS[model.name], replace)


def rebuild_mart(warehouse: Warehouse) -> DataFrame:
    """Rebuild the standings mart from the staged matches and return it."""
    mart = standings.fact_standings(warehouse.read(staging.MATCHES.name, "staging"))
    return warehouse.publish_table(
        standings.sort_standings(mart), "fact_standings", RELATIONS["fact_standings"]
    )


def check_staging(warehouse: Warehouse) -> keys.CheckResults:
    """Run the key checks on the published staging views and save the results."""
    return keys.run_checks(
        warehouse,
        {model.name: warehouse.read(model.name, "staging") for model in staging.MODELS},
    )


def transform(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Build all models in dependency order and return the mart. Idempotent."""
    publish_staging(warehouse, strict)
    return rebuild_mart(warehouse)


def transform_and_check(
    warehouse: Warehouse, strict: bool = False
) -> tuple[DataFrame, keys.CheckResults]:
    """Build all models and run the key checks concurrently. Failed checks are reported but do not block the build."""
    publish_staging(warehouse, strict)
    mart, check_results = run_concurrently(
        warehouse.spark,
        partial(rebuild_mart, warehouse),
        partial(check_staging, warehouse),
    )
    return mart, check_results


def list_relations(warehouse: Warehouse) -> DataFrame:
    """Return each relation's layer, kind, row count and latest load time, as seen when queried by name in SQL."""
    values_sql = comma_separated(
        f"('{name}', '{layer}', '{warehouse.kind(name, layer)}')"
        for name, layer in RELATIONS.items()
    )
    relations_df = warehouse.spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS relations(relation, layer, kind)"
    )
    all_rows_df = union_by_name(
        warehouse.read(name, layer).selectExpr(f"'{name}' AS relation", "loaded_at")
        for name, layer in RELATIONS.items()
    )
    stats_df = all_rows_df.groupBy("relation").agg(
        *aliased_columns(found="count(*)", last_loaded_at="max(loaded_at)")
    )
    return relations_df.join(stats_df, "relation", "left").selectExpr(
        "relation", "layer", "kind", "coalesce(found, 0) AS row_count", "last_loaded_at"
    )
