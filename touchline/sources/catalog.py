"""External catalog tables over Parquet directories, so that SQL users and views can query them by name."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from touchline.functions.columns import comma_separated, sql_string_literal
from touchline.schemas import Schema, to_ddl, drop_columns


def publish_table(
    spark: SparkSession,
    name: str,
    schema: Schema,
    keys: Sequence[str],
    root: str,
    paths: Sequence[str],
    bucket_clause: str,
) -> None:
    """Create or update external table ``name`` to read exactly ``paths``, given as ``key=value/...`` under ``root``.

    The table is partitioned by ``keys``; an unpartitioned table has a single path. ``bucket_clause`` may be empty.
    An existing table with a matching schema only has its locations updated, so it stays available to readers.
    """
    location = sql_string_literal(root if keys else f"{root}/{paths[0]}")
    ordered_schema = {
        **drop_columns(schema, *keys),
        **{key: schema[key] for key in keys},
    }
    table_comment = f"Published by touchline from {root}"
    table_exists = _keep_or_drop_entry(spark, name, ordered_schema, table_comment)
    if not table_exists:
        partition_clause = f"PARTITIONED BY ({comma_separated(keys)})" if keys else ""
        spark.sql(
            f"""CREATE TABLE {name} ({to_ddl(ordered_schema)}) USING parquet {partition_clause} {bucket_clause}
            LOCATION {location} COMMENT {sql_string_literal(table_comment)}"""
        )
    elif not keys:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
    if keys:
        existing = (
            [row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]
            if table_exists
            else []
        )
        desired = {
            _partition_spec(path, keys): sql_string_literal(f"{root}/{path}")
            for path in paths
        }
        _sync_partitions(
            spark,
            name,
            {_partition_spec(path, keys) for path in existing},
            desired,
            "batch" not in keys,
        )
    if table_exists:
        spark.catalog.refreshTable(name)


def _keep_or_drop_entry(
    spark: SparkSession, name: str, schema: Schema, table_comment: str
) -> bool:
    """Return whether the table exists with this schema. On a mismatch, drop the table but keep its files."""
    if not spark.catalog.tableExists(name):
        return False
    table = spark.catalog.getTable(name)
    if (table.tableType, table.description) != ("EXTERNAL", table_comment):
        raise ValueError(
            f"{name} belongs to someone else and is left alone; give the warehouse another prefix"
        )
    if spark.table(name).dtypes == list(schema.items()):
        return True
    spark.sql(f"DROP TABLE {name}")
    return False


def _sync_partitions(
    spark: SparkSession,
    name: str,
    existing: set[str],
    desired: dict[str, str],
    update_locations: bool,
) -> None:
    new_partitions = [
        f"{spec} LOCATION {location}"
        for spec, location in desired.items()
        if spec not in existing
    ]
    if new_partitions:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(new_partitions)}")
    if update_locations:
        for spec in existing & desired.keys():
            spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION {desired[spec]}")
    if existing - desired.keys():
        spark.sql(
            f"ALTER TABLE {name} DROP {comma_separated(existing - desired.keys())}"
        )


def _partition_spec(path: str, keys: Sequence[str]) -> str:
    values = dict(part.split("=", 1) for part in path.split("/"))
    return f"PARTITION ({comma_separated(f'{key} = {_partition_literal(values[key])}' for key in keys)})"


def _partition_literal(value: str) -> str:
    return (
        "NULL"
        if value == "__HIVE_DEFAULT_PARTITION__"
        else sql_string_literal(unquote(value))
    )
