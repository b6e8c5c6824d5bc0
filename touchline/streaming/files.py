"""Streaming sources for directories of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import INPUT_TABLES, to_ddl

MAX_BYTES_PER_TRIGGER = 1 << 30


def read_file_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream the Parquet files at ``path`` using the declared schema of the given input table.

    Each micro-batch reads up to ``batch_bytes``, but always at least one file. The path is passed to Spark
    as a glob that matches only itself, which allows it to be either a directory or a single file.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table_name])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{parent or '.'}/{{{name}}}")
