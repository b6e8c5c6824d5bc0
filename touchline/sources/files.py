"""Read and write files exchanged with other tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import Schema, to_ddl

# RFC 4180 quoting. Spark's defaults would escape with backslashes, trim whitespace and drop microseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, max_rows_per_file: int = 1_000_000) -> None:
    """Write CSV files with headers to a new directory. Nulls and empty strings both become empty fields.

    Rows per file are capped because multiline CSV is not splittable, so each file is read by a single task.
    """
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=max_rows_per_file
    ).csv(path, mode="errorifexists")


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files written by ``write_csv``, failing on any record that does not match the schema."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .schema(to_ddl(schema))
        .csv(path)
    )


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: Schema | None = None
) -> DataFrame:
    """Read Parquet directories as one DataFrame, matching columns by name and filling missing ones with null.

    All directories are read in a single scan. If ``schema`` is omitted, the file schemas are merged.
    """
    reader = (
        spark.read.schema(to_ddl(schema))
        if schema
        else spark.read.option("mergeSchema", True)
    )
    return reader.option("recursiveFileLookup", True).parquet(*paths)
