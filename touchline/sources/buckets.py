"""Spark bucketing, which allows grouping a table by its bucket key without a shuffle."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class BucketSpec(NamedTuple):
    """A bucketing layout in which each write hashes rows by ``key`` into ``count`` files per partition.

    Queries that group by the key run one task per bucket, so all versions of a key reach one task without
    pre-aggregation. This suits history tables with no key skew and enough buckets for each to fit in a task.
    """

    key: str
    count: int

    @property
    def clause(self) -> str:
        """The bucketing clause for ``CREATE TABLE``."""
        return f"CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition rows by bucket; otherwise every task would write a file to every bucket."""
        bucketed_df = df.selectExpr(
            "*", f"pmod(hash({self.key}), {self.count}) AS _bucket"
        )
        return bucketed_df.hint("rebalance", "_bucket").drop("_bucket")

    def save(
        self, spark: SparkSession, writer: DataFrameWriter, path: str, table_name: str
    ) -> None:
        """Write bucketed files to a new directory.

        Spark only buckets catalog tables, so this registers a temporary one prefixed with ``table_name``.
        """
        temp_table = f"{table_name}_{uuid.uuid4().hex}"
        try:
            writer.format("parquet").bucketBy(self.count, self.key).sortBy(
                self.key
            ).saveAsTable(temp_table, path=path)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
