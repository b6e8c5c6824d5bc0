"""Streaming sinks that write to warehouse tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.plans.ingest import ORIGIN_STREAM
from touchline.sources.running import MergeOnReadTable
from touchline.sources.tables import Table
from touchline.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()

# Without watermarks, state is never evicted, so it must be kept off the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Flow:
    """A configured stream writer and the target table it maintains.

    ``partitions`` overrides the session's shuffle partition count for this query. Every micro-batch commits
    every state store partition, and the count cannot be changed after the first run.
    """

    writer: DataStreamWriter
    table: Table | MergeOnReadTable

    def start(
        self, trigger_interval: str = "1 minute", partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. It runs until stopped."""
        return self._start(
            self.writer.trigger(processingTime=trigger_interval), partitions
        )

    def catch_up(self, partitions: int | None = None) -> DataFrame:
        """Process all data available since the last checkpoint, then stop and return the table's contents."""
        query = self._start(self.writer.trigger(availableNow=True), partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()

    def _start(
        self, writer: DataStreamWriter, partitions: int | None
    ) -> StreamingQuery:
        """Start the query with config overrides. It copies the session config, so that can be restored immediately."""
        self.table.publish()
        conf = self.table.spark.conf
        overrides = _ROCKSDB_STATE_CONFIG | (
            {_SHUFFLE_PARTITIONS_KEY: partitions} if partitions else {}
        )
        with _START_LOCK:
            original_values = {key: conf.get(key, None) for key in overrides}
            try:
                for key, value in overrides.items():
                    conf.set(key, value)
                return writer.start()
            finally:
                for key, value in original_values.items():
                    if value is None:
                        conf.unset(key)
                    else:
                        conf.set(key, value)


def label(batch_id: int) -> str:
    """Return the idempotency label for a micro-batch's writes."""
    return f"{ORIGIN_STREAM}_{batch_id}"


def create_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer whose checkpoint is stored in the warehouse, alongside its target tables."""
    checkpoint_path = warehouse.state_folder(f"{name}_progress")
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )


def upsert(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    layer: str,
    keys: Sequence[str],
) -> Flow:
    """Upsert a streaming aggregation into a table. Each micro-batch writes only the keys it updated."""
    table = MergeOnReadTable.keyed(warehouse, name, layer, aggregated_df.columns, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.pieces.has(label(batch_id)):
            drain(batch_df)
        table.add(batch_df.selectExpr("*", f"{batch_id}L AS step"), label(batch_id))

    return Flow(
        create_batch_writer(aggregated_df, warehouse, name, write_batch, "update"),
        table,
    )


def drain(batch_df: DataFrame) -> None:
    """Write a replayed micro-batch to the noop sink. Spark commits state only if every row is consumed."""
    batch_df.write.format("noop").mode("append").save()
