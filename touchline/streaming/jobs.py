"""Streaming jobs that process all available input in a data directory and then stop.

When rerun on the same warehouse, a job resumes from its checkpoint and processes only new files.
``batch_bytes`` limits the bytes read from each table per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.dataset import Dataset
from touchline.feed.responses import union_responses
from touchline.schemas import RESPONSE_TABLES
from touchline.sources.folders import Folder
from touchline.sources.warehouse import Warehouse
from touchline.streaming import loads, responses
from touchline.streaming.files import MAX_BYTES_PER_TRIGGER, read_file_stream
from touchline.streaming.sinks import Flow

_INPUT_BYTES_PER_PARTITION = 1 << 30
# Measured as the on-disk size of the files a micro-batch shuffles. The rows are several times larger in the shuffle.
_SHUFFLED_BYTES_PER_PARTITION = 32 << 20


def _catch_up(
    build_pipeline: Callable[[DataFrame, Warehouse], Flow],
    dataset: Dataset,
    tables: Sequence[str],
    warehouse: Warehouse | None,
    batch_bytes: int,
    meets_stored: bool = False,
) -> DataFrame:
    """Run a pipeline over one raw table or a set of response tables, with at least one state partition per core.

    The partition count scales with both state size and micro-batch size, to bound the data read per task.
    Set ``meets_stored`` if micro-batches are joined with stored rows, as each may then shuffle all earlier input.
    """
    streams = {
        table: read_file_stream(dataset.spark, dataset.path(table), table, batch_bytes)
        for table in tables
    }
    response_streams = {
        endpoint: streams[table]
        for endpoint, table in RESPONSE_TABLES.items()
        if table in streams
    }
    pipeline = build_pipeline(
        union_responses(response_streams) if response_streams else streams[tables[0]],
        warehouse or Warehouse.scratch(dataset.spark),
    )
    input_bytes = sum(
        Folder(dataset.spark, dataset.path(table)).size() for table in tables
    )
    shuffle_bytes = (
        input_bytes if meets_stored else min(input_bytes, batch_bytes * len(tables))
    )
    min_partitions = max(
        input_bytes // _INPUT_BYTES_PER_PARTITION,
        shuffle_bytes // _SHUFFLED_BYTES_PER_PARTITION,
    )
    return pipeline.catch_up(
        max(dataset.spark.sparkContext.defaultParallelism, min_partitions)
    )


def stream_ingest_matches(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Flatten incoming match pages into the raw table, ingesting each response exactly once."""
    return _catch_up(
        responses.ingest_matches,
        Dataset(spark, data_dir),
        ["match_responses"],
        warehouse,
        batch_bytes,
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Compute hourly request and failure counts per endpoint."""
    tables = list(RESPONSE_TABLES.values())
    return _catch_up(
        responses.fetch_health, Dataset(spark, data_dir), tables, warehouse, batch_bytes
    )


def stream_squad_arrivals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Flag squads that were not fetched within ten minutes after their team list."""
    tables = ["team_responses", "squad_responses"]
    return _catch_up(
        responses.squad_arrivals,
        Dataset(spark, data_dir),
        tables,
        warehouse,
        batch_bytes,
    )


def stream_current_matches(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Maintain the latest state of each match, handling out-of-order loads."""
    return _catch_up(
        loads.live_matches,
        Dataset(spark, data_dir),
        ["raw_matches"],
        warehouse,
        batch_bytes,
    )


def stream_current_squads(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Maintain each team's current squad, handling snapshots that arrive late or span micro-batches."""
    return _catch_up(
        loads.live_squads,
        Dataset(spark, data_dir),
        ["raw_players"],
        warehouse,
        batch_bytes,
    )


def stream_standings(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Maintain live league standings, retracting results that are corrected or withdrawn."""
    dataset = Dataset(spark, data_dir)
    return _catch_up(
        loads.live_standings,
        dataset,
        ["raw_matches"],
        warehouse,
        batch_bytes,
        meets_stored=True,
    )
