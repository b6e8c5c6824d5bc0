"""Intermediate results that survive the loss of any executor."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation

from touchline.functions.columns import aliased_columns
from touchline.sources.folders import WorkFolder, get_shared_folder

_CHECKPOINT_FOLDERS: WeakKeyDictionary[DataFrame, WorkFolder] = WeakKeyDictionary()


def observe_metrics(
    rows: DataFrame, measures: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """The rows, and where their first action will leave ``rows``, their count, and other aggregates of that pass."""
    observation = Observation()
    return (
        rows.observe(observation, *aliased_columns(rows="count(*)", **measures)),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, **measures: str
) -> tuple[DataFrame, dict]:
    """``materialize``, and the measures of ``observed``, which spare a loop its own stop test."""
    watched, observation = observe_metrics(rows, measures)
    return materialize(watched), observation.get


def materialize(
    rows: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Compute rows once and cut their lineage. A filter on ``partition_by`` then reads only its own files.

    A written table is preferred to ``checkpoint()``, which carries the optimizer's size estimate
    along. That estimate multiplies with every join of a loop, while files have a true size.
    """
    folder = WorkFolder(rows.sparkSession, "step")
    rows.write.parquet(folder.uri, partitionBy=partition_by, compression=compression)
    return _read_checkpoint(rows, folder)


def delete_checkpoints(*steps: DataFrame) -> None:
    """Remove the files of DataFrames that ``materialize`` returned, once nothing will read them again."""
    for step in steps:
        _CHECKPOINT_FOLDERS.pop(step).remove()


def _read_checkpoint(rows: DataFrame, folder: WorkFolder) -> DataFrame:
    step = rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)
    _CHECKPOINT_FOLDERS[step] = folder
    return step


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute rows once, keeping their partitions and order exactly, which reading a table would not."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows on the executors for several writes in a row. What is lost is computed again."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
