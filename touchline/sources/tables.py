"""Parquet tables with atomic writes.

Spark's overwrite mode deletes the old files first, and an interrupted append can leave partial output.
To avoid both, each write goes to a new ``batch=...`` directory and is committed by writing a marker file
that holds its schema. Interrupted or failed writes are never read, and no files are ever deleted.
A table supports one writer process at a time, within which only appends with distinct labels may run concurrently.
"""

from __future__ import annotations

import json
import logging
import re
import threading
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.columns import identifier
from touchline.operators.lineage import observe_metrics
from touchline.schemas import Schema, to_ddl, drop_columns
from touchline.sources import catalog
from touchline.sources.buckets import BucketSpec
from touchline.sources.folders import Folder

log = logging.getLogger(__name__)

IF_EXISTS = ("append", "replace", "fail")
_SCHEMA_FILE = "_schema.json"
_BUCKETS_ENTRY = "$buckets"
_TINY_BATCHES = 32
_CATALOG_LOCK = threading.Lock()


class TableExistsError(RuntimeError):
    """Raised when writing to an existing table in ``fail`` mode."""


@dataclass(frozen=True, order=True)
class Batch:
    """A single write, identified by its sequence number, write mode and caller-supplied label."""

    number: int
    mode: str
    label: str

    @classmethod
    def of(cls, path: str) -> Batch:
        """Parse the batch from a path relative to the table directory."""
        number, mode, label = path.split("/")[0].removeprefix("batch=").split("-", 2)
        return cls(int(number), mode, label)

    @property
    def name(self) -> str:
        """The value of the ``batch`` partition column. Names sort in write order."""
        return f"{self.number:08d}-{self.mode}-{self.label}"

    @property
    def folder(self) -> str:
        """The batch directory, relative to the table directory."""
        return f"batch={self.name}"


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: the committed batch, its row count and any requested metrics."""

    batch: Batch
    rows: int
    measures: dict


class Table:
    """A directory of batches, optionally partitioned by one column and registered in the catalog as ``name``.

    ``partition_by`` must be a low-cardinality column, such as the season. Columns prefixed with an
    underscore are metadata columns: they are stored with their batch but only returned by ``read_batches``.
    ``options`` are passed to the Parquet writer. ``buckets`` applies only at table creation and cannot change later.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        name: str | None = None,
        options: Mapping[str, str] | None = None,
        buckets: BucketSpec | None = None,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.name = name
        self._options = options or {}
        self._first_buckets = buckets
        self._folder = Folder(spark, path)
        self._markers: dict[Batch, dict] = {}
        self.path = self._folder.uri

    def find_partitioning(self) -> str | None:
        """Infer the partition column from the latest write, for opening a table when only its path is known."""
        partition_paths = [
            path
            for batch in self.live_batches()
            for path in self._folder.glob(f"{batch.folder}/*=*")
        ]
        return (
            partition_paths[-1].split("/")[1].split("=")[0] if partition_paths else None
        )

    def batches(self) -> list[Batch]:
        """Return all committed batches, oldest first."""
        return [Batch.of(path) for path in self._folder.glob(f"batch=*/{_SCHEMA_FILE}")]

    def live_batches(self) -> list[Batch]:
        """Return the committed batches, starting from the most recent full overwrite."""
        batches = self.batches()
        start = max(
            (index for index, batch in enumerate(batches) if batch.mode == "replace"),
            default=0,
        )
        return batches[start:]

    def exists(self) -> bool:
        """Return whether any batch has been committed, even an empty one."""
        return bool(self.batches())

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return bool(self.labelled(label))

    def labelled(self, label: str) -> list[Batch]:
        """Return the committed batches with this label."""
        return [batch for batch in self.batches() if batch.label == label]

    def size(self) -> int:
        """Return the total size of the live batches in bytes."""
        return sum(self._folder.size(batch.folder) for batch in self.live_batches())

    def is_fragmented(self, min_batches: int) -> bool:
        """Return whether the table needs compaction.

        It must have at least ``min_batches`` live batches, with the later ones totalling at least half the size of
        the first, which bounds write amplification. A very large number of small batches is compacted regardless.
        """
        live_batches = self.live_batches()
        if len(live_batches) < min_batches:
            return False
        base_size, *delta_sizes = (
            self._folder.size(batch.folder) for batch in live_batches
        )
        return (
            2 * sum(delta_sizes) >= base_size
            or len(live_batches) >= _TINY_BATCHES * min_batches
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        live_batches = self.live_batches()
        if not live_batches:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._scan(
            [batch.folder for batch in live_batches], self._columns(live_batches[0])
        )

    def read_batches(self, batches: Iterable[Batch]) -> DataFrame:
        """Read the given batches, including their metadata columns and the ``batch`` column."""
        batches = sorted(batches)
        return self._scan(
            [batch.folder for batch in batches],
            {**self._stored(batches[-1]), "batch": "string"},
        )

    def write(self, rows: DataFrame, if_exists: str = "append") -> WriteResult:
        """Create the table or, if it exists, ``append``, ``replace`` or ``fail`` according to ``if_exists``."""
        if if_exists not in IF_EXISTS:
            raise ValueError(f"if_exists must be one of {IF_EXISTS}, not {if_exists!r}")
        if if_exists == "fail" and self.exists():
            raise TableExistsError(f"{self.name or self.path} already exists")
        return self.append(rows) if if_exists == "append" else self.replace(rows)

    def append(
        self, rows: DataFrame, label: str = "rows", **metrics: str
    ) -> WriteResult:
        """Append rows by column name, creating the table if needed. Missing columns are filled with nulls."""
        return self._write(rows, "append", label, metrics)

    def append_each(self, dfs: Iterable[DataFrame], label: str) -> None:
        """Append DataFrames that match the table schema, committing each as a separate batch.

        File listing and catalog registration are shared by all of them, so the cost per append stays constant.
        """
        buckets = self._buckets(self.live_batches())
        try:
            for number, df in enumerate(dfs, self._next_number()):
                self._commit(df, Batch(number, "append", label), {}, buckets)
        finally:
            self.publish()

    def append_once(self, rows: DataFrame, label: str) -> WriteResult | None:
        """Append idempotently, skipping the write if a batch with this label is already committed."""
        if self.has(label):
            self.publish()
            return None
        return self.append(rows, label)

    def replace(self, rows: DataFrame, **metrics: str) -> WriteResult:
        """Overwrite the table's data and schema. ``rows`` may be derived from this same table."""
        return self._write(rows, "replace", "all", metrics)

    def unused_folders(self) -> list[str]:
        """Return superseded and orphaned batch directories, which a retention job may delete once readers finish."""
        live_batches = self.live_batches()
        if not live_batches:
            return []
        inactive_batches = set(map(Batch.of, self._folder.glob("batch=*"))).difference(
            live_batches
        )
        return [
            f"{self.path}/{batch.folder}"
            for batch in sorted(inactive_batches)
            if batch < live_batches[-1]
        ]

    def publish(self) -> None:
        """Register the live batches in the catalog. Writes do this automatically; call it once for a new catalog."""
        with _CATALOG_LOCK:
            if self.name and (live_batches := self.live_batches()):
                self._publish(live_batches)

    def _publish(self, live_batches: list[Batch]) -> None:
        schema = dict(self._columns(live_batches[0]))
        partition_columns = []
        if any(batch.mode == "append" for batch in live_batches):
            schema["batch"] = "string"
            partition_columns.append("batch")
        if self.partition_by:
            partition_columns.append(self.partition_by)
        folders = (
            self._live_partitions(live_batches)
            if self.partition_by
            else [batch.folder for batch in live_batches]
        )
        bucket_clause = (
            buckets.clause if (buckets := self._buckets(live_batches)) else ""
        )
        catalog.publish_table(
            self.spark,
            self.name,
            schema,
            partition_columns,
            self.path,
            folders,
            bucket_clause,
        )

    def _write(
        self, rows: DataFrame, mode: str, label: str, metrics: dict[str, str]
    ) -> WriteResult:
        live_batches = self.live_batches()
        if live_batches and mode == "append":
            rows = self._conform(rows, self._columns(live_batches[0]))
        result = self._commit(
            rows,
            Batch(self._next_number(), mode, label),
            metrics,
            self._buckets(live_batches),
        )
        self.publish()
        return result

    def _next_number(self) -> int:
        return (
            max(
                (Batch.of(path).number for path in self._folder.glob("batch=*")),
                default=0,
            )
            + 1
        )

    def _commit(
        self,
        rows: DataFrame,
        batch: Batch,
        metrics: dict[str, str],
        buckets: BucketSpec | None,
    ) -> WriteResult:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", batch.label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-', unlike {batch.label!r}"
            )
        if "batch" in rows.columns:
            raise ValueError("the column name 'batch' is reserved")
        observed_df, observation = observe_metrics(
            buckets.arrange(rows) if buckets else rows, metrics
        )
        writer = observed_df.write.options(**self._options).partitionBy(
            [self.partition_by] if self.partition_by else []
        )
        if buckets:
            buckets.save(
                self.spark,
                writer,
                f"{self.path}/{batch.folder}",
                self.name or "unpublished",
            )
        else:
            writer.parquet(f"{self.path}/{batch.folder}")
        metric_values = observation.get
        marker = dict(rows.dtypes) | ({_BUCKETS_ENTRY: buckets} if buckets else {})
        self._folder.write_text(f"{batch.folder}/{_SCHEMA_FILE}", json.dumps(marker))
        log.info(
            "%s: %d rows written (%s)",
            self.name or self.path,
            metric_values["rows"],
            batch.mode,
        )
        return WriteResult(batch, metric_values.pop("rows"), metric_values)

    def _conform(self, rows: DataFrame, target_schema: Schema) -> DataFrame:
        source_schema = dict(rows.dtypes)
        metadata_columns = [name for name in source_schema if name.startswith("_")]
        unknown_columns = (
            source_schema.keys() - target_schema.keys() - set(metadata_columns)
        )
        if unknown_columns:
            raise ValueError(
                f"{self.name or self.path} has no columns {sorted(unknown_columns)}"
            )
        if target_schema.items() <= source_schema.items():
            return rows
        cast_exprs = [
            f"CAST({identifier(name) if name in source_schema else 'NULL'} AS {dtype}) AS {identifier(name)}"
            for name, dtype in target_schema.items()
        ]
        return rows.selectExpr(*cast_exprs, *metadata_columns)

    def _live_partitions(self, live_batches: list[Batch]) -> list[str]:
        live_set = set(live_batches)
        return [
            path
            for path in self._folder.glob(f"batch=*/{self.partition_by}=*")
            if Batch.of(path) in live_set
        ]

    def _marker(self, batch: Batch) -> dict:
        """Return the contents of the batch's commit marker. Markers are immutable, so they are cached."""
        if batch not in self._markers:
            self._markers[batch] = json.loads(
                self._folder.read_text(f"{batch.folder}/{_SCHEMA_FILE}")
            )
        return self._markers[batch]

    def _buckets(self, live_batches: list[Batch]) -> BucketSpec | None:
        if not live_batches:
            return self._first_buckets
        entry = self._marker(live_batches[0]).get(_BUCKETS_ENTRY)
        return BucketSpec(*entry) if entry else None

    def _stored(self, batch: Batch) -> Schema:
        return drop_columns(self._marker(batch), _BUCKETS_ENTRY)

    def _columns(self, batch: Batch) -> Schema:
        return {
            name: dtype
            for name, dtype in self._stored(batch).items()
            if not name.startswith("_")
        }

    def _scan(self, folders: list[str], schema: Schema) -> DataFrame:
        reader = self.spark.read.schema(to_ddl({**schema, "batch": "string"})).option(
            "basePath", self.path
        )
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.selectExpr(*map(identifier, schema))
