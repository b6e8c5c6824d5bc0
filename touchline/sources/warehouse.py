"""A warehouse of tables and views, organized into layers such as ``raw``, ``staging`` and ``marts``."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from touchline.functions.columns import sql_string_literal
from touchline.schemas import PARTITION_COLUMN, RAW_IDS
from touchline.sources.buckets import BucketSpec
from touchline.sources.folders import Folder, new_work_path
from touchline.sources.tables import Table

log = logging.getLogger(__name__)

DEFAULT_LAYER = "staging"
_STATE_DIR = "state"
# Raw tables whose staging queries group by their ID column.
_BUCKETED_TABLES = ("raw_teams", "raw_matches")


def resolve_layer_name(layer: str | None) -> str:
    """Return the trimmed layer name, or the default layer if it is missing or blank."""
    return (layer or "").strip() or DEFAULT_LAYER


class Warehouse:
    """Layered tables and views. Each layer is a directory under ``root`` and a database named ``<prefix><layer>``.

    Warehouses that share a catalog need distinct prefixes. If ``buckets`` is set, the raw team and match tables
    are created with that many buckets on their ID column, so their staging views can be read without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.prefix = prefix
        self._buckets = buckets
        self._created: set[str] = set()
        self._views = Folder(spark, self.state_folder("views"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, isolated warehouse in the cluster's shared directory."""
        return cls(
            spark,
            new_work_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def reopen(self) -> Warehouse:
        """Register stored tables and views missing from the catalog, e.g. when there is no persistent metastore."""
        for layer, name in {
            tuple(path.split("/")[:2])
            for path in Folder(self.spark, self.root).glob("*/*/batch=*")
        }:
            if layer != _STATE_DIR and not self.spark.catalog.tableExists(
                self.qualified(name, layer)
            ):
                self.table(
                    name, layer, self.table(name, layer).find_partitioning()
                ).publish()
        for view_path in self._views.glob("*/*"):
            try:
                self._restore_view(*reversed(view_path.split("/")))
            except AnalysisException as exc:
                log.warning(
                    "the view %s no longer fits what it reads, and is left out: %s",
                    view_path,
                    exc,
                )
        return self

    def qualified(self, name: str, layer: str | None = None) -> str:
        """Return the qualified name of a table or view, creating the layer's database if needed."""
        layer = resolve_layer_name(layer)
        database = self.prefix + layer
        if not re.fullmatch(r"\w+\.\w+", f"{database}.{name}", re.ASCII):
            raise ValueError(
                f"names hold only letters, digits and '_', unlike {database}.{name}"
            )
        if layer not in self._created:
            location = sql_string_literal(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )
            self._created.add(layer)
        return f"{database}.{name}"

    def table(
        self,
        name: str,
        layer: str | None = None,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
        buckets: BucketSpec | None = None,
    ) -> Table:
        """Return a handle to the catalog table with this name and layer. The table need not exist yet."""
        path = f"{self.root}/{resolve_layer_name(layer)}/{name}"
        return Table(
            self.spark,
            path,
            partition_by,
            self.qualified(name, layer),
            options,
            buckets,
        )

    def raw(self, name: str) -> Table:
        """Return a raw-layer table, partitioned by season to allow partition pruning."""
        buckets = (
            BucketSpec(RAW_IDS[name], self._buckets)
            if self._buckets and name in _BUCKETED_TABLES
            else None
        )
        return self.table(name, "raw", PARTITION_COLUMN, buckets=buckets)

    def state_folder(self, name: str) -> str:
        """Return the path for a job's internal state, which is not registered in the catalog."""
        return f"{self.root}/{_STATE_DIR}/{name}"

    @contextmanager
    def attempt(self, job_name: str) -> Iterator[str]:
        """Yield an idempotency label for a job run. Retrying an interrupted run reuses it; a new run gets a new one."""
        run_log = Folder(self.spark, self.state_folder(f"{job_name}_calls"))
        label = f"{job_name}_{len(run_log.glob('*.done')) + 1}"
        yield label
        run_log.write_text(f"{label}.done", "")

    def publish_table(
        self, df: DataFrame, name: str, layer: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return its new contents. A failed write leaves the existing rows intact."""
        table = self.table(name, layer)
        table.replace(df)
        return table.read()

    def publish_view(
        self, query: str, name: str, layer: str | None = None, replace: bool = True
    ) -> None:
        """Create a non-materialized view from a query. If ``replace`` is false, an existing view is kept.

        The definition is also persisted in the warehouse directory, one file per version, so ``reopen`` can restore it.
        """
        layer = resolve_layer_name(layer)
        if not replace and self._restore_view(name, layer):
            return
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name, layer)} AS {query}"
        )
        dependencies = re.findall(
            rf"(?<![\w./]){self.prefix}({'|'.join(self._created)})\.(\w+)", query
        )
        definition = json.dumps(
            {"query": query, "prefix": self.prefix, "reads": sorted(set(dependencies))}
        )
        versions = self._views.glob(f"{layer}/{name}/*.json")
        if not versions or self._views.read_text(versions[-1]) != definition:
            self._views.write_text(
                f"{layer}/{name}/{len(versions) + 1:08d}.json", definition
            )

    def read(self, name: str, layer: str | None = None) -> DataFrame:
        """Read a table or view by name and layer."""
        return self.spark.table(self.qualified(name, layer))

    def kind(self, name: str, layer: str | None = None) -> str:
        """Return the relation's type in the catalog: ``view`` or ``table``."""
        return (
            "view"
            if self.spark.catalog.getTable(self.qualified(name, layer)).tableType
            == "VIEW"
            else "table"
        )

    def _restore_view(self, name: str, layer: str) -> bool:
        """Register a stored view if it is missing, dependencies first, and return whether the relation exists."""
        if self.spark.catalog.tableExists(self.qualified(name, layer)):
            return True
        versions = self._views.glob(f"{layer}/{name}/*.json")
        if not versions:
            return False
        definition = json.loads(self._views.read_text(versions[-1]))
        name_mapping = {
            f"{definition['prefix']}{dep_layer}.{dep_name}": self.qualified(
                dep_name, dep_layer
            )
            for dep_layer, dep_name in definition["reads"]
            if (dep_name, dep_layer) != (name, layer)
            and self._restore_view(dep_name, dep_layer)
        }
        query = re.sub(
            r"(?<![\w./])\w+\.\w+",
            lambda match: name_mapping.get(match[0], match[0]),
            definition["query"],
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.qualified(name, layer)} AS {query}"
        )
        return True
