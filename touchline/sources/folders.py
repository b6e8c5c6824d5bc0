"""Directory utilities for the cluster's shared file system."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

WORK_DIR_VARIABLE = "TOUCHLINE_WORK_DIR"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A cluster must have that setting. A single-machine session without it uses the folder in the
    environment's TOUCHLINE_WORK_DIR, or else its own ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (
        os.environ.get(WORK_DIR_VARIABLE) or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/touchline/{prefix}-{uuid.uuid4().hex}"


class Folder:
    """Directory listing and marker file I/O through Spark's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = self._path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        statuses = self._files.globStatus(self._child(pattern))
        if not statuses:
            return []
        # Fetch all paths as a single string, "{first,second}", to save three Py4J calls per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        prefix = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0] + "/"
        return sorted(joined_paths.removeprefix(prefix).split(f",{prefix}"))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under this directory, or under its child ``name``."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.uri}/{name}")

    def _child(self, name: str):
        return self._path(f"{self.uri}/{name}")

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)


class WorkFolder(Folder):
    """A uniquely named working directory. These are the only directories that the library deletes."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, new_work_path(spark, prefix))

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._child(""), True)
