"""Build a Spark session with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings only affect performance; the jobs return the same rows without them.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``config`` and the cluster configuration take precedence over ``DEFAULTS``."""
    config = {**_STARTUP_CONFIG, **(config or {})}
    builder = SparkSession.builder.appName("touchline").config(map=config)
    spark = (builder.master(master) if master else builder).getOrCreate()
    cluster_conf = spark.sparkContext.getConf()
    for name, value in DEFAULTS.items():
        if name not in config and not cluster_conf.contains(name):
            spark.conf.set(name, value)
    return spark
