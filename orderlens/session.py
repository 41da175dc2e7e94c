"""Spark session settings suited to the library's workloads."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every session of the library should carry. AQE re-plans joins and
# shuffle partition counts from runtime sizes, splits skewed join partitions
# and turns sort-merge joins into broadcast joins only when a side is measured
# small, so no broadcast decision depends on a guess.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "orderlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster leave ``master`` unset so the launcher decides; tests pass
    ``local[*]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, the same in every session.

    This is the configured ``spark.checkpoint.dir``. Where it is unset, a
    single-machine session uses the checkpoint folder it already has, or a
    fresh temporary one; a cluster session fails, because no local folder is
    seen by all executors. Also makes sure that ``checkpoint()`` can be used.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if not current:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
    return sc.getCheckpointDir()


def state_folder(spark: SparkSession, name: str) -> str:
    """A named sub-folder of the shared folder for one job's state."""
    return f"{shared_folder(spark).rstrip('/')}/{name}"
