"""Intermediate tables that outlive the executors that wrote them."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import state_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet to the shared folder and return them read back.

    Later steps then neither repeat the work nor depend on one executor's
    disk. The table is removed when the Python process ends.
    """
    spark = rows.sparkSession
    path = f"{state_folder(spark, 'intermediate')}/{name}-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def slim_copy(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow table in the shared folder and return it."""
    state_folder(rows.sparkSession, "")
    return rows.checkpoint()


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)
