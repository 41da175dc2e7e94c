"""Structured Streaming over arriving order headers and order lines.

Header and line files land in two folders. Both are read as file streams with
their declared schemas and merged into one stream, so every micro-batch
carries the headers and lines that arrived together. ``foreachBatch`` hands
each micro-batch to an ``OrderStore``, which folds it into the stored tables
and commits it under the micro-batch's id.

Restarts are exactly-once end to end: the stream's checkpoint records which
files each micro-batch read, and the store refuses a batch id it has already
committed, so a micro-batch replayed after a crash between the store's commit
and the stream's own commit changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.jobs.missing_lines import MissingLines
from orderlens.jobs.order_store import OrderStore
from orderlens.sources.schemas import ORDER_DETAILS, ORDER_HEADERS


def _read(spark: SparkSession, folder: str, schema, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def arrivals(spark: SparkSession, headers_dir: str | None, lines_dir: str | None,
             files_per_batch: int = 1, line_type: StructType = ORDER_DETAILS,
             header_type: StructType = ORDER_HEADERS) -> DataFrame:
    """One stream of ``header`` and ``line`` structs; exactly one is set per row."""
    parts = []
    if headers_dir:
        h = _read(spark, headers_dir, header_type, files_per_batch)
        parts.append(h.select(F.struct(*h.columns).alias("header"),
                              F.lit(None).cast(line_type).alias("line")))
    if lines_dir:
        lines = _read(spark, lines_dir, line_type, files_per_batch)
        parts.append(lines.select(F.lit(None).cast(header_type).alias("header"),
                                  F.struct(*lines.columns).alias("line")))
    if not parts:
        raise ValueError("give a headers folder, a lines folder or both")
    stream = parts[0]
    for part in parts[1:]:
        stream = stream.unionByName(part)
    return stream


def start_order_stream(store: OrderStore | MissingLines, checkpoint: str, headers_dir: str | None = None,
                       lines_dir: str | None = None, files_per_batch: int = 1,
                       available_now: bool = True, name: str | None = None,
                       line_type: StructType = ORDER_DETAILS, header_type: StructType = ORDER_HEADERS) -> StreamingQuery:
    """Start folding arriving files into ``store``.

    Only the columns of ``line_type`` are read of lines, and those of ``header_type`` of headers.

    With ``available_now`` the query processes every file present at start,
    ``files_per_batch`` per source and micro-batch, and then stops; otherwise
    it keeps running and picks up new files as they land.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        headers = batch.where(F.col("header").isNotNull()).select("header.*")
        lines = batch.where(F.col("line").isNotNull()).select("line.*").persist()  # headers are read only once
        try:
            store.apply(batch_id, headers if headers_dir else None, lines if lines_dir else None)
        finally:
            lines.unpersist()

    writer = (arrivals(store.spark, headers_dir, lines_dir, files_per_batch, line_type, header_type)
              .writeStream.foreachBatch(fold)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
