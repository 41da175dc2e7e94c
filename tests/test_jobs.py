"""The ingest job and the resumable run of all reports."""

import ast
import glob
import os
import shutil
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from orderlens.jobs.ingest import ingest_order_batch
from orderlens.sources.folders import publish
from orderlens.sources.tables import SchemaMismatch
from orderlens.testing import spark_rows


def published(root, name):
    """The published folders called ``name``, with the time each was completed."""
    return {folder: os.path.getmtime(os.path.join(folder, "_SUCCESS"))
            for folder in glob.glob(os.path.join(root, "*", name))}


@pytest.fixture
def own_input(spark, data_dir, scratch):
    """A copy of the small tables that a test may change."""
    folder = os.path.join(scratch, "input")
    shutil.copytree(os.path.join(data_dir, "sf0.001"), folder)
    os.chmod(folder, 0o755)
    return folder


def replace_lines(spark, folder, rows):
    """Put the first ``rows`` order lines in place of the stored table."""
    path = os.path.join(folder, "order_details.parquet")
    table = pq.read_table(path).slice(0, rows)
    os.chmod(path, 0o644)
    pq.write_table(table, path)


def test_ingest_publishes_three_tables_and_rerun_keeps_them(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "curated")
    first = sorted(spark_rows(ingest_order_batch(spark, folder, out)))
    names = ("current_orders", "lines", "quarantine")
    stamps = [published(out, name) for name in names]
    assert [len(found) for found in stamps] == [1, 1, 1]
    second = sorted(spark_rows(ingest_order_batch(spark, folder, out)))
    assert first == second
    assert stamps == [published(out, name) for name in names]
    orders = spark.read.parquet(*stamps[0])
    assert orders.count() == orders.select("orderID").distinct().count()
    lines = spark.read.parquet(os.path.join(folder, "order_details.parquet")).distinct().count()
    assert len(first) + spark.read.parquet(*stamps[2]).count() == lines


@pytest.mark.parametrize("job", [ ingest_order_batch])
def test_jobs_follow_a_changed_input(spark, own_input, job):
    before = job(spark, own_input).count()
    replace_lines(spark, own_input, 300)
    changed = job(spark, own_input)
    assert changed.count() < before
    assert sorted(spark_rows(changed)) == sorted(spark_rows(job(spark, own_input, os.path.join(own_input, "new"))))


def test_failed_write_leaves_no_folder(spark, scratch):
    good = spark.range(5)
    bad = good.select(F.raise_error(F.lit("made to fail by this test")).alias("x"))
    target = os.path.join(scratch, "out", "state")
    with pytest.raises(Exception, match="made to fail"):
        publish({"good": good, "bad": bad}, target)
    assert not os.path.exists(target) and os.listdir(os.path.join(scratch, "out", "_staging")) == []
    assert publish({"good": good}, target) and not publish({"good": good}, target)


def test_ingest_fails_on_a_column_of_the_wrong_type(spark, data_dir, scratch):
    raw = os.path.join(scratch, "raw")
    source = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(os.path.join(source, "order_headers.parquet")).write.parquet(
        os.path.join(raw, "order_headers.parquet"))
    (spark.read.parquet(os.path.join(source, "order_details.parquet"))
     .withColumn("quantity", F.col("quantity").cast("string"))
     .write.parquet(os.path.join(raw, "order_details.parquet")))
    with pytest.raises(SchemaMismatch):
        ingest_order_batch(spark, raw, os.path.join(scratch, "out"))


RUN = """
import sys
from orderlens.jobs.report_run import report_batch_run
from orderlens.session import build_session
spark = build_session(master="local[2]", conf={"spark.checkpoint.dir": sys.argv[2], "spark.sql.shuffle.partitions": "4"})
print("ROWS", sorted(map(tuple, report_batch_run(spark, sys.argv[1]).collect())))
"""
