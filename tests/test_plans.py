"""Physical plans: no Python evaluation, no pair-producing joins, pushdown reaches the scan."""

import contextlib
import io
import os

import pytest
from orderlens.operators.skew import spread_join
from orderlens.plans import quality
from orderlens.sources import tables
from orderlens.testing import compare_rows, spark_rows

WRITES = {"ingest_order_batch", "report_batch_run"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_repeated_lookup_rows_stay_off_the_driver(spark):
    rows = spark.range(10).selectExpr("id", "id % 3 AS key")
    joined = spread_join(rows, spark.range(3).toDF("key"), "key", spread_by="id")
    assert "Broadcast" not in plan_text(joined)
    assert joined.count() == 10


def test_large_tables_are_validated_by_more_tasks(spark, data_dir, monkeypatch):
    """With a small limit for a task, the tables count as large."""
    folder = os.path.join(data_dir, "sf0.001")
    expected = spark_rows(quality.quarantine_invalid_lines(spark, folder))
    monkeypatch.setattr(tables, "TASK_BYTES", 1000)
    invalid = quality.quarantine_invalid_lines(spark, folder)
    assert "REPARTITION_BY_NUM" in plan_text(invalid)
    assert compare_rows(spark_rows(invalid), expected) == []
