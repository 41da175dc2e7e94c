"""The incremental order store and the streaming jobs against batch reports.

The golden orders and lines arrive in three batches: a line before its
header, a line sent twice, an order whose later version moves it from
customer B to A, the old version of that order arriving again after the new
one, and a line whose order never arrives.
"""

import contextlib
import datetime as dt
import io
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from golden import ROWS, T0, T1, frame, golden_tables
from orderlens.jobs import order_results
from orderlens.jobs.missing_lines import ARRIVED, WRITTEN, MissingLines
from orderlens.jobs.order_store import ALERTS, OrderStore
from orderlens.sources import batch_store
from orderlens.sources.schemas import ORDER_HEADERS
from orderlens.sources.tables import conform
from orderlens.testing import compare_rows, spark_rows

HEADERS = {row[0] if row[0] != 11 else (11, row[5]): row for row in ROWS["order_headers"][1]}
LINES = {(row[0], row[1]): row for row in ROWS["order_details"][1][:5]}
ORPHAN = (99, 1, D("5.00"), 1, D("0.00"))

BATCHES = [
    ([HEADERS[(11, T0)]], [LINES[(10, 1)], LINES[(11, 3)]]),
    ([HEADERS[10], HEADERS[12], HEADERS[(11, T1)]], [LINES[(10, 2)], LINES[(12, 1)]]),
    ([HEADERS[(11, T0)], HEADERS[13], HEADERS[14]], [LINES[(10, 2)], LINES[(13, 2)], ORPHAN]),
]


@pytest.fixture(scope="module")
def golden(spark):
    return golden_tables(spark)


def _same(a, b):
    assert compare_rows(spark_rows(a), spark_rows(b)) == []


def test_late_alerts_once_per_order(spark, tmp_path):
    def header(order, shipped, updated):
        return (order, "A", 1, dt.date(2024, 1, 1), dt.date(2024, 1, 10), shipped, 1, updated)

    columns = ["orderID", "customerID", "employeeID", "orderDate", "requiredDate",
               "shippedDate", "shipVia", "updatedAt"]
    def batch(rows):
        schema = type(ORDER_HEADERS)([ORDER_HEADERS[c] for c in columns])
        return conform(spark.createDataFrame(rows, schema), ORDER_HEADERS)

    store = OrderStore(spark, str(tmp_path / "alerts"), alerts=True)
    store.apply(0, batch([header(20, None, T0), header(21, dt.date(2024, 1, 9), T0)]), None)
    store.apply(1, batch([header(20, dt.date(2024, 1, 13), T1), header(22, dt.date(2024, 1, 11), T0)]), None)
    store.apply(2, batch([header(20, None, T0), header(22, dt.date(2024, 1, 11), T0)]), None)
    rows = sorted(spark_rows(order_results.late_shipment_alerts(store)))
    assert rows == [(20, 1, dt.date(2024, 1, 10), dt.date(2024, 1, 13), 3),
                    (22, 1, dt.date(2024, 1, 10), dt.date(2024, 1, 11), 1)]
    assert store.store.read("alerts", ALERTS).count() == 2


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_header_rows_are_stored_as_they_came(spark, scratch):
    store = OrderStore(spark, scratch)
    store.apply(0, frame(spark, "order_headers", [HEADERS[(11, T0)], HEADERS[(11, T1)]]), None)
    assert store._read("orders", ORDER_HEADERS).count() == 2
    assert [(row["customerID"], row["updatedAt"]) for row in store.current_orders().collect()] == [("A", T1)]


def test_many_batches_leave_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(batch_store, "FOLDERS", 3)
    store = MissingLines(spark, scratch)
    for number in range(28):
        headers = frame(spark, "order_headers", [(number % 9, "A", 1, None, None, dt.datetime(2024, 1, 1 + number))])
        assert store.apply(number, headers, None)
    reopened = MissingLines(spark, scratch)
    assert sorted(c.level for c in reopened.store.live()) == [0, 3] and len(reopened.store.replaced()) == 27 + 9 + 3
    assert not reopened.apply(5, None, None) and reopened.store.batches_applied() == 28
    stopped = reopened.store.begin_merge(reopened.store.live())
    stopped.write("written", reopened.store.read("written", WRITTEN).limit(0))  # never committed
    found = {(row["orderID"], row["written_at"].day) for row in MissingLines(spark, scratch).alerts().collect()}
    assert found == {(order, 1 + order) for order in range(9)}


def test_late_rows_withdraw_alerts(spark, scratch):
    store = MissingLines(spark, scratch)
    order = [(1, "A", 1, None, None, dt.datetime(2024, 1, 10)), (2, "B", 1, None, None, dt.datetime(2024, 1, 30))]
    arrived = spark.createDataFrame([(1, dt.datetime(2024, 1, 18))], ARRIVED)
    store.apply(0, frame(spark, "order_headers", order), arrived)
    assert [row["orderID"] for row in store.alerts().collect()] == [1]
    store.apply(1, None, arrived.withColumn("arrived_at", F.lit(dt.datetime(2024, 1, 17))))
    assert store.alerts().count() == 0
    store.apply(2, frame(spark, "order_headers", [(1, "C", 1, None, None, dt.datetime(2024, 1, 9))]), None)
    assert [tuple(row) for row in store.alerts().collect()] == [(1, "C", dt.datetime(2024, 1, 9))]
    assert store.alerts(days=8).count() == 0
