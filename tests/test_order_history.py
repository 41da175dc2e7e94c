"""The history of orders, for header rows that come in any order and more than once."""

import contextlib
import datetime as dt
import io
import itertools

import pytest
from pyspark.sql import functions as F

from golden import frame
from orderlens.jobs.order_history import OrderHistory


def day(number):
    return dt.datetime(2024, 1, number)


def version(order, customer, number):
    return (order, customer, 1, None, None, day(number))


FIRST, SECOND, THIRD, OTHER = version(1, "A", 1), version(1, "B", 5), version(1, "C", 9), version(2, "A", 3)
EXPECTED = {(1, 1, day(1), day(5), False, "A"), (1, 2, day(5), day(9), False, "B"), (1, 3, day(9), None, True, "C"),
            (2, 1, day(3), None, True, "A")}


def rows(found):
    return sorted((r["orderID"], r["version"], r["valid_from"], r["valid_to"], r["is_current"], r["customerID"])
                  for r in found.collect())


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_same_history_in_any_order(spark, scratch, order):
    batches = [[FIRST, OTHER], [SECOND, FIRST], [THIRD, THIRD]]
    history = OrderHistory(spark, scratch)
    for number in order:
        assert history.apply(number, frame(spark, "order_headers", batches[number]))
    assert set(rows(history.history())) == EXPECTED and len(rows(history.history())) == 4


def test_restart_and_repeated_rows_change_nothing(spark, scratch):
    OrderHistory(spark, scratch).apply(0, frame(spark, "order_headers", [THIRD, FIRST, OTHER]))
    stopped = OrderHistory(spark, scratch).store.begin(1)
    stopped.write("history", frame(spark, "order_headers", [SECOND]))  # a batch that never got committed
    history = OrderHistory(spark, scratch)
    assert len(rows(history.history())) == 3
    assert history.apply(1, frame(spark, "order_headers", [SECOND]))
    assert not history.apply(1, frame(spark, "order_headers", [SECOND]))
    assert history.apply(2, frame(spark, "order_headers", [FIRST, SECOND, THIRD, OTHER]))
    assert set(rows(history.history())) == EXPECTED and len(rows(history.history())) == 4


def test_orders_as_of_a_moment(spark, scratch):
    history = OrderHistory(spark, scratch)
    history.apply(0, frame(spark, "order_headers", [FIRST, SECOND, THIRD, OTHER]))
    for number, expected in ((1, {(1, "A")}), (4, {(1, "A"), (2, "A")}), (5, {(1, "B"), (2, "A")}), (20, {(1, "C"), (2, "A")})):
        assert {(r["orderID"], r["customerID"]) for r in history.as_of(day(number)).collect()} == expected
    assert history.as_of(dt.datetime(2023, 1, 1)).count() == 0


def test_a_batch_reads_stored_orders_in_its_range(spark, scratch):
    history = OrderHistory(spark, scratch)
    history.apply(0, frame(spark, "order_headers", [FIRST, OTHER]))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        history._latest(orders=F.col("orderID").between(2, 7)).explain()
    assert "GreaterThanOrEqual(orderID,2), LessThanOrEqual(orderID,7)" in out.getvalue()
