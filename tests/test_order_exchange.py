"""The published sales table, and orders written to and read from documents."""

import datetime as dt
import glob
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from golden import frame, golden_tables
from orderlens.jobs.order_documents import DocumentsDiffer, import_documents, order_documents, publish_documents
from orderlens.sources.tables import Tables


def test_documents_come_back_unchanged(spark, scratch):
    tables = golden_tables(spark)
    names = {"A": "  Été \"&\" Söhne\n", "B": "é  中文 😀\\", "C": ""}
    customers = frame(spark, "customers", list(names.items()))
    t = Tables.from_frames(spark, {**tables._frames, "customers": customers})
    rows = order_documents(t)
    found = {r["orderID"]: r for r in publish_documents(rows, f"{scratch}/out").collect()}
    assert found == {r["orderID"]: r for r in rows.collect()} and len(found) == 5
    assert found[11]["customer"]["companyName"] == names["A"] and found[12]["customer"]["companyName"] == names["B"]
    assert found[14]["lines"] == [] and found[14]["shipper"] is None
    assert [(line["productID"], line["unitPrice"]) for line in found[10]["lines"]] == [(1, D("10.00")), (2, D("1.00"))]
    files = glob.glob(f"{scratch}/out/orders/*.json")
    assert sum(len(open(file, encoding="utf-8").read().strip("\n").split("\n")) for file in files) == 5
    assert publish_documents(rows, f"{scratch}/out").count() == 5


def test_documents_are_computed_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def counted(order):
        computed.add(1)
        return order

    rows = spark.range(5).select(F.udf(counted, "long")("id").alias("orderID"))
    assert publish_documents(rows, f"{scratch}/out").count() == 5
    assert computed.value == 5


def test_documents_that_lose_something_are_not_published(spark, scratch):
    rows = spark.createDataFrame([(1, [None, "a"])], "id long, tags array<string>").withColumn("at", F.lit("2024-01-01 00:00:00.1234567"))
    assert publish_documents(rows, f"{scratch}/fine").collect() == rows.collect()
    lossy = rows.withColumn("at", F.lit(dt.datetime(2024, 1, 1, 0, 0, 0, 123456)))  # JSON keeps milliseconds
    with pytest.raises(DocumentsDiffer):
        publish_documents(lossy, f"{scratch}/lossy")
    assert not os.path.exists(f"{scratch}/lossy")


def test_import_reads_both_forms_and_sets_broken_texts_aside(spark, scratch):
    texts = [  # made up for this test; the third and fifth are broken on purpose
        '{"orderID": 1, "customerID": "A", "orderDate": "2024-03-01", "lines": [{"productID": 7, "unitPrice": 12.50,'
        ' "quantity": 2, "discount": 0.05}, {"productID": 8}]}',
        '{"orderID": 2, "customerID": "É", "orderDate": {"$date": "2024-03-01T23:59:00Z"},'
        ' "lines": [{"productID": 7, "unitPrice": {"$numberDecimal": "9999999999.99"}, "discount": {"$numberDecimal": "0.10"}}]}',
        '{"orderID": 3, "lines": [{"productID": 7}]', '{"orderID": 4}', "", '{"orderID": 5, "lines": []}']
    found = import_documents(spark.createDataFrame([(text,) for text in texts], "document string"), f"{scratch}/in")
    day = dt.date(2024, 3, 1)
    assert sorted(tuple(r) for r in found["orders"].collect()) == [(1, "A", day), (2, "É", day), (4, None, None), (5, None, None)]
    assert sorted(tuple(r) for r in found["lines"].collect()) == [
        (1, "A", day, 7, D("12.50"), 2, D("0.05")), (1, "A", day, 8, None, None, None),
        (2, "É", day, 7, D("9999999999.99"), None, D("0.10"))]
    assert sorted(r["document"] for r in found["quarantine"].collect()) == sorted([texts[2], texts[4]])
