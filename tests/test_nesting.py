"""Nested lookups and unwinding agree with the flat joins they stand for."""

from orderlens.operators.nesting import first_element
from orderlens.testing import spark_rows


def test_first_element_of_empty_array_is_null(spark):
    df = spark.createDataFrame([([],), ([3, 4],)], "a array<int>")
    assert sorted(spark_rows(df.select(first_element("a"))), key=str) == [(3,), (None,)]
