"""Queries without one exact answer, checked against brute-force versions."""

import bisect
import math
import os
from collections import defaultdict
from datetime import date

import pytest

from golden import golden_tables

from orderlens.plans import approx, forecast
from orderlens.plans import sales
from orderlens.plans.facts import CURRENT_ORDERS_SQL, LINES_SQL, ORDER_TOTALS_SQL, with_ctes
from orderlens.plans.sales import REGION_MONTHLY_SALES_SQL
from orderlens.testing import duckdb_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_five_percent(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = {(r[0], r[1]): r[2] for r in spark_rows(approx.approx_distinct_customers_by_month(spark, path))}
    _, exact = duckdb_rows(path, with_ctes(CURRENT_ORDERS_SQL, body="""
        SELECT year(orderDate), month(orderDate), count(DISTINCT customerID)
        FROM current_orders WHERE orderDate IS NOT NULL GROUP BY 1, 2"""))
    assert set(got) == {(y, m) for y, m, _ in exact}
    for year, month, count in exact:
        assert abs(got[(year, month)] - count) <= 0.05 * count


@pytest.mark.parametrize("folder", FOLDERS)
def test_line_value_quantiles_within_one_percent_of_rank(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = spark_rows(approx.approx_line_value_quantiles(spark, path))
    _, rows = duckdb_rows(path, with_ctes(LINES_SQL, body="""
        SELECT p.categoryID, l.gross::DOUBLE FROM valued_lines l
        JOIN products p ON p.productID = l.productID
        WHERE l.gross IS NOT NULL AND p.categoryID IS NOT NULL"""))
    values = defaultdict(list)
    for category, value in rows:
        values[category].append(value)
    assert {r[0] for r in got} == set(values)
    for category, count, p50, p90 in got:
        ordered = sorted(values[category])
        assert count == len(ordered)
        for q, value in ((0.5, p50), (0.9, p90)):
            lo = bisect.bisect_left(ordered, value)
            hi = bisect.bisect_right(ordered, value) - 1
            target = q * count
            slack = 0.01 * count + 1
            assert lo <= hi, "estimate must be one of the values"
            assert lo - slack <= target <= hi + slack


HELD_BACK = [date(2022, 12, 1), date(2023, 1, 1), date(2023, 12, 1), date(2024, 1, 1)]


def month_before(month):
    return date(month.year - (month.month == 1), (month.month - 2) % 12 + 1, 1)


def test_region_forecast_beats_the_year_before(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    actual = {(region, year, month): float(total or 0)
              for region, year, month, total in duckdb_rows(path, REGION_MONTHLY_SALES_SQL)[1]}
    error = error_of_year_before = 0
    for month in HELD_BACK:
        for row in forecast.monthly_sales_forecast(spark, path, horizon=1, until=month_before(month)).collect():
            assert (row["year"], row["month"]) == (month.year, month.month)
            sold = actual[row["salesRegion"], month.year, month.month]
            error += abs(row["forecast_sales"] - sold)
            error_of_year_before += abs(actual[row["salesRegion"], month.year - 1, month.month] - sold)
    assert error < 0.9 * error_of_year_before


def test_demand_forecast_beats_the_year_before(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    units = {(year, month): total for year, month, total in duckdb_rows(path, with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, body="""
        SELECT year(o.orderDate), month(o.orderDate), sum(l.quantity)
        FROM valued_lines l JOIN current_orders o ON o.orderID = l.orderID
        JOIN products p ON p.productID = l.productID AND p.discontinued IS DISTINCT FROM true
        WHERE o.orderDate IS NOT NULL GROUP BY 1, 2"""))[1]}
    error = error_of_year_before = 0
    for month in HELD_BACK:
        rows = forecast.product_demand_forecast(spark, path, until=month_before(month)).collect()
        assert all(row["suggested_reorder_level"] == math.ceil(1.2 * row["forecast_units"]) for row in rows)
        sold = float(units[month.year, month.month])
        error += abs(sum(row["forecast_units"] for row in rows) - sold)
        error_of_year_before += abs(float(units[month.year - 1, month.month]) - sold)
    assert error < 0.8 * error_of_year_before


def test_regions_are_forecast_from_the_same_month(spark):
    tables = golden_tables(spark)
    rows = forecast.monthly_sales_forecast(tables, horizon=2).collect()
    assert len({row["salesRegion"] for row in rows}) == 2
    assert {(row["year"], row["month"]) for row in rows} == {(2021, 4), (2021, 5)}  # the last order, of no region, is of March


@pytest.mark.parametrize("folder", FOLDERS)
def test_rfm_scores_follow_exact_quintiles(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = {r[0]: r for r in spark_rows(sales.customer_rfm_segments(spark, path))}
    _, rows = duckdb_rows(path, with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, ORDER_TOTALS_SQL, body="""
        SELECT o.customerID, max(o.orderDate),
               (SELECT max(orderDate) FROM current_orders) - max(o.orderDate),
               count(*), coalesce(sum(ot.gross), 0)
        FROM current_orders o LEFT JOIN order_totals ot ON ot.orderID = o.orderID
        WHERE o.orderDate IS NOT NULL GROUP BY o.customerID"""))
    assert set(got) == {r[0] for r in rows}
    for customer, last, recency, frequency, monetary in rows:
        assert got[customer][1:5] == (last, recency, frequency, monetary)

    def cuts(values):
        ordered = sorted(float(v) for v in values)
        return [ordered[max(0, math.ceil(q * len(ordered)) - 1)] for q in (0.2, 0.4, 0.6, 0.8)]

    measures = {name: cuts([r[i] for r in rows]) for name, i in
                (("recency", 2), ("frequency", 3), ("monetary", 4))}
    for customer, _, recency, frequency, monetary in rows:
        above = {name: sum(c < float(v) for c in measures[name]) for name, v in
                 (("recency", recency), ("frequency", frequency), ("monetary", monetary))}
        assert got[customer][5:] == (5 - above["recency"], 1 + above["frequency"],
                                     1 + above["monetary"])
