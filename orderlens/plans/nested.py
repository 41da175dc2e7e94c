"""Document-shaped views: orders carrying their lines, customers carrying
their orders, and flattening such arrays back into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.nesting import first_element, nest, unwind
from orderlens.operators.skew import spread_join
from orderlens.plans import reports
from orderlens.plans.facts import CURRENT_ORDERS_SQL, LINES_SQL, current_orders, lines, with_ctes
from orderlens.sources.tables import Tables, report


@report
def orders_with_lines(t: Tables) -> DataFrame:
    """Each current order with the array of its lines sorted by productID.

    An order without lines carries an empty array; lines of orders without
    a header appear nowhere.
    """
    return reports.orders_with_lines(t)


ORDERS_WITH_LINES_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, body="""
SELECT o.orderID, o.customerID, o.orderDate,
       coalesce(list({'productID': l.productID, 'unitPrice': l.unitPrice,
                      'quantity': l.quantity, 'discount': l.discount} ORDER BY l.productID)
                FILTER (WHERE l.productID IS NOT NULL), []) AS lines
FROM current_orders o LEFT JOIN lines l ON l.orderID = o.orderID
GROUP BY o.orderID, o.customerID, o.orderDate""")


@report
def customer_orders_nested(t: Tables) -> DataFrame:
    """Each customer with the array of their current orders sorted by orderID.

    One customer's array holds all their orders, so its size is that of the
    busiest customer's history.
    """
    orders = current_orders(t).select("orderID", "customerID", "orderDate", "shipVia")
    return nest(t.customers.select("customerID", "companyName"), orders, "customerID",
                ["orderID", "orderDate", "shipVia"], "orders", sort_by=["orderID"])


CUSTOMER_ORDERS_NESTED_SQL = with_ctes(CURRENT_ORDERS_SQL, body="""
SELECT c.customerID, c.companyName,
       coalesce(list({'orderID': o.orderID, 'orderDate': o.orderDate, 'shipVia': o.shipVia}
                     ORDER BY o.orderID) FILTER (WHERE o.orderID IS NOT NULL), []) AS orders
FROM customers c LEFT JOIN current_orders o ON o.customerID = c.customerID
GROUP BY c.customerID, c.companyName""")


def unwind_lines(orders: DataFrame) -> DataFrame:
    """Flatten orders carrying ``lines`` arrays to one row per line.

    An order whose array is empty or NULL keeps one row with NULL line fields.
    """
    flat = unwind(orders.select("orderID", "customerID", "lines"), "lines", keep_empty=True)
    return flat.select("orderID", "customerID", "productID", "unitPrice", "quantity", "discount")


@report
def unwind_order_lines(t: Tables) -> DataFrame:
    """The nested orders of ``orders_with_lines`` flattened back to line rows."""
    return unwind_lines(reports.orders_with_lines(t))


UNWIND_ORDER_LINES_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, body="""
SELECT o.orderID, o.customerID, l.productID, l.unitPrice, l.quantity, l.discount
FROM current_orders o LEFT JOIN lines l ON l.orderID = o.orderID""")


@report
def packing_slip_lines(t: Tables) -> DataFrame:
    """One row per item of every order that has lines, to print packing slips.

    Orders carry their lines as an array, from which each slip takes the first
    product and the list of all products. Orders with an empty array give no row.
    """
    headers = current_orders(t).select("orderID", "shipName")
    orders = nest(headers, lines(t), "orderID", ["productID", "quantity"], "lines", sort_by=["productID"])
    items = unwind(orders.select("orderID", "shipName", first_element("lines")["productID"].alias("first_productID"),
                                 F.col("lines.productID").alias("order_productIDs"), "lines"), "lines")
    known = t.order_details.select("productID").distinct().join(
        t.products.select("productID", "productName"), "productID", "left")
    return spread_join(items, known, "productID", spread_by="orderID").select(
        "orderID", "productID", "shipName", "productName", "quantity", "first_productID", "order_productIDs")


PACKING_SLIP_LINES_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, """products_of AS (
  SELECT orderID, list(productID ORDER BY productID) AS ids FROM lines GROUP BY orderID
)""", body="""
SELECT o.orderID, l.productID, o.shipName, p.productName, l.quantity, s.ids[1] AS first_productID, s.ids AS order_productIDs
FROM current_orders o JOIN lines l ON l.orderID = o.orderID JOIN products_of s ON s.orderID = o.orderID
LEFT JOIN products p ON p.productID = l.productID""")
