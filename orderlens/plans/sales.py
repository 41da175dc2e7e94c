"""Sales breakdowns by order, month, product, category, supplier, customer,
country, region and employee.

Every breakdown sums the per-order totals of ``facts`` (or per-product sums)
before it joins a dimension, so a hot customer or product only ever weighs on
a partial aggregate, never on a join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import GROSS_SUM, NET_SUM
from orderlens.operators.ranking import global_rank, top_k, top_k_per_group
from orderlens.plans.facts import (
    CURRENT_ORDERS_SQL,
    LINES_SQL,
    ORDER_TOTALS_SQL,
    current_order_totals,
    current_orders,
    order_totals,
    product_totals,
    valued_lines,
    with_ctes,
)
from orderlens.plans.reports import employee_regions
from orderlens.session import shared_folder
from orderlens.sources.tables import Tables, report


def _zero(col: str, dtype) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast(dtype)


def _orders_with_totals(t: Tables, *header_cols: str) -> DataFrame:
    """Every current order (with or without lines) and its totals, NULL if none."""
    headers = current_orders(t).select("orderID", *header_cols)
    return headers.join(order_totals(t), "orderID", "left")


@report
def order_totals_report(t: Tables) -> DataFrame:
    """Every current order with the gross total of its lines (NULL without lines)."""
    return _orders_with_totals(t, "orderDate", "customerID").select(
        "orderID", "orderDate", "customerID",
        F.col("gross").cast(GROSS_SUM).alias("total_order_value"))


ORDER_TOTALS_REPORT_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, ORDER_TOTALS_SQL, body="""
SELECT o.orderID, o.orderDate, o.customerID, ot.gross::DECIMAL(38,2) AS total_order_value
FROM current_orders o LEFT JOIN order_totals ot ON ot.orderID = o.orderID""")


@report
def salesperson_ranking(t: Tables) -> DataFrame:
    """Every employee with order count, gross and net sales, ranked by net sales."""
    per_employee = (_orders_with_totals(t, "employeeID")
                    .where(F.col("employeeID").isNotNull())
                    .groupBy("employeeID")
                    .agg(F.count(F.lit(1)).alias("order_count"),
                         F.sum("gross").alias("gross"), F.sum("net").alias("net")))
    rows = (t.employees.select("employeeID", "lastName", "firstName")
            .join(per_employee, "employeeID", "left")
            .select("employeeID", "lastName", "firstName",
                    _zero("order_count", "bigint").alias("order_count"),
                    _zero("gross", GROSS_SUM).alias("total_gross"),
                    _zero("net", NET_SUM).alias("total_sales")))
    return global_rank(rows, [F.desc("total_sales"), F.asc("employeeID")])


SALESPERSON_RANKING_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, ORDER_TOTALS_SQL, body="""
SELECT *, row_number() OVER (ORDER BY total_sales DESC, employeeID)::INTEGER AS rank FROM (
  SELECT e.employeeID, e.lastName, e.firstName, count(o.orderID)::BIGINT AS order_count,
         coalesce(sum(ot.gross), 0)::DECIMAL(38,2) AS total_gross,
         coalesce(sum(ot.net), 0)::DECIMAL(38,4) AS total_sales
  FROM employees e LEFT JOIN current_orders o ON o.employeeID = e.employeeID
  LEFT JOIN order_totals ot ON ot.orderID = o.orderID
  GROUP BY e.employeeID, e.lastName, e.firstName)""")


@report
def monthly_sales(t: Tables) -> DataFrame:
    """Orders, gross and net sales per calendar month of each year."""
    dated = _orders_with_totals(t, "orderDate").where(F.col("orderDate").isNotNull())
    return (dated.groupBy(F.year("orderDate").alias("year"), F.month("orderDate").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("gross").alias("gross"), F.sum("net").alias("net"))
            .select("year", "month", "order_count",
                    _zero("gross", GROSS_SUM).alias("total_gross"),
                    _zero("net", NET_SUM).alias("total_sales")))


MONTHLY_SALES_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, ORDER_TOTALS_SQL, body="""
SELECT year(o.orderDate)::INTEGER AS year, month(o.orderDate)::INTEGER AS month,
       count(*)::BIGINT AS order_count,
       coalesce(sum(ot.gross), 0)::DECIMAL(38,2) AS total_gross,
       coalesce(sum(ot.net), 0)::DECIMAL(38,4) AS total_sales
FROM current_orders o LEFT JOIN order_totals ot ON ot.orderID = o.orderID
WHERE o.orderDate IS NOT NULL
GROUP BY 1, 2""")


@report
def category_sales(t: Tables) -> DataFrame:
    """Net sales and units per product category, every category included."""
    per_category = (product_totals(t)
                    .join(t.products.select("productID", "categoryID"), "productID")
                    .groupBy("categoryID")
                    .agg(F.sum("quantity").alias("units"), F.sum("net").alias("net")))
    return (t.lookup("categories").select("categoryID", "categoryName")
            .join(per_category, "categoryID", "left")
            .select("categoryID", "categoryName",
                    _zero("units", "bigint").alias("total_quantity"),
                    _zero("net", NET_SUM).alias("total_sales")))


CATEGORY_SALES_SQL = with_ctes(LINES_SQL, body="""
SELECT c.categoryID, c.categoryName,
       coalesce(sum(l.quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(l.net), 0)::DECIMAL(38,4) AS total_sales
FROM categories c
LEFT JOIN products p ON p.categoryID = c.categoryID
LEFT JOIN valued_lines l ON l.productID = p.productID
GROUP BY c.categoryID, c.categoryName""")


@report
def supplier_sales(t: Tables) -> DataFrame:
    """Net sales and product count per supplier, every supplier included."""
    products = t.products.select("productID", "supplierID").where(F.col("supplierID").isNotNull())
    per_supplier = (products.join(product_totals(t).select("productID", "net"), "productID", "left")
                    .groupBy("supplierID")
                    .agg(F.count(F.lit(1)).alias("product_count"), F.sum("net").alias("net")))
    return (t.suppliers.select("supplierID", "companyName")
            .join(per_supplier, "supplierID", "left")
            .select("supplierID", "companyName",
                    _zero("product_count", "bigint").alias("product_count"),
                    _zero("net", NET_SUM).alias("total_sales")))


SUPPLIER_SALES_SQL = with_ctes(LINES_SQL, body="""
SELECT s.supplierID, s.companyName,
       (SELECT count(*) FROM products p2 WHERE p2.supplierID = s.supplierID)::BIGINT AS product_count,
       coalesce(sum(l.net), 0)::DECIMAL(38,4) AS total_sales
FROM suppliers s
LEFT JOIN products p ON p.supplierID = s.supplierID
LEFT JOIN valued_lines l ON l.productID = p.productID
GROUP BY s.supplierID, s.companyName""")


@report
def discount_impact_by_product(t: Tables) -> DataFrame:
    """Per product: gross, net, the value given away as discount, discounted lines.

    Only lines with quantity, price and discount all known count.
    """
    complete = valued_lines(t).where(F.col("quantity").isNotNull() & F.col("unitPrice").isNotNull()
                                     & F.col("discount").isNotNull())
    per_product = complete.groupBy("productID").agg(
        F.sum("gross").cast(GROSS_SUM).alias("total_gross"),
        F.sum("net").cast(NET_SUM).alias("total_sales"),
        F.count(F.when(F.col("discount") > 0, True)).alias("discounted_lines"))
    return (per_product.join(t.products.select("productID", "productName"), "productID")
            .select("productID", "productName", "total_gross", "total_sales",
                    (F.col("total_gross") - F.col("total_sales")).cast(NET_SUM).alias("discount_value"),
                    "discounted_lines"))


DISCOUNT_IMPACT_BY_PRODUCT_SQL = with_ctes(LINES_SQL, body="""
SELECT p.productID, p.productName, sum(l.gross)::DECIMAL(38,2) AS total_gross,
       sum(l.net)::DECIMAL(38,4) AS total_sales,
       (sum(l.gross) - sum(l.net))::DECIMAL(38,4) AS discount_value,
       count(*) FILTER (WHERE l.discount > 0)::BIGINT AS discounted_lines
FROM valued_lines l JOIN products p ON p.productID = l.productID
WHERE l.quantity IS NOT NULL AND l.unitPrice IS NOT NULL AND l.discount IS NOT NULL
GROUP BY p.productID, p.productName""")


@report
def product_sales_ranking(t: Tables) -> DataFrame:
    """Every product with units, gross and net sales, ranked by net sales."""
    rows = (t.products.select("productID", "productName")
            .join(product_totals(t), "productID", "left")
            .select("productID", "productName",
                    F.col("quantity").cast("bigint").alias("total_quantity"),
                    F.col("gross").cast(GROSS_SUM).alias("total_gross"),
                    F.col("net").cast(NET_SUM).alias("total_sales")))
    return global_rank(rows, [F.desc_nulls_last("total_sales"), F.asc("productID")])


PRODUCT_SALES_RANKING_SQL = with_ctes(LINES_SQL, body="""
SELECT *, row_number() OVER (ORDER BY total_sales DESC NULLS LAST, productID)::INTEGER AS rank
FROM (SELECT p.productID, p.productName, sum(l.quantity)::BIGINT AS total_quantity,
             sum(l.gross)::DECIMAL(38,2) AS total_gross, sum(l.net)::DECIMAL(38,4) AS total_sales
      FROM products p LEFT JOIN valued_lines l ON l.productID = p.productID
      GROUP BY p.productID, p.productName)""")


@report
def sales_by_ship_country(t: Tables) -> DataFrame:
    """Orders and net sales per shipment destination country (NULL its own group)."""
    return (_orders_with_totals(t, "shipCountry").groupBy("shipCountry")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("net").alias("net"))
            .select("shipCountry", "order_count", _zero("net", NET_SUM).alias("total_sales")))


SALES_BY_SHIP_COUNTRY_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, ORDER_TOTALS_SQL, body="""
SELECT o.shipCountry, count(*)::BIGINT AS order_count,
       coalesce(sum(ot.net), 0)::DECIMAL(38,4) AS total_sales
FROM current_orders o LEFT JOIN order_totals ot ON ot.orderID = o.orderID
GROUP BY o.shipCountry""")


@report
def region_monthly_sales(t: Tables) -> DataFrame:
    """Net sales per sales region and calendar month of each year.

    Sales are summed per (employee, year, month) before the employee's
    regions are attached; each line counts once in every region of the
    employee who took the order.
    """
    per_employee_month = (current_order_totals(t, "employeeID", "orderDate")
                          .where(F.col("orderDate").isNotNull())
                          .groupBy("employeeID", F.year("orderDate").alias("year"),
                                   F.month("orderDate").alias("month"))
                          .agg(F.sum("net").alias("net")))
    regions = employee_regions(t, existing_only=False).select("employeeID", "salesRegion").distinct()
    return (per_employee_month.join(regions, "employeeID")
            .groupBy("salesRegion", "year", "month")
            .agg(F.sum("net").cast(NET_SUM).alias("total_sales")))


REGION_MONTHLY_SALES_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, body="""
SELECT r.salesRegion, year(o.orderDate)::INTEGER AS year, month(o.orderDate)::INTEGER AS month,
       sum(l.net)::DECIMAL(38,4) AS total_sales
FROM valued_lines l JOIN current_orders o ON o.orderID = l.orderID
JOIN (SELECT DISTINCT et.employeeID, rg.regionDescription AS salesRegion
      FROM employee_territories et
      JOIN territories t ON t.territoryID = et.territoryID
      JOIN regions rg ON rg.regionID = t.regionID) r ON r.employeeID = o.employeeID
WHERE o.orderDate IS NOT NULL
GROUP BY 1, 2, 3""")


@report
def customer_yearly_sales(t: Tables) -> DataFrame:
    """Orders and gross sales per customer and calendar year."""
    dated = _orders_with_totals(t, "customerID", "orderDate").where(F.col("orderDate").isNotNull())
    return (dated.groupBy("customerID", F.year("orderDate").alias("year"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("gross").alias("gross"))
            .join(t.customers.select("customerID"), "customerID")  # unlike a semi-join, stays above the grouping
            .select("customerID", "year", "order_count",
                    _zero("gross", GROSS_SUM).alias("total_sales")))


CUSTOMER_YEARLY_SALES_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, ORDER_TOTALS_SQL, body="""
SELECT o.customerID, year(o.orderDate)::INTEGER AS year, count(*)::BIGINT AS order_count,
       coalesce(sum(ot.gross), 0)::DECIMAL(38,2) AS total_sales
FROM current_orders o LEFT JOIN order_totals ot ON ot.orderID = o.orderID
WHERE o.orderDate IS NOT NULL AND o.customerID IN (SELECT customerID FROM customers)
GROUP BY 1, 2""")


def _customer_gross(t: Tables) -> DataFrame:
    """Per customerID of current orders with lines: the gross sum (may be NULL)."""
    return (current_order_totals(t, "customerID")
            .groupBy("customerID").agg(F.sum("gross").alias("gross")))


@report
def top_customers(t: Tables, k: int = 10) -> DataFrame:
    """The k customers with the highest gross sales, ranked 1..k."""
    named = (_customer_gross(t).where(F.col("gross").isNotNull())
             .join(t.customers.select("customerID", "companyName"), "customerID")
             .select("customerID", "companyName",
                     F.col("gross").cast(GROSS_SUM).alias("total_sales")))
    best = top_k(named, [F.desc("total_sales"), F.asc("customerID")], k)
    # At most k rows remain, so numbering them in one window is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("total_sales"), F.asc("customerID")))
    return best.select(rank.cast("int").alias("rank"), "customerID", "companyName", "total_sales")


TOP_CUSTOMERS_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, body="""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_sales DESC, customerID)::INTEGER AS rank,
         customerID, companyName, total_sales
  FROM (SELECT c.customerID, c.companyName, sum(l.gross)::DECIMAL(38,2) AS total_sales
        FROM customers c JOIN current_orders o ON o.customerID = c.customerID
        JOIN valued_lines l ON l.orderID = o.orderID
        GROUP BY c.customerID, c.companyName HAVING sum(l.gross) IS NOT NULL))
WHERE rank <= 10""")


@report
def top_customers_by_country(t: Tables, k: int = 3) -> DataFrame:
    """The k customers with the highest positive gross sales in each country."""
    named = (_customer_gross(t).where(F.col("gross") > 0)
             .join(t.customers.select("customerID", "companyName", "country"), "customerID")
             .select("country", "customerID", "companyName",
                     F.col("gross").cast(GROSS_SUM).alias("total_sales")))
    ranked = top_k_per_group(named, ["country"], [F.desc("total_sales"), F.asc("customerID")], k)
    return ranked.select("country", F.col("rank").cast("int").alias("rank"),
                         "customerID", "companyName", "total_sales")


TOP_CUSTOMERS_BY_COUNTRY_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, body="""
SELECT country, rank, customerID, companyName, total_sales FROM (
  SELECT c.country, c.customerID, c.companyName, sum(l.gross)::DECIMAL(38,2) AS total_sales,
         row_number() OVER (PARTITION BY c.country
                            ORDER BY sum(l.gross) DESC, c.customerID)::INTEGER AS rank
  FROM customers c JOIN current_orders o ON o.customerID = c.customerID
  JOIN valued_lines l ON l.orderID = o.orderID
  GROUP BY c.country, c.customerID, c.companyName
  HAVING sum(l.gross) > 0)
WHERE rank <= 3""")


@report
def customer_avg_order_value(t: Tables) -> DataFrame:
    """Per customer: orders that have a gross total and the mean of those totals."""
    per_customer = (current_order_totals(t, "customerID").where(F.col("gross").isNotNull())
                    .groupBy("customerID")
                    .agg(F.count(F.lit(1)).alias("orders_with_lines"),
                         (F.sum("gross").cast("double") / F.count(F.lit(1))).alias("avg_order_value")))
    return (t.customers.select("customerID", "companyName").join(per_customer, "customerID")
            .select("customerID", "companyName", "orders_with_lines", "avg_order_value"))


CUSTOMER_AVG_ORDER_VALUE_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, ORDER_TOTALS_SQL, body="""
SELECT c.customerID, c.companyName, count(*)::BIGINT AS orders_with_lines,
       sum(ot.gross)::DOUBLE / count(*) AS avg_order_value
FROM customers c JOIN current_orders o ON o.customerID = c.customerID
JOIN order_totals ot ON ot.orderID = o.orderID
WHERE ot.gross IS NOT NULL
GROUP BY c.customerID, c.companyName""")


@report
def customer_order_span(t: Tables) -> DataFrame:
    """Per customer: number of current orders and first and last order dates."""
    per_customer = (current_orders(t).groupBy("customerID")
                    .agg(F.count(F.lit(1)).alias("order_count"),
                         F.min("orderDate").alias("first_order"),
                         F.max("orderDate").alias("last_order")))
    return (t.customers.select("customerID", "companyName")
            .join(per_customer, "customerID", "left")
            .select("customerID", "companyName", _zero("order_count", "bigint").alias("order_count"),
                    "first_order", "last_order"))


CUSTOMER_ORDER_SPAN_SQL = with_ctes(CURRENT_ORDERS_SQL, body="""
SELECT c.customerID, c.companyName, count(o.orderID)::BIGINT AS order_count,
       min(o.orderDate) AS first_order, max(o.orderDate) AS last_order
FROM customers c LEFT JOIN current_orders o ON o.customerID = c.customerID
GROUP BY c.customerID, c.companyName""")


@report
def below_list_price_lines(t: Tables) -> DataFrame:
    """Per product: priced lines, lines charged below list price, lowest line price.

    Lines are first counted per (product, price), so the product on a tenth
    of all lines reaches the product join as a few rows, not millions.
    """
    per_price = (valued_lines(t).where(F.col("unitPrice").isNotNull())
                 .groupBy("productID", "unitPrice").agg(F.count(F.lit(1)).alias("n")))
    listed = t.products.where(F.col("unitPrice").isNotNull()).select(
        "productID", "productName", F.col("unitPrice").alias("list_price"))
    joined = per_price.join(listed, "productID")
    return (joined.groupBy("productID", "productName", "list_price")
            .agg(F.sum("n").alias("priced_lines"),
                 F.coalesce(F.sum(F.when(F.col("unitPrice") < F.col("list_price"), F.col("n"))),
                            F.lit(0)).alias("below_lines"),
                 F.min("unitPrice").alias("min_line_price"))
            .select("productID", "productName", "list_price",
                    F.col("priced_lines").cast("bigint").alias("priced_lines"),
                    F.col("below_lines").cast("bigint").alias("below_lines"),
                    "min_line_price"))


BELOW_LIST_PRICE_LINES_SQL = with_ctes(LINES_SQL, body="""
SELECT p.productID, p.productName, p.unitPrice AS list_price, count(*)::BIGINT AS priced_lines,
       count(*) FILTER (WHERE l.unitPrice < p.unitPrice)::BIGINT AS below_lines,
       min(l.unitPrice) AS min_line_price
FROM valued_lines l JOIN products p ON p.productID = l.productID
WHERE p.unitPrice IS NOT NULL AND l.unitPrice IS NOT NULL
GROUP BY p.productID, p.productName, p.unitPrice""")


def employee_net_sales(t: Tables) -> DataFrame:
    """Per employeeID of current orders with lines: the net sum (may be NULL)."""
    return (current_order_totals(t, "employeeID").where(F.col("employeeID").isNotNull())
            .groupBy("employeeID").agg(F.sum("net").alias("net")))


@report
def manager_team_sales(t: Tables) -> DataFrame:
    """Per manager: number of direct reports and net sales of their orders."""
    reports_ = (t.employees.where(F.col("reportsTo").isNotNull())
                .select("employeeID", "reportsTo")
                .join(employee_net_sales(t), "employeeID", "left")
                .groupBy("reportsTo")
                .agg(F.count(F.lit(1)).alias("report_count"), F.sum("net").alias("net")))
    managers = t.employees.select("employeeID", "lastName", "firstName")
    return (managers.join(reports_, managers.employeeID == reports_.reportsTo)
            .select("employeeID", "lastName", "firstName", "report_count",
                    _zero("net", NET_SUM).alias("team_sales")))


MANAGER_TEAM_SALES_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, ORDER_TOTALS_SQL, body="""
SELECT m.employeeID, m.lastName, m.firstName,
       count(DISTINCT r.employeeID)::BIGINT AS report_count,
       coalesce(sum(ot.net), 0)::DECIMAL(38,4) AS team_sales
FROM employees m JOIN employees r ON r.reportsTo = m.employeeID
LEFT JOIN current_orders o ON o.employeeID = r.employeeID
LEFT JOIN order_totals ot ON ot.orderID = o.orderID
GROUP BY m.employeeID, m.lastName, m.firstName""")


@report
def employee_yearly_sales(t: Tables) -> DataFrame:
    """Net sales per employee and calendar year, with the previous year's and the change.

    A year appears for an employee who took at least one current dated order
    in it (0 when those orders have no lines). ``previous_year_sales`` is NULL
    when the employee has no row for the year before, and so is the change.
    The previous year is found by a join on year - 1, not by position, so a
    gap year is never compared across.
    """
    per_year = (_orders_with_totals(t, "employeeID", "orderDate")
                .where(F.col("employeeID").isNotNull() & F.col("orderDate").isNotNull())
                .groupBy("employeeID", F.year("orderDate").alias("year"))
                .agg(F.sum("net").alias("net"))
                .select("employeeID", "year", _zero("net", NET_SUM).alias("total_sales")))
    previous = per_year.select("employeeID", (F.col("year") + 1).alias("year"),
                               F.col("total_sales").alias("previous_year_sales"))
    staff = t.employees.select("employeeID", "lastName", "firstName")
    return (per_year.join(previous, ["employeeID", "year"], "left")
            .join(staff, "employeeID")
            .select("employeeID", "lastName", "firstName", "year", "total_sales",
                    "previous_year_sales",
                    (F.col("total_sales") - F.col("previous_year_sales")).cast(NET_SUM)
                    .alias("change")))


EMPLOYEE_YEARLY_SALES_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, ORDER_TOTALS_SQL, """per_year AS (
  SELECT o.employeeID, year(o.orderDate)::INTEGER AS year,
         coalesce(sum(ot.net), 0)::DECIMAL(38,4) AS total_sales
  FROM current_orders o LEFT JOIN order_totals ot ON ot.orderID = o.orderID
  WHERE o.employeeID IS NOT NULL AND o.orderDate IS NOT NULL
  GROUP BY 1, 2
)""", body="""
SELECT p.employeeID, e.lastName, e.firstName, p.year, p.total_sales,
       prev.total_sales AS previous_year_sales,
       (p.total_sales - prev.total_sales)::DECIMAL(38,4) AS change
FROM per_year p
JOIN employees e ON e.employeeID = p.employeeID
LEFT JOIN per_year prev ON prev.employeeID = p.employeeID AND prev.year = p.year - 1""")


@report
def product_price_drift(t: Tables) -> DataFrame:
    """Per product and calendar year of order: charged prices against the current list price.

    Over distinct lines of current dated orders: lines with a price, their mean,
    lowest and highest price, the product's list price, and how many lines were
    charged below it. Lines are first counted per (product, year, price), so a
    product on a large share of all lines reaches the join to ``products`` as a
    few rows per year, never as one row per line.
    """
    headers = (current_orders(t).where(F.col("orderDate").isNotNull())
               .select("orderID", F.year("orderDate").alias("year")))
    per_price = (valued_lines(t).where(F.col("unitPrice").isNotNull())
                 .select("orderID", "productID", "unitPrice")
                 .join(headers, "orderID")
                 .groupBy("productID", "year", "unitPrice")
                 .agg(F.count(F.lit(1)).alias("n")))
    products = t.products.select("productID", "productName", F.col("unitPrice").alias("list_price"))
    priced = per_price.join(products, "productID")
    below = F.when(F.col("unitPrice") < F.col("list_price"), F.col("n")).otherwise(F.lit(0))
    return (priced.groupBy("productID", "productName", "year", "list_price")
            .agg(F.sum("n").alias("priced_lines"),
                 (F.sum(F.col("unitPrice") * F.col("n")) / F.sum("n")).cast("double").alias("avg_price"),
                 F.min("unitPrice").alias("min_price"),
                 F.max("unitPrice").alias("max_price"),
                 F.sum(below).alias("below_list_lines"))
            .select("productID", "productName", "year", "priced_lines", "avg_price",
                    "min_price", "max_price", "list_price",
                    F.col("below_list_lines").cast("bigint").alias("below_list_lines")))


PRODUCT_PRICE_DRIFT_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, body="""
SELECT l.productID, p.productName, year(o.orderDate)::INTEGER AS year,
       count(*)::BIGINT AS priced_lines, avg(l.unitPrice)::DOUBLE AS avg_price,
       min(l.unitPrice) AS min_price, max(l.unitPrice) AS max_price, p.unitPrice AS list_price,
       count(*) FILTER (WHERE l.unitPrice < p.unitPrice)::BIGINT AS below_list_lines
FROM lines l
JOIN current_orders o ON o.orderID = l.orderID
JOIN products p ON p.productID = l.productID
WHERE o.orderDate IS NOT NULL AND l.unitPrice IS NOT NULL
GROUP BY l.productID, p.productName, year(o.orderDate), p.unitPrice""")


# Fractions at which the recency, frequency and monetary values are cut into
# five score bands.
QUINTILE_CUTS = [0.2, 0.4, 0.6, 0.8]
CUT_ACCURACY = 10_000


def _score(value: str, cuts, higher_is_better: bool = True):
    """1..5: one more than the number of cut points the value lies above.

    For recency the scale is reversed, so the most recent customers score 5.
    """
    above = sum(F.when(F.get(cuts, i) < F.col(value), 1).otherwise(0)
                for i in range(len(QUINTILE_CUTS)))
    return (F.lit(1) + above) if higher_is_better else (F.lit(5) - above)


@report
def customer_rfm_segments(t: Tables) -> DataFrame:
    """Recency, frequency and monetary value per ordering customer, each scored 1 to 5.

    Over current orders with an order date: ``recency_days`` from the
    customer's last order to the last order date in the data, ``frequency``
    the number of orders, ``monetary`` their gross sales (0 without lines).
    The four quintile cut points of each measure come from one
    ``percentile_approx`` per measure (rank error at most 1/10,000 of the
    customer count), read into the plan as scalar subqueries, so scoring is a
    comparison per row with no global sort and no join.
    """
    shared_folder(t.spark)
    dated = _orders_with_totals(t, "customerID", "orderDate").where(F.col("orderDate").isNotNull())
    # One row per customer, aggregated once and checkpointed: the cut points
    # and the scoring all read it.
    totals = (dated.groupBy("customerID")
              .agg(F.max("orderDate").alias("last_order_date"),
                   F.count(F.lit(1)).alias("frequency"),
                   F.sum("gross").alias("gross"))
              .checkpoint())
    as_of = totals.agg(F.max("last_order_date")).scalar()
    per_customer = totals.select(
        "customerID", "last_order_date",
        F.datediff(as_of, F.col("last_order_date")).alias("recency_days"),
        "frequency", _zero("gross", GROSS_SUM).alias("monetary"))
    cuts = {m: per_customer.agg(F.percentile_approx(F.col(m).cast("double"), QUINTILE_CUTS,
                                                    CUT_ACCURACY)).scalar()
            for m in ("recency_days", "frequency", "monetary")}
    return (per_customer
            .select("customerID", "last_order_date", "recency_days", "frequency", "monetary",
                    _score("recency_days", cuts["recency_days"], higher_is_better=False)
                    .alias("r_score"),
                    _score("frequency", cuts["frequency"]).alias("f_score"),
                    _score("monetary", cuts["monetary"]).alias("m_score")))
