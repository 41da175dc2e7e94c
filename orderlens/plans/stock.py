"""Product stock reports: re-ordering by supplier, stock value, unsold products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import GROSS_SUM
from orderlens.sources.tables import Tables, report


@report
def reorder_by_supplier(t: Tables) -> DataFrame:
    """Per supplier: the active products due for re-ordering, for purchase orders.

    A product is due as in ``reorder_products``. ``product_ids`` is bounded by
    the supplier's own catalogue.
    """
    due = (t.products.where((F.col("unitsInStock") <= F.col("reorderLevel"))
                            & (F.col("discontinued") == F.lit(False)))
           .select("productID", "supplierID",
                   (F.col("reorderLevel") - F.col("unitsInStock")).alias("short")))
    per_supplier = due.groupBy("supplierID").agg(
        F.count(F.lit(1)).alias("due_products"),
        F.sum("short").cast("bigint").alias("units_short"),
        F.sort_array(F.collect_list("productID")).alias("product_ids"))
    return (t.suppliers.select("supplierID", "companyName").join(per_supplier, "supplierID")
            .select("supplierID", "companyName", "due_products", "units_short", "product_ids"))


REORDER_BY_SUPPLIER_SQL = """
SELECT s.supplierID, s.companyName, count(*)::BIGINT AS due_products,
       sum(p.reorderLevel - p.unitsInStock)::BIGINT AS units_short,
       list_sort(list(p.productID)) AS product_ids
FROM products p JOIN suppliers s ON s.supplierID = p.supplierID
WHERE p.unitsInStock <= p.reorderLevel AND p.discontinued = false
GROUP BY s.supplierID, s.companyName"""


@report
def stock_value_by_category(t: Tables) -> DataFrame:
    """Per category: products, units in stock and stock value at list price."""
    value = F.col("unitsInStock") * F.col("unitPrice")
    per_category = (t.products.where(F.col("categoryID").isNotNull())
                    .groupBy("categoryID")
                    .agg(F.count(F.lit(1)).alias("product_count"),
                         F.sum("unitsInStock").alias("units"),
                         F.sum(value).alias("value")))
    return (t.lookup("categories").select("categoryID", "categoryName")
            .join(per_category, "categoryID", "left")
            .select("categoryID", "categoryName",
                    F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units_in_stock"),
                    F.coalesce("value", F.lit(0)).cast(GROSS_SUM).alias("stock_value")))


STOCK_VALUE_BY_CATEGORY_SQL = """
SELECT c.categoryID, c.categoryName, count(p.productID)::BIGINT AS product_count,
       coalesce(sum(p.unitsInStock), 0)::BIGINT AS units_in_stock,
       coalesce(sum(p.unitsInStock * p.unitPrice), 0)::DECIMAL(38,2) AS stock_value
FROM categories c LEFT JOIN products p ON p.categoryID = c.categoryID
GROUP BY c.categoryID, c.categoryName"""


@report
def products_never_sold(t: Tables) -> DataFrame:
    """Products that appear on no order line.

    Product IDs are made distinct first, so a best-seller reaches the join once.
    """
    sold = t.order_details.select("productID").distinct()
    return (t.products.join(sold, "productID", "left_anti")
            .select("productID", "productName", "unitsInStock", "discontinued"))


PRODUCTS_NEVER_SOLD_SQL = """
SELECT productID, productName, unitsInStock, discontinued FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.productID = p.productID)"""


__all__ = ["reorder_by_supplier", "stock_value_by_category", "products_never_sold",
           ]
