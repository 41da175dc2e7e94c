"""Moving orders to and from a document store as JSON, one document per order.

The export writes each current order with its customer, employee, shipper and
lines, and reads everything back before it is published. The import takes
documents as texts and writes typed order and line tables; texts that are no
valid JSON are set aside unchanged.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs.cleaning import output_folder
from orderlens.operators.nesting import nest
from orderlens.plans.facts import CURRENT_ORDERS_SQL, LINES_SQL, current_orders, lines, with_ctes
from orderlens.sources.folders import publish
from orderlens.sources.tables import Tables

SOURCES = ["order_headers", "order_details", "customers", "employees", "shippers", "products"]


class DocumentsDiffer(ValueError):
    """Written documents, read back, are not the rows they were written from."""


def _lookup(rows: DataFrame, key: str, as_col: str, *fields: str) -> DataFrame:
    return rows.select(key, F.struct(*fields).alias(as_col))


def order_documents(t: Tables) -> DataFrame:
    """Each current order with the rows it refers to as structs, NULL if there is none, and its lines by productID."""
    named = lines(t).join(t.products.select("productID", "productName"), "productID", "left")
    orders = (current_orders(t)
              .join(_lookup(t.customers, "customerID", "customer", "companyName", "city", "country"), "customerID", "left")
              .join(_lookup(t.employees, "employeeID", "employee", "lastName", "firstName"), "employeeID", "left")
              .join(_lookup(t.lookup("shippers").withColumnRenamed("shipperID", "shipVia"), "shipVia", "shipper",
                            "companyName", "phone"), "shipVia", "left")
              .select("orderID", "orderDate", "requiredDate", "shippedDate", "freight", "customerID", "customer",
                      "employeeID", "employee", "shipVia", "shipper"))
    return nest(orders, named, "orderID", ["productID", "productName", "unitPrice", "quantity", "discount"], "lines",
                sort_by=["productID"])


def _summary(rows: DataFrame) -> list[Column]:
    """Number of rows and a checksum of everything in them, whatever their order."""
    return [F.count(F.lit(1)).alias("documents"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("checksum")]


def publish_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write one JSON document per row as ``folder``, unless it is there, and return them as read back.

    Raises ``DocumentsDiffer``, and publishes nothing, if what is read back
    differs in any value. The documents are summed up while they are written,
    so that they are computed only once.
    """
    spark = documents.sparkSession
    written = Observation()

    def read(root: str) -> DataFrame:
        return spark.read.schema(documents.schema).json(posixpath.join(root, "orders"))

    def write(rows: DataFrame, path: str) -> None:
        rows.observe(written, *_summary(rows)).write.json(path)

    def check(staged: str) -> None:
        found = read(staged)
        if found.agg(*_summary(found)).first().asDict() != written.get:
            raise DocumentsDiffer("the documents read back differ from the orders")

    publish({"orders": documents}, folder, write, check)
    return read(folder)


def order_documents_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Export the orders of the present state of the input, or return the documents already published."""
    return publish_documents(order_documents(Tables(spark, folder)),
                             output_folder(spark, "order_documents", folder, output, SOURCES))


ORDER_DOCUMENTS_EXPORT_SQL = with_ctes(CURRENT_ORDERS_SQL, LINES_SQL, body="""
SELECT o.orderID, o.orderDate, o.requiredDate, o.shippedDate, o.freight, o.customerID,
       CASE WHEN c.customerID IS NOT NULL THEN {'companyName': c.companyName, 'city': c.city, 'country': c.country} END
         AS customer,
       o.employeeID,
       CASE WHEN e.employeeID IS NOT NULL THEN {'lastName': e.lastName, 'firstName': e.firstName} END AS employee,
       o.shipVia, CASE WHEN s.shipperID IS NOT NULL THEN {'companyName': s.companyName, 'phone': s.phone} END AS shipper,
       coalesce((SELECT list({'productID': l.productID, 'productName': p.productName, 'unitPrice': l.unitPrice,
                              'quantity': l.quantity, 'discount': l.discount} ORDER BY l.productID)
                 FROM lines l LEFT JOIN products p ON p.productID = l.productID WHERE l.orderID = o.orderID), []) AS lines
FROM current_orders o LEFT JOIN customers c ON c.customerID = o.customerID
LEFT JOIN employees e ON e.employeeID = o.employeeID LEFT JOIN shippers s ON s.shipperID = o.shipVia""")


def _field(document: str, path: str, dtype: str, wrapper: str | None = None) -> Column:
    """A field of a document, also if its value is wrapped to name its type, as in {"$date": ...}."""
    plain = F.try_variant_get(F.col(document), f"$.{path}", dtype)
    return plain if wrapper is None else F.coalesce(F.try_variant_get(F.col(document), f"$.{path}['{wrapper}']", dtype), plain)


def _day(document: str, path: str) -> Column:
    """A date written as yyyy-MM-dd, with or without a time after it, which changes nothing."""
    return F.substring(_field(document, path, "string", "$date"), 1, 10).try_cast("date")


def import_documents(texts: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Load order documents, given as the column ``document``, into tables published as ``folder``.

    Dates and decimals may be plain or wrapped to name their type. Returns the
    stored tables: ``orders``, one row per document; ``lines``, one row per
    element of its lines; and ``quarantine``, the texts that are no valid JSON.
    Missing fields are NULL.
    """
    spark = texts.sparkSession
    parsed = texts.select("document", F.try_parse_json("document").alias("parsed"))
    orders = parsed.where("parsed IS NOT NULL").select(
        _field("parsed", "orderID", "bigint").alias("orderID"), _field("parsed", "customerID", "string").alias("customerID"),
        _day("parsed", "orderDate").alias("orderDate"), "parsed")
    items = orders.select("orderID", "customerID", "orderDate",
                          F.explode(F.try_variant_get("parsed", "$.lines", "array<variant>")).alias("line"))
    tables = {
        "orders": orders.drop("parsed"),
        "lines": items.select("orderID", "customerID", "orderDate", _field("line", "productID", "bigint").alias("productID"),
                              _field("line", "unitPrice", "decimal(12,2)", "$numberDecimal").alias("unitPrice"),
                              _field("line", "quantity", "int").alias("quantity"),
                              _field("line", "discount", "decimal(4,2)", "$numberDecimal").alias("discount")),
        "quarantine": parsed.where("parsed IS NULL").select("document"),
    }
    publish(tables, folder)
    return {name: spark.read.schema(rows.schema).parquet(posixpath.join(folder, name)) for name, rows in tables.items()}
