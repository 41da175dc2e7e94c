"""Data-quality checks: missing counterparts, invalid lines, dangling
references and key profiles of the stored tables.

Reference checks count each child value once per distinct value before
joining the parent keys, so a hot customer or product reaches the join as one
row per task instead of millions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.plans.facts import CURRENT_ORDERS_SQL, current_orders, lines, with_ctes
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import Tables, report


@report
def customers_without_orders(t: Tables) -> DataFrame:
    """Customers whose ID appears in no order header version."""
    return (t.customers.join(t.order_headers.select("customerID").distinct(), "customerID", "left_anti")
            .select("customerID", "companyName", "country"))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customerID, companyName, country FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.customerID = c.customerID)"""


@report
def orders_without_lines(t: Tables) -> DataFrame:
    """Current orders whose orderID appears on no order line."""
    return (current_orders(t).join(t.order_details.select("orderID"), "orderID", "left_anti")
            .select("orderID", "customerID", "orderDate", "shippedDate"))


ORDERS_WITHOUT_LINES_SQL = with_ctes(CURRENT_ORDERS_SQL, body="""
SELECT orderID, customerID, orderDate, shippedDate FROM current_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.orderID = o.orderID)""")


@report
def clean_order_lines(t: Tables) -> DataFrame:
    """Order lines with exact repeated rows removed, whether or not their order exists."""
    return lines(t)


CLEAN_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_details"

# Validation rules for order lines, in the order they are reported:
# no_order, no_product, bad_quantity, no_price, bad_discount.
LINE_RULES = ("no_order", "no_product", "bad_quantity", "no_price", "bad_discount")


@report
def quarantine_invalid_lines(t: Tables) -> DataFrame:
    """One row per distinct order line and validation rule it breaks.

    Lines meet only the few product IDs that are unknown, not all products.
    """
    order_ids = t.order_headers.select("orderID").distinct().withColumn("__has_order", F.lit(True))
    unknown_products = (t.order_details.select("productID").distinct()
                        .join(t.products.select("productID"), "productID", "left_anti")
                        .withColumn("__no_product", F.lit(True)))
    checked = lines(t).join(order_ids, "orderID", "left").join(unknown_products, "productID", "left")
    broken = {
        "no_order": F.col("__has_order").isNull(),
        "no_product": F.col("__no_product").isNotNull() | F.col("productID").isNull(),
        "bad_quantity": F.col("quantity").isNull() | (F.col("quantity") <= 0),
        "no_price": F.col("unitPrice").isNull() | (F.col("unitPrice") < 0),
        "bad_discount": F.col("discount").isNull() | (F.col("discount") < 0) | (F.col("discount") > 1),
    }
    reasons = F.filter(F.array(*[F.when(broken[r], F.lit(r)) for r in LINE_RULES]),
                       lambda r: r.isNotNull())
    return (checked.select("orderID", "productID", "unitPrice", "quantity", "discount",
                           F.explode(reasons).alias("reason")))


QUARANTINE_INVALID_LINES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details)
SELECT l.*, 'no_order' AS reason FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.orderID = l.orderID)
UNION ALL SELECT l.*, 'no_product' FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.productID = l.productID)
UNION ALL SELECT l.*, 'bad_quantity' FROM lines l WHERE quantity IS NULL OR quantity <= 0
UNION ALL SELECT l.*, 'no_price' FROM lines l WHERE unitPrice IS NULL OR unitPrice < 0
UNION ALL SELECT l.*, 'bad_discount' FROM lines l
WHERE discount IS NULL OR discount < 0 OR discount > 1"""

# Every foreign key of the data model: (child table, column, parent table, column).
REFERENCES = (
    ("order_details", "orderID", "order_headers", "orderID"),
    ("order_details", "productID", "products", "productID"),
    ("order_headers", "customerID", "customers", "customerID"),
    ("order_headers", "employeeID", "employees", "employeeID"),
    ("order_headers", "shipVia", "shippers", "shipperID"),
    ("employees", "reportsTo", "employees", "employeeID"),
    ("products", "supplierID", "suppliers", "supplierID"),
    ("products", "categoryID", "categories", "categoryID"),
    ("employee_territories", "employeeID", "employees", "employeeID"),
    ("employee_territories", "territoryID", "territories", "territoryID"),
    ("territories", "regionID", "regions", "regionID"),
)


def _reference_check(t: Tables, child: str, col: str, parent: str, key: str) -> DataFrame:
    values = (t.table(child).groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    keys = t.table(parent).select(F.col(key).alias("value")).distinct().withColumn("__found", F.lit(True))
    checked = values.join(keys, "value", "left")
    return checked.agg(
        F.lit(f"{child}.{col}").alias("reference"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("null_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & F.col("__found").isNull(), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("dangling"))


@report
def reference_integrity_report(t: Tables) -> DataFrame:
    """Per foreign-key column: values checked, NULLs and values with no parent row."""
    checks = [_reference_check(t, *ref) for ref in REFERENCES]
    return reduce(DataFrame.unionByName, checks)


REFERENCE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc}' AS reference, count({cc})::BIGINT AS rows_checked,
       (count(*) - count({cc}))::BIGINT AS null_values,
       count(*) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN
                        (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))::BIGINT AS dangling
FROM {c}""" for c, cc, p, pk in REFERENCES)

# Key columns of each table for the key profile.
TABLE_KEYS = {name: (schema.fields[0].name,) for name, schema in SCHEMAS.items()}
TABLE_KEYS["order_details"] = ("orderID", "productID")
TABLE_KEYS["employee_territories"] = ("employeeID", "territoryID")


def _profile(t: Tables, name: str) -> DataFrame:
    df = t.table(name)
    keys = TABLE_KEYS[name]
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    # One scan and one shuffle: rows partitioned by key are grouped by whole row, then by key.
    per_key = (df.repartition(*t.grouping_tasks(name), *keys).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
               .groupBy(*keys).agg(F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return per_key.agg(F.lit(name).alias("table_name"), total(F.col("rows")).alias("row_count"),
                       F.count_if(complete).alias("distinct_keys"),
                       total(F.when(~complete, F.col("rows"))).alias("null_keys"),
                       total(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


@report
def table_key_profile(t: Tables) -> DataFrame:
    """Per table: rows, distinct non-NULL keys, rows with a NULL key part, repeated rows."""
    return reduce(DataFrame.unionByName, [_profile(t, name) for name in SCHEMAS])


def _profile_sql(name: str) -> str:
    keys = TABLE_KEYS[name]
    complete = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {name} WHERE {complete}))::BIGINT
         AS distinct_keys,
       count(*) FILTER (WHERE NOT ({complete}))::BIGINT AS null_keys,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})))::BIGINT AS repeated_rows
FROM {name}"""


TABLE_KEY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(name) for name in SCHEMAS)


@report
def order_version_changes(t: Tables) -> DataFrame:
    """Orders stored in more than one version, and what changed from first to last.

    Per orderID with two or more distinct ``updatedAt`` values: the number of
    versions, the first and last write times, the freight of the first and the
    last version and its change (NULL when either is NULL), and whether the
    order was shipped only in a later version. One grouping on orderID; the
    first and last values are taken with ``min_by``/``max_by`` inside it.
    """
    versions = (t.order_headers.groupBy("orderID")
                .agg(F.count_distinct("updatedAt").alias("versions"),
                     F.min("updatedAt").alias("first_updated"),
                     F.max("updatedAt").alias("last_updated"),
                     F.min_by("freight", "updatedAt").alias("first_freight"),
                     F.max_by("freight", "updatedAt").alias("last_freight"),
                     F.min_by("shippedDate", "updatedAt").alias("first_shipped"),
                     F.max_by("shippedDate", "updatedAt").alias("last_shipped")))
    return (versions.where(F.col("versions") > 1)
            .select("orderID", F.col("versions").cast("bigint").alias("versions"),
                    "first_updated", "last_updated", "first_freight", "last_freight",
                    (F.col("last_freight") - F.col("first_freight")).alias("freight_change"),
                    (F.col("first_shipped").isNull() & F.col("last_shipped").isNotNull())
                    .alias("shipped_in_later_version")))


ORDER_VERSION_CHANGES_SQL = """
SELECT orderID, count(DISTINCT updatedAt)::BIGINT AS versions,
       min(updatedAt) AS first_updated, max(updatedAt) AS last_updated,
       arg_min_null(freight, updatedAt) AS first_freight, arg_max_null(freight, updatedAt) AS last_freight,
       arg_max_null(freight, updatedAt) - arg_min_null(freight, updatedAt) AS freight_change,
       (arg_min_null(shippedDate, updatedAt) IS NULL AND arg_max_null(shippedDate, updatedAt) IS NOT NULL)
         AS shipped_in_later_version
FROM order_headers
GROUP BY orderID
HAVING count(DISTINCT updatedAt) > 1"""
