"""Declared schemas of the eleven order-management tables.

Money is DECIMAL(12,2) and discounts DECIMAL(4,2) so sums are exact and do not
depend on partition order. Customer and territory codes are text.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
FRACTION = DecimalType(4, 2)


def _fields(*spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


def _text(*names):
    return [(name, StringType()) for name in names]


REGIONS = _fields(("regionID", LongType()), ("regionDescription", StringType()))

TERRITORIES = _fields(
    ("territoryID", StringType()),
    ("territoryDescription", StringType()),
    ("regionID", LongType()),
)

SHIPPERS = _fields(("shipperID", LongType()), *_text("companyName", "phone"))

CATEGORIES = _fields(
    ("categoryID", LongType()),
    *_text("categoryName", "description"),
    ("picture", BinaryType()),
)

CUSTOMERS = _fields(
    *_text("customerID", "companyName", "contactName", "contactTitle", "address",
           "city", "region", "postalCode", "country", "phone", "fax"),
)

SUPPLIERS = _fields(
    ("supplierID", LongType()),
    *_text("companyName", "contactName", "contactTitle", "address", "city",
           "region", "postalCode", "country", "phone", "fax", "homePage"),
)

PRODUCTS = _fields(
    ("productID", LongType()),
    ("productName", StringType()),
    ("supplierID", LongType()),
    ("categoryID", LongType()),
    ("quantityPerUnit", StringType()),
    ("unitPrice", MONEY),
    ("unitsInStock", IntegerType()),
    ("unitsOnOrder", IntegerType()),
    ("reorderLevel", IntegerType()),
    ("discontinued", BooleanType()),
)

EMPLOYEES = _fields(
    ("employeeID", LongType()),
    *_text("lastName", "firstName", "title", "titleOfCourtesy"),
    ("birthDate", DateType()),
    ("hireDate", DateType()),
    *_text("address", "city", "region", "postalCode", "country", "homePhone", "extension"),
    ("photo", BinaryType()),
    ("notes", StringType()),
    ("reportsTo", LongType()),
    ("photoPath", StringType()),
)

EMPLOYEE_TERRITORIES = _fields(("employeeID", LongType()), ("territoryID", StringType()))

ORDER_HEADERS = _fields(
    ("orderID", LongType()),
    ("customerID", StringType()),
    ("employeeID", LongType()),
    ("orderDate", DateType()),
    ("requiredDate", DateType()),
    ("shippedDate", DateType()),
    ("shipVia", LongType()),
    ("freight", MONEY),
    *_text("shipName", "shipAddress", "shipCity", "shipRegion", "shipPostalCode", "shipCountry"),
    ("updatedAt", TimestampType()),
)

ORDER_DETAILS = _fields(
    ("orderID", LongType()),
    ("productID", LongType()),
    ("unitPrice", MONEY),
    ("quantity", IntegerType()),
    ("discount", FRACTION),
)

SCHEMAS = {
    "regions": REGIONS,
    "territories": TERRITORIES,
    "shippers": SHIPPERS,
    "categories": CATEGORIES,
    "customers": CUSTOMERS,
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "employees": EMPLOYEES,
    "employee_territories": EMPLOYEE_TERRITORIES,
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
}

# Tables whose size is fixed by the data model (a handful of rows each), so a
# broadcast of them is bounded whatever the size of the facts.
FIXED_SIZE_TABLES = frozenset({"regions", "territories", "shippers", "categories"})
