"""A hand-built data set small enough to work every report out by hand.

Five lines worth 60, 20, 200, 70 and 10 gross and 60, 20, 100, 70 and 9 net.
Odd rows: order 11 also has an older version naming customer B, which must be
ignored, and line (10, 2) is sent twice.
"""

import datetime as dt
from decimal import Decimal as D

from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import Tables, conform

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)


def _d(text):
    return dt.date.fromisoformat(text) if text else None


ROWS = {
    "categories": (["categoryID", "categoryName"], [(1, "Drinks"), (2, "Snacks")]),
    "customers": (["customerID", "companyName"],
                  [("A", "Alpha"), ("B", "Beta"), ("C", "Gamma"), ("D", "Delta")]),
    "employee_territories": (["employeeID", "territoryID"],
                             [(1, "01"), (1, "02"), (2, "02"), (2, "03")]),
    "employees": (["employeeID", "lastName", "firstName", "birthDate", "reportsTo"],
                  [(1, "Adams", "Ari", _d("1970-11-05"), None),
                   (2, "Baker", "Bo", _d("1980-03-11"), 1),
                   (3, "Chen", "Cy", _d("1990-11-30"), 1),
                   (4, "Diaz", "Dee", None, 99)]),
    "order_details": (["orderID", "productID", "unitPrice", "quantity", "discount"],
                      [(10, 1, D("10.00"), 6, D("0.00")), (10, 2, D("1.00"), 20, D("0.00")),
                       (11, 3, D("100.00"), 2, D("0.50")), (12, 1, D("10.00"), 7, D("0.00")),
                       (13, 2, D("1.00"), 10, D("0.10")), (10, 2, D("1.00"), 20, D("0.00"))]),
    "order_headers": (["orderID", "customerID", "employeeID", "orderDate", "shipVia", "updatedAt"],
                      [(10, "A", 1, _d("2020-01-15"), 1, T0),
                       (11, "B", 2, _d("2020-02-10"), 2, T0),
                       (11, "A", 2, _d("2020-02-10"), 2, T1),
                       (12, "B", 1, _d("2021-01-20"), 2, T0),
                       (13, "B", 3, _d("2021-03-05"), 1, T0),
                       (14, "C", 2, _d("2021-03-06"), None, T0)]),
    "products": (["productID", "productName", "supplierID", "categoryID", "unitsInStock",
                  "reorderLevel", "discontinued"],
                 [(1, "Tea", 1, 1, 5, 5, False), (2, "Nuts", 2, 2, 9, 5, False),
                  (3, "Caviar", 1, 2, 0, 5, True), (4, "Soda", 2, 1, 1, 5, None),
                  (5, "Gum", 9, 2, None, 5, False)]),
    "regions": (["regionID", "regionDescription"], [(1, "East"), (2, "West"), (3, "North")]),
    "shippers": (["shipperID", "companyName"], [(1, "Air"), (2, "Rail"), (3, "Sea")]),
    "suppliers": (["supplierID", "companyName"], [(1, "Acme"), (2, "Borealis")]),
    "territories": (["territoryID", "territoryDescription", "regionID"],
                    [("01", "Albany", 1), ("02", "Boston", 1), ("03", "Carson", 2),
                     ("04", "Duluth", 3)]),
}


def frame(spark, name, rows=None):
    """The table ``name`` with the given rows (default: the golden rows)."""
    columns, default = ROWS[name]
    schema = SCHEMAS[name]
    partial = spark.createDataFrame(rows if rows is not None else default,
                                    schema=type(schema)([schema[c] for c in columns]))
    return conform(partial, schema)


def golden_tables(spark):
    return Tables.from_frames(spark, {name: frame(spark, name) for name in ROWS})
