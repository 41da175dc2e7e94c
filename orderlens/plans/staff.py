"""Employee reports: territories and regions, birthdays, and the reporting
hierarchy (management chains, depth, sales of whole sub-organisations)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import NET_SUM, month_name
from orderlens.operators.hierarchy import ancestors, depths, parent_links, subtree_sums
from orderlens.plans.facts import CURRENT_ORDERS_SQL, LINES_SQL, ORDER_TOTALS_SQL, with_ctes
from orderlens.plans.sales import employee_net_sales
from orderlens.sources.tables import Tables, report


@report
def territory_coverage(t: Tables) -> DataFrame:
    """Every territory with its number of distinct assigned employees (0 if none)."""
    assigned = (t.employee_territories.select("employeeID", "territoryID").distinct()
                .join(t.employees.select("employeeID"), "employeeID", "left_semi")
                .groupBy("territoryID").agg(F.count(F.lit(1)).alias("employee_count")))
    regions = t.lookup("regions").select("regionID", "regionDescription")
    return (t.territories.select("territoryID", "territoryDescription", "regionID")
            .join(regions, "regionID", "left")
            .join(assigned, "territoryID", "left")
            .select("territoryID", "territoryDescription", "regionDescription",
                    F.coalesce("employee_count", F.lit(0)).cast("bigint").alias("employee_count")))


TERRITORY_COVERAGE_SQL = """
SELECT t.territoryID, t.territoryDescription, r.regionDescription,
       count(DISTINCT e.employeeID)::BIGINT AS employee_count
FROM territories t LEFT JOIN regions r ON r.regionID = t.regionID
LEFT JOIN employee_territories et ON et.territoryID = t.territoryID
LEFT JOIN employees e ON e.employeeID = et.employeeID
GROUP BY t.territoryID, t.territoryDescription, r.regionDescription"""


@report
def employee_region_list(t: Tables) -> DataFrame:
    """Every employee with the sorted distinct territories and regions they cover."""
    territories = t.lookup("territories").select("territoryID", "territoryDescription", "regionID")
    regions = t.lookup("regions").select("regionID", "regionDescription")
    covered = (t.employee_territories.select("employeeID", "territoryID")
               .join(territories, "territoryID")
               .join(regions, "regionID", "left")
               .groupBy("employeeID")
               .agg(F.sort_array(F.collect_set("territoryDescription")).alias("territories"),
                    F.sort_array(F.collect_set("regionDescription")).alias("regions")))
    empty = F.array().cast("array<string>")
    return (t.employees.select("employeeID", "lastName", "firstName")
            .join(covered, "employeeID", "left")
            .select("employeeID", "lastName", "firstName",
                    F.coalesce("territories", empty).alias("territories"),
                    F.coalesce("regions", empty).alias("regions")))


EMPLOYEE_REGION_LIST_SQL = """
SELECT e.employeeID, e.lastName, e.firstName,
       coalesce(list_sort(list(DISTINCT t.territoryDescription)
                          FILTER (WHERE t.territoryDescription IS NOT NULL)), []) AS territories,
       coalesce(list_sort(list(DISTINCT r.regionDescription)
                          FILTER (WHERE r.regionDescription IS NOT NULL)), []) AS regions
FROM employees e
LEFT JOIN employee_territories et ON et.employeeID = e.employeeID
LEFT JOIN territories t ON t.territoryID = et.territoryID
LEFT JOIN regions r ON r.regionID = t.regionID
GROUP BY e.employeeID, e.lastName, e.firstName"""


@report
def birthdays_by_month(t: Tables) -> DataFrame:
    """Employees born in each calendar month, with the month's English name."""
    return (t.employees.where(F.col("birthDate").isNotNull())
            .groupBy(F.month("birthDate").alias("month"))
            .agg(F.count(F.lit(1)).alias("employee_count"))
            .select(F.col("month").cast("int").alias("month"),
                    month_name(F.make_date(F.lit(2000), F.col("month"), F.lit(1))).alias("month_name"),
                    "employee_count"))


BIRTHDAYS_BY_MONTH_SQL = """
SELECT month(birthDate)::INTEGER AS month, monthname(birthDate) AS month_name,
       count(*)::BIGINT AS employee_count
FROM employees WHERE birthDate IS NOT NULL GROUP BY 1, 2"""


def _links(t: Tables) -> DataFrame:
    return parent_links(t.employees, "employeeID", "reportsTo")


@report
def management_chain(t: Tables) -> DataFrame:
    """Every employee paired with each direct and indirect manager above them."""
    return ancestors(_links(t)).select(F.col("node").alias("employeeID"),
                                       F.col("ancestor").alias("managerID"),
                                       F.col("level").cast("int").alias("level"))


_CHAIN_SQL = """chain AS (
  SELECT e.employeeID, m.employeeID AS managerID, 1 AS level,
         [e.employeeID, m.employeeID] AS path
  FROM employees e JOIN employees m ON m.employeeID = e.reportsTo
  WHERE m.employeeID <> e.employeeID
  UNION ALL
  SELECT c.employeeID, m.employeeID, c.level + 1, list_append(c.path, m.employeeID)
  FROM chain c JOIN employees x ON x.employeeID = c.managerID
  JOIN employees m ON m.employeeID = x.reportsTo
  WHERE NOT list_contains(c.path, m.employeeID)
)"""

MANAGEMENT_CHAIN_SQL = "WITH RECURSIVE " + _CHAIN_SQL + """
SELECT employeeID, managerID, level::INTEGER AS level FROM chain"""


@report
def reporting_depth(t: Tables) -> DataFrame:
    """Each employee's depth below the head of their chain, and that head.

    Employees whose chain runs into a cycle get ``in_cycle`` true and NULL
    depth and head.
    """
    staff = t.employees.select(F.col("employeeID").alias("node"))
    in_cycle = F.coalesce("in_cycle", F.lit(False))
    return staff.join(depths(_links(t)), "node", "left").select(
        F.col("node").alias("employeeID"),
        F.when(~in_cycle, F.coalesce("depth", F.lit(0))).cast("int").alias("depth"),
        F.when(~in_cycle, F.coalesce("top", "node")).alias("top_employeeID"),
        in_cycle.alias("in_cycle"))


REPORTING_DEPTH_SQL = "WITH RECURSIVE " + _CHAIN_SQL + """,
last AS (
  SELECT employeeID, arg_max(managerID, level) AS top, max(level) AS depth,
         arg_max(path, level) AS path
  FROM chain GROUP BY employeeID
),
flags AS (
  SELECT e.employeeID, l.top, l.depth,
         CASE WHEN l.employeeID IS NULL THEN e.reportsTo = e.employeeID
              ELSE list_contains(l.path, (SELECT reportsTo FROM employees x WHERE x.employeeID = l.top))
         END AS cyc
  FROM employees e LEFT JOIN last l ON l.employeeID = e.employeeID
)
SELECT employeeID,
       CASE WHEN coalesce(cyc, false) THEN NULL ELSE coalesce(depth, 0) END::INTEGER AS depth,
       CASE WHEN coalesce(cyc, false) THEN NULL ELSE coalesce(top, employeeID) END AS top_employeeID,
       coalesce(cyc, false) AS in_cycle
FROM flags"""


@report
def org_subtree_sales(t: Tables) -> DataFrame:
    """Per employee: own net sales and those of everyone below them at any depth."""
    own = (t.employees.select("employeeID")
           .join(employee_net_sales(t), "employeeID", "left")
           .select("employeeID", F.coalesce("net", F.lit(0)).cast(NET_SUM).alias("own_sales")))
    values = own.select(F.col("employeeID").alias("node"), F.lit(1).cast("bigint").alias("subtree_size"),
                        F.col("own_sales").alias("subtree_sales")).checkpoint()
    sums = subtree_sums(_links(t), values, ["subtree_size", "subtree_sales"])
    return (own.join(sums, own.employeeID == sums.node)
            .select("employeeID", "own_sales", "subtree_size", F.col("subtree_sales").cast(NET_SUM).alias("subtree_sales")))


ORG_SUBTREE_SALES_SQL = with_ctes(
    "RECURSIVE " + _CHAIN_SQL, CURRENT_ORDERS_SQL, LINES_SQL, ORDER_TOTALS_SQL, body="""
, own AS (
  SELECT e.employeeID, coalesce(sum(ot.net), 0) AS own_sales
  FROM employees e LEFT JOIN current_orders o ON o.employeeID = e.employeeID
  LEFT JOIN order_totals ot ON ot.orderID = o.orderID
  GROUP BY e.employeeID
)
SELECT o.employeeID, o.own_sales::DECIMAL(38,4) AS own_sales,
       (1 + count(c.employeeID))::BIGINT AS subtree_size,
       (o.own_sales + coalesce(sum(d.own_sales), 0))::DECIMAL(38,4) AS subtree_sales
FROM own o LEFT JOIN chain c ON c.managerID = o.employeeID
LEFT JOIN own d ON d.employeeID = c.employeeID
GROUP BY o.employeeID, o.own_sales""")
