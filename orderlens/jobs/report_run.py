"""Running every business report and writing each to its own folder.

Each report is published as a folder that is complete or absent, so a run
that stops part-way is resumed by running it again: reports already written
are skipped and the rest are written, also in a new session. After a change of
the input, all reports are written anew beside the old ones. Current orders and
the totals per order and per product are computed once and shared by all
reports. The returned table lists each report with the number of its rows.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs.cleaning import output_folder
from orderlens.plans import facts, reports
from orderlens.sources.folders import publish
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import Tables

# The fifteen reports in every variant, with default parameters.
REPORTS = {
    "top_shipper": reports.top_shipper,
    "employee_managers": reports.employee_managers,
    "born_in_month": reports.born_in_month,
    "birth_date_matches": reports.birth_date_matches,
    "employee_territory_list": reports.employee_territory_list,
    "best_product_by_value": reports.best_product_by_value,
    "best_product_by_quantity": reports.best_product_by_quantity,
    "worst_product_incl_unsold": reports.worst_product_incl_unsold,
    "worst_product_by_quantity": reports.worst_product_by_quantity,
    "worst_sold_product": reports.worst_sold_product,
    "best_month_net": reports.best_month_net,
    "best_month_gross": reports.best_month_gross,
    "best_salesperson_net": reports.best_salesperson_net,
    "best_salesperson_gross": reports.best_salesperson_gross,
    "product_report": reports.product_report,
    "employees_by_region": reports.employees_by_region,
    "assignments_by_region": reports.assignments_by_region,
    "sales_by_region_net": reports.sales_by_region_net,
    "sales_by_region_gross": reports.sales_by_region_gross,
    "avg_line_value": reports.avg_line_value,
    "avg_order_value": reports.avg_order_value,
    "orders_above_avg_line": reports.orders_above_avg_line,
    "orders_above_avg_with_total": reports.orders_above_avg_with_total,
    "orders_above_avg_order": reports.orders_above_avg_order,
    "customer_sales": reports.customer_sales,
    "customer_sales_nested": reports.customer_sales_nested,
    "reorder_products": reports.reorder_products,
    "reorder_products_null_safe": reports.reorder_products_null_safe,
}


# Facts that most reports start from.
SHARED_FACTS = {"current_orders": facts.current_orders, "order_totals": facts.order_totals,
                "product_totals": facts.product_totals}


def report_batch_run(spark: SparkSession, folder: str, output: str | None = None,
                     parallel: int = 4) -> DataFrame:
    """Write every report under ``output``; return (report, row_count) per report.

    The reports are independent, so up to ``parallel`` of them are written at
    once: their Spark jobs share the cluster instead of queueing behind each
    other's small final stages.
    """
    target = output_folder(spark, "report_batch_run", folder, output, list(SCHEMAS))
    t = Tables(spark, folder)
    for name, derive in SHARED_FACTS.items():
        rows = derive(t)
        path = posixpath.join(target, "_facts", name)
        publish({"table": rows}, path)
        t.derived[name] = spark.read.schema(rows.schema).parquet(posixpath.join(path, "table"))

    def write(name: str) -> bool:
        return publish({"table": REPORTS[name](t)}, posixpath.join(target, name))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, REPORTS))
    counts = [spark.read.parquet(posixpath.join(target, name, "table"))
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("report"), "row_count")
              for name in REPORTS]
    return reduce(DataFrame.unionByName, counts)
