"""orderlens: order and sales analytics on Apache Spark.

Reports, data-quality checks, incremental jobs and streaming queries over an
order-management data set (customers, orders, order lines, products,
employees, shippers and sales territories). Every query is a lazy Spark
DataFrame built from Spark's own functions; money stays in exact decimals.
"""

from orderlens.sources.tables import Tables

__all__ = ["Tables"]
