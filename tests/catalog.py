"""Every query of the library with the DuckDB statement that states its result."""
from orderlens.plans import approx, sales

# Queries whose result has no single exact value, run for shape only.
UNCHECKED = {
    "approx_distinct_customers_by_month": approx.approx_distinct_customers_by_month,
    "approx_line_value_quantiles": approx.approx_line_value_quantiles,
    "customer_rfm_segments": sales.customer_rfm_segments,
}
