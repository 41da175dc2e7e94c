"""Column expressions for the sales measures and calendar labels.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Decimal arithmetic is exact: gross is DECIMAL(23,2), net DECIMAL(29,4) and
their sums DECIMAL(38,2) and DECIMAL(38,4).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

GROSS_SUM = DecimalType(38, 2)
NET_SUM = DecimalType(38, 4)


def gross(quantity: str = "quantity", unit_price: str = "unitPrice") -> Column:
    """quantity * unitPrice; NULL when either is NULL."""
    return F.col(quantity) * F.col(unit_price)


def net(quantity: str = "quantity", unit_price: str = "unitPrice",
        discount: str = "discount") -> Column:
    """quantity * unitPrice * (1 - discount); NULL when any operand is NULL."""
    return F.col(quantity) * F.col(unit_price) * (F.lit(1) - F.col(discount))


def measure(name: str) -> Column:
    """The per-line value named ``net``, ``gross`` or ``quantity``."""
    if name == "net":
        return net()
    if name == "gross":
        return gross()
    if name == "quantity":
        return F.col("quantity")
    raise ValueError(f"unknown measure {name!r}; use net, gross or quantity")


def month_name(date_col: Column | str) -> Column:
    """Full English month name with a capital first letter, e.g. 'November'.

    Spark's ``monthname`` gives the three-letter form, so the pattern 'MMMM'
    is used instead.
    """
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(col, "MMMM")


def date_text(date_col: str) -> Column:
    """A date as zero-padded yyyy-MM-dd text."""
    return F.date_format(F.col(date_col), "yyyy-MM-dd")
