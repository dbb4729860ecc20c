"""The money measures of a sale line, each defined once.

All of them stay in exact decimal arithmetic; a NULL discount makes every
measure but ``gross`` NULL, because nothing coalesces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GROSS_TYPE = "decimal(21,4)"
NET_TYPE = "decimal(28,6)"
REVENUE_TYPE = "decimal(25,2)"
DISCOUNT_AMOUNT_TYPE = "decimal(27,6)"


def gross(qty: str = "qty", unit_price: str = "unit_price") -> Column:
    """Undiscounted amount: quantity times the price charged on the line."""
    return (F.col(qty) * F.col(unit_price)).cast(GROSS_TYPE)


def net_exact(qty: str = "qty", unit_price: str = "unit_price", discount: str = "discount_pct") -> Column:
    """Discounted amount, unrounded."""
    return (F.col(qty) * F.col(unit_price) * (F.lit(1) - F.col(discount))).cast(NET_TYPE)


def revenue(qty: str = "qty", unit_price: str = "unit_price", discount: str = "discount_pct") -> Column:
    """Discounted amount rounded to cents per line, halves away from zero."""
    return F.round(net_exact(qty, unit_price, discount), 2).cast(REVENUE_TYPE)


def discount_amount(qty: str = "qty", unit_price: str = "unit_price", discount: str = "discount_pct") -> Column:
    """Money given away by the discount, unrounded."""
    return (F.col(qty) * F.col(unit_price) * F.col(discount)).cast(DISCOUNT_AMOUNT_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is NULL or zero."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def mean(col: str | Column) -> Column:
    """Mean of the non-null values as sum / count in double precision.

    Summing exactly first and dividing once gives the same double whatever the
    partitioning, unlike a running floating-point mean.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.sum(c).cast("double") / F.count(c)).cast("double")
