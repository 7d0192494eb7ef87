"""Money expressions.

Line revenue is quantity × (unit_price − discount): the discount is per unit.
Sums run over exact decimals, so a total is the same however the rows are
split across tasks; results that are typed double are cast at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,6)"


def line_revenue(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Exact decimal line revenue for decimal-typed prices."""
    return quantity * (unit_price - discount)


def line_revenue_double(quantity: Column, unit_price: Column, discount: Column) -> Column:
    return (quantity * (unit_price - discount)).cast("double")


def exact_sum(value: Column) -> Column:
    """Sum a money column exactly (values are rounded to 6 decimals first)."""
    return F.sum(value.cast(EXACT))


def to_double(value: Column) -> Column:
    return value.cast("double")


def money_total(value: Column) -> Column:
    """Exact sum of decimal line revenue, typed decimal(38,2)."""
    return F.sum(value).cast("decimal(38,2)")
