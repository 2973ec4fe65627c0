"""Exact monetary arithmetic. Amounts are rounded to cents once, before any arithmetic, and then stay decimal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(22,2)"


def to_money(amount: ColumnOrName) -> Column:
    """Round to cents, half away from zero (1.005 becomes 1.01); NaN, infinity and overflow become null."""
    return as_column(amount).try_cast(MONEY_TYPE)


def to_money_total(amount: ColumnOrName) -> Column:
    """Cast the result of arithmetic on totals back to `MONEY_TOTAL_TYPE`."""
    return as_column(amount).try_cast(MONEY_TOTAL_TYPE)


def total(amount_expr: str) -> Column:
    """Sum a monetary column or SQL expression exactly; return null on overflow or if there are no non-null values."""
    return F.expr(f"try_cast(try_sum({amount_expr}) AS {MONEY_TOTAL_TYPE})")


def average_money(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a total by a count and round to cents, half away from zero; return null if the count is 0."""
    return to_money_total(F.try_divide(amount, count))
