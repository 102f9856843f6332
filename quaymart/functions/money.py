"""Expressions for monetary amounts. Sums use decimals, so results don't depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,4)"


def order_total() -> Column:
    """Compute the order total from quantity and unit price. The source's own total is not trusted."""
    return F.expr("qty * unit_price")


def to_money(value: Column) -> Column:
    """Cast a double to `MONEY_TYPE`, rounding half-up to four places. Non-finite values become null."""
    return value.try_cast(MONEY_TYPE)


def fits_money_type(value: Column) -> Column:
    """Check whether `to_money` would return a non-null value, without the cost of the cast."""
    return F.abs(value) < 1e34


def order_amount() -> Column:
    return to_money(order_total())


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0).cast(MONEY_TYPE))


def in_millions(amount: Column, precision: int) -> Column:
    """Convert an amount to millions with two decimal places, rounding half away from zero."""
    # Dividing first would limit the quotient to six decimal places and cause double rounding.
    return (F.round(amount, -4) / 1_000_000).cast(f"decimal({precision},2)")


def is_positive(column: str) -> Column:
    """Return true for a finite double above zero. Spark orders NaN above infinity, so NaN is excluded too."""
    return F.expr(f"{column} > 0 AND {column} < double('inf')")
