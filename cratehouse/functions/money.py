"""Monetary amounts for orders and order lines, using exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

from cratehouse.functions.cleaning import non_negative, or_zero

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"
QUANTITY_TOTAL = "decimal(28,4)"


def line_gross() -> Column:
    """Return quantity times unit price, unrounded, treating null and negative inputs as 0."""
    return non_negative("qty") * non_negative("unit_price")


def line_amount() -> Column:
    """Return the line's gross minus discount, rounded to cents. The result can be negative."""
    return F.round(line_gross() - non_negative("discount"), 2)


def order_net() -> Column:
    """Return the order total minus discount, using only the order header."""
    return non_negative("total_amount") - non_negative("total_discount")


def money_sum(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 for empty input."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL)


def money_or_fail(amount: Column, name: str) -> Column:
    """Cast a non-null amount to ``MONEY``. Overflow fails the job regardless of ANSI mode."""
    message = concat(lit(f"{name} overflows {MONEY}: "), amount.cast("string"))
    return coalesce(amount.try_cast(MONEY), raise_error(message))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
