"""Arithmetic on amounts, quantities and prices. Money is a bigint in whole currency units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    nullifzero,
    try_multiply,
    when,
)


def wide(column: str) -> Column:
    """Cast a column to bigint so that multiplying two 32-bit values cannot overflow."""
    return expr(f"bigint(`{column}`)")


def safe_int_divide(dividend: str, divisor: str) -> Column:
    """Divide integers, truncating toward zero. Return null if the divisor is zero."""
    return call_function("div", wide(dividend), nullifzero(wide(divisor)))


def positive_or_null(column: str) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = wide(column)
    return when(value > 0, value)


def repair_amount(amount: str, quantity: str, price: str) -> Column:
    """Return ``quantity * abs(price)`` if both are non-null, otherwise the amount if positive."""
    return coalesce(wide(quantity) * F.abs(wide(price)), positive_or_null(amount))


def repair_price(amount: str, quantity: str, price: str) -> Column:
    """Return the price if it is positive, otherwise the amount divided by the quantity.

    Use in the same ``select`` as ``repair_amount``: both must read the original column values.
    """
    return coalesce(positive_or_null(price), safe_int_divide(amount, quantity))


def has_invalid_measures(amount: str, quantity: str, price: str) -> Column:
    """Return true unless all three are positive and ``amount == quantity * price``. Never null."""
    expected_amount = try_multiply(positive_or_null(quantity), positive_or_null(price))
    return coalesce(wide(amount) != expected_amount, lit(True))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
