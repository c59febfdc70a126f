"""Exact money arithmetic.

Double sums depend on the order of addition, which differs between runs and
engines. Sums here round each value to four decimals and add decimals, which
is exact and order-independent; the total is then the double nearest the exact
value. Amounts have up to 24 digits before the point; a larger one is an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(28,4)"


def to_units(amount: Column) -> Column:
    """``amount`` as a decimal, rounded half up; NULL for NULL or non-finite values."""
    value = amount.cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    fits = F.abs(value) < F.lit(1e24)
    return F.when(finite & fits, value.try_cast(AMOUNT)).when(finite, F.raise_error(F.lit("amount of money out of range")).cast(AMOUNT))


def from_units(units: Column) -> Column:
    """Double value of a decimal amount."""
    return units.cast("double")


def exact_sum(amount: Column) -> Column:
    """Sum of ``amount`` exact at four decimals; NULL when every value is NULL."""
    return from_units(F.sum(to_units(amount)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
